"""Penalised logistic regression in few passes over the rows.

Numbers of a text that follow from its terms, such as its length, make the problem badly
conditioned: plain L-BFGS then needs hundreds of passes. Here it starts each step from the exact
curvature of the most common features and from the diagonal of all others, which leaves some
twenty passes. Tasks sum up gradients and curvatures; only those sums reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = 512
MEMORY = 10
TOLERANCE = 1e-7


class Part:
    """One Arrow batch of rows, with their probabilities under the given weights (the last one is the intercept)."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        index, value = batch["indices"], batch["values"]
        self.index, self.value = index.flatten().to_numpy(), value.flatten().to_numpy()
        self.label, self.weight = batch["label"].to_numpy(), batch["weight"].to_numpy()
        self.row = np.repeat(np.arange(len(batch)), value.value_lengths().to_numpy())
        self.margin = np.bincount(self.row, self.value * weights[self.index], len(batch)) + weights[-1]
        share = 1 / (1 + np.exp(-np.clip(self.margin, -500, 500)))
        self.error = self.weight * (share - self.label)
        self.curvature = self.weight * share * (1 - share)

    def loss(self) -> float:
        return self.weight @ (np.logaddexp(0, self.margin) - self.label * self.margin)

    def per_feature(self, by_row: np.ndarray, power: int, size: int) -> np.ndarray:
        return np.append(np.bincount(self.index, self.value**power * by_row[self.row], size), by_row.sum())


def _summed(rows: DataFrame, totals: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The sum of what ``totals`` finds in each task: two arrays of ``size``, of which places with zeros aren't sent."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = totals(batches)
        place = np.flatnonzero((a != 0) | (b != 0))
        yield pa.RecordBatch.from_pydict({"place": place, "a": a[place], "b": b[place]})

    found = rows.mapInArrow(part, "place long, a double, b double").groupBy("place").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    out = np.zeros((2, size))
    out[:, found["place"].to_numpy()] = found["a"].to_numpy(), found["b"].to_numpy()
    return out


def _slopes(rows: DataFrame, weights: np.ndarray, penalty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The objective, its gradient and the diagonal of its curvature."""
    size = len(weights) - 1

    def totals(batches):
        slope, bend = np.zeros(size + 2), np.zeros(size + 2)
        for part in (Part(batch, weights) for batch in batches):
            slope += np.append(part.per_feature(part.error, 1, size), part.loss())
            bend[:-1] += part.per_feature(part.curvature, 2, size)
        return slope, bend

    slope, bend = _summed(rows, totals, size + 2)
    return slope[-1] + penalty @ weights**2 / 2, slope[:-1] + penalty * weights, bend[:-1] + penalty


def _common_curvature(rows: DataFrame, weights: np.ndarray, penalty: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The curvature between each two of the common features; the last of them is the intercept."""
    n, place = len(common), np.full(len(weights), -1)
    place[common] = np.arange(n)
    upper = np.triu_indices(n)

    def totals(batches):
        square = np.zeros((n, n))
        for part in (Part(batch, weights) for batch in batches):
            at = place[part.index]
            x = np.zeros((len(part.label), n))
            x[part.row[at >= 0], at[at >= 0]] = part.value[at >= 0]
            x[:, -1] = 1
            x *= np.sqrt(part.curvature)[:, None]
            square += x.T @ x
        return square[upper], np.zeros(len(upper[0]))

    square = np.zeros((n, n))
    square[upper] = _summed(rows, totals, len(upper[0]))[0]
    return square + np.triu(square, 1).T + np.diag(penalty[common])


def minimise(rows: DataFrame, size: int, max_steps: int) -> np.ndarray:
    """Weights (the intercept last) that minimise half their squares, without the intercept's, plus the weighted log loss."""
    weights, penalty = np.zeros(size + 1), np.append(np.ones(size), 0.0)
    value, slope, bend = _slopes(rows, weights, penalty)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for k in range(max_steps):
        if k == 0 or k % 10 == 5:
            common = np.append(np.sort(np.argsort(-bend[:-1], kind="stable")[:COMMON]), size)
            inverse, diagonal = np.linalg.pinv(_common_curvature(rows, weights, penalty, common), hermitian=True), np.maximum(bend, 1e-12)
            moves = []
        step, shares = slope.copy(), []
        for move, change in reversed(moves):
            shares.append(move @ step / (move @ change))
            step -= shares[-1] * change
        scaled = step / diagonal
        scaled[common] = inverse @ step[common]
        for (move, change), share in zip(moves, reversed(shares)):
            scaled += move * (share - change @ scaled / (move @ change))
        length = 1.0
        while True:
            tried = weights - length * scaled
            found = _slopes(rows, tried, penalty)
            if found[0] <= value - 1e-4 * length * (scaled @ slope) + 1e-10 * abs(value) or length < 1e-6:
                break
            length /= 2
        move, change = tried - weights, found[1] - slope
        if move @ change > 0:
            moves = [*moves, (move, change)][-MEMORY:]
        weights, (value, slope, bend) = tried, found
        if np.abs(move).max() < TOLERANCE:
            break
    return weights


def fit_logistic(rows: DataFrame, max_steps: int) -> LogisticRegressionModel:
    """Fit on ``features, label, weight`` with labels 0.0 and 1.0, both present."""
    vector = F.unwrap_udt("features")
    size = len(rows.first()["features"])
    # dense vectors have no indices
    indices = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    parts = rows.select(indices.alias("indices"), vector["values"].alias("values"), "label", "weight").persist()
    weights = minimise(parts, size, max_steps)
    parts.unpersist()
    return as_model(rows, weights)


def as_model(rows: DataFrame, weights: np.ndarray) -> LogisticRegressionModel:
    """MLlib's model with these weights: no iteration, and bounds that leave no other choice."""
    coefficients, intercept = Matrices.dense(1, len(weights) - 1, weights[:-1].tolist()), Vectors.dense(weights[-1:])
    shell = LogisticRegression(
        maxIter=0, standardization=False, lowerBoundsOnCoefficients=coefficients, upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercept, upperBoundsOnIntercepts=intercept,
    )
    ends = [(float(k), Vectors.dense(np.full(len(weights) - 1, float(k)))) for k in (0, 1)]
    return shell.fit(rows.sparkSession.createDataFrame(ends, ["label", "features"]))

"""Mini-batch training of a small two-class network, spread over buckets of rows.

Each pass deals the rows to buckets of about 50,000 by a hash of their id. Within a bucket,
AdamW takes one step per mini-batch, in hash order; after the pass, the buckets' weights are
averaged. Neither partitioning nor Arrow batches change what a bucket sees, so the same rows
always give the same network. Rows stream through the tasks; only weights reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 50_000
DECAY = 0.01


def split_weights(weights: np.ndarray, dim: int, hidden: int) -> list[np.ndarray]:
    """Views of both layers' matrices and biases, in the order in which MLlib stores them."""
    ends = np.cumsum([dim * hidden, hidden, hidden * 2])
    first, first_bias, second, second_bias = np.split(weights, ends)
    return [first.reshape(dim, hidden), first_bias, second.reshape(hidden, 2), second_bias]


def gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int) -> np.ndarray:
    """Gradient of the mean log loss; hidden units are sigmoids, the output is a softmax."""
    first, first_bias, second, second_bias = split_weights(weights, x.shape[1], hidden)
    inner = 1 / (1 + np.exp(-(x @ first + first_bias)))
    out = inner @ second + second_bias
    share = np.exp(out - out.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    share[np.arange(len(y)), y] -= 1
    share /= len(y)
    back = (share @ second.T) * inner * (1 - inner)
    return np.concatenate([(x.T @ back).ravel(), back.sum(axis=0), (inner.T @ share).ravel(), share.sum(axis=0)])


class BucketTrainer:
    """AdamW over the rows of one bucket, which may arrive in parts of any size."""

    def __init__(self, weights: np.ndarray, hidden: int, batch: int, rate: float):
        self.weights, self.hidden, self.batch, self.rate = weights.copy(), hidden, batch, rate
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)
        self.steps = self.rows = 0
        self.waiting: list[tuple[np.ndarray, int]] = []

    def feed(self, xs: list[np.ndarray], ys: list[int]) -> None:
        for row in zip(xs, ys):
            self.waiting.append(row)
            if len(self.waiting) == self.batch:
                self.step()

    def step(self) -> None:
        x, y = np.stack([x for x, _ in self.waiting]), np.array([y for _, y in self.waiting])
        self.rows += len(y)
        self.steps += 1
        self.waiting = []
        g = gradient(self.weights, x, y, self.hidden)
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.001 * (g * g - self.square)
        move = self.mean / (1 - 0.9**self.steps) / (np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8)
        self.weights -= self.rate * (move + DECAY * self.weights)

    def result(self) -> tuple[int, np.ndarray]:
        if self.waiting:
            self.step()
        return self.rows, self.weights


def fit_network(
    rows: DataFrame, initial: np.ndarray, dim: int, hidden: int, passes: int, batch: int, rate: float, bucket_rows: int = BUCKET_ROWS
) -> MultilayerPerceptronClassificationModel:
    """Train on ``review_id, features, label`` (0.0 or 1.0), starting from ``initial`` weights."""
    rows = rows.select("review_id", vector_to_array("features").alias("x"), F.col("label").cast("int").alias("y"))
    weights = np.asarray(initial, float)
    buckets = -(-rows.count() // bucket_rows)
    for k in range(passes):

        def train(parts: Iterator[pd.DataFrame], weights=weights) -> Iterator[pd.DataFrame]:
            current, trainer = None, None
            for part in parts:
                for bucket, own in part.groupby("bucket", sort=False):
                    if bucket != current:
                        if trainer:
                            yield done(current, trainer)
                        current, trainer = bucket, BucketTrainer(weights, hidden, batch, rate)
                    trainer.feed(own["x"].tolist(), own["y"].tolist())
            if trainer:
                yield done(current, trainer)

        def done(bucket: int, trainer: BucketTrainer) -> pd.DataFrame:
            n, found = trainer.result()
            return pd.DataFrame({"bucket": [bucket], "n": [n], "weights": [found]})

        dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int"))
        dealt = dealt.withColumn("place", F.xxhash64("review_id", F.lit(k))).repartition(buckets, "bucket")
        dealt = dealt.sortWithinPartitions("bucket", "place", "review_id").select("bucket", "x", "y")
        found = dealt.mapInPandas(train, "bucket int, n long, weights array<double>")
        # Decimals add up exactly, so that the mean doesn't depend on the order of the buckets.
        share = found.select("n", F.posexplode("weights").alias("place", "w")).select("place", "n", (F.col("w") * F.col("n")).cast("decimal(38,12)").alias("w"))
        total = share.groupBy("place").agg(F.sum("w").cast("double").alias("w"), F.sum("n").alias("n")).collect()
        weights = np.array([r.w / r.n for r in sorted(total)])
    # no further iteration: this only puts the weights into MLlib's model
    shell = MultilayerPerceptronClassifier(layers=[dim, hidden, 2], solver="gd", maxIter=0, initialWeights=weights.tolist())
    return shell.fit(rows.limit(1).select(F.col("y").cast("double").alias("label"), array_to_vector("x").alias("features")))

"""Estimate true labels from several annotators' ratings, weighing each annotator by its reliability.

Reviews that got the same ratings from the same annotators get the same estimate. So one
aggregation counts these patterns, the rounds run over the patterns alone, and a join brings
the estimates back. With n annotators and three labels there are fewer than 4**n patterns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = (-1, 0, 1)
NAMES = ("p_negative", "p_neutral", "p_positive")


def weigh_annotators(patterns: list[list[tuple[str, int]]], counts: np.ndarray, rounds: int) -> np.ndarray:
    """Probability of each label for each pattern of (annotator, rating), after a number of rounds.

    A round estimates from the last one's probabilities how common each label is and how often
    each annotator gives each rating to it, and from these the probabilities anew.
    """
    annotators = sorted({a for pattern in patterns for a, _ in pattern})
    given = np.zeros((len(patterns), len(annotators), len(LABELS)))
    for k, pattern in enumerate(patterns):
        for annotator, rating in pattern:
            given[k, annotators.index(annotator), LABELS.index(rating)] = 1
    share = given.sum(axis=1)
    share /= share.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = share * counts[:, None]
        prior = weight.sum(axis=0) / counts.sum()
        rate = np.einsum("pk,pal->akl", weight, given)
        total = rate.sum(axis=2, keepdims=True)
        rate = np.divide(rate, total, out=np.zeros_like(rate), where=total > 0)
        chance = np.einsum("akl,pal->pak", rate, given)
        chance[given.sum(axis=2) == 0] = 1
        share = prior * chance.prod(axis=1)
        share /= share.sum(axis=1, keepdims=True)
    return share


def estimate_true_labels(ratings: DataFrame, rounds: int = 50) -> DataFrame:
    """Each review's most probable label from ``review_id, annotator, rating``, one row per cell.

    Returns ``review_id, ratings`` (their number), ``p_negative, p_neutral, p_positive`` and
    ``label``: the smallest of those within 1e-9 of the highest probability. Ratings other than
    -1, 0 and 1 are ignored.
    """
    pattern = F.array_sort(F.collect_list(F.struct("annotator", "rating"))).alias("pattern")
    rated = ratings.where(F.col("rating").isin(*LABELS)).groupBy("review_id").agg(pattern)
    found = rated.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).orderBy("pattern").collect()
    schema = "pattern array<struct<annotator:string,rating:int>>, " + ", ".join(f"{n} double" for n in NAMES)
    rows = []
    if found:
        patterns = [[tuple(cell) for cell in r["pattern"]] for r in found]
        shares = weigh_annotators(patterns, np.array([r["n"] for r in found], float), rounds)
        rows = [(p, *map(float, s)) for p, s in zip(patterns, shares)]
    estimates = ratings.sparkSession.createDataFrame(rows, schema)
    near = [F.when(F.col(name) >= F.greatest(*NAMES) - 1e-9, label) for label, name in zip(LABELS, NAMES)]
    size = F.size("pattern").cast("int").alias("ratings")
    return rated.join(estimates, "pattern").select("review_id", size, *NAMES, F.coalesce(*near).cast("int").alias("label"))

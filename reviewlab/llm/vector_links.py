"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one and projected on a few principal directions. Sorting by
grid cell, first direction first, puts close vectors into nearby intervals of the sequence.
Pairs of intervals are joined recursively: a pair whose bounding boxes lie farther apart than
the threshold allows is skipped with everything below it. What remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.components import connected_components
from reviewlab.llm.mapping import share
from reviewlab.llm.scratch import written

DIRECTIONS = 6
SAMPLE = 10_000
INTERVAL = 2048


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Leading directions of at most 10,000 unit vectors; they steer the order, never the result."""
    rows = vectors.select("vector").limit(SAMPLE).toPandas()["vector"]
    sample = np.stack([np.asarray(v, float) for v in rows])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][: min(DIRECTIONS, width)]


def close_intervals(low: np.ndarray, high: np.ndarray, reach: float, first: int | None = None) -> list[tuple[int, int]]:
    """Pairs of intervals, each with itself too, whose boxes lie within ``reach`` of each other.

    With ``first``, only that interval's pairs with itself and later ones.
    """
    found, open_pairs = [], [((0, len(low)), (0, len(low))) if first is None else ((first, first + 1), (first, len(low)))]
    while open_pairs:
        (a, b), (c, d) = open_pairs.pop()
        if a >= b or c >= d:
            continue
        gap = np.maximum(0, np.maximum(low[a:b].min(axis=0) - high[c:d].max(axis=0), low[c:d].min(axis=0) - high[a:b].max(axis=0)))
        if gap @ gap > reach**2:
            continue
        if b - a == 1 and d - c == 1:
            found.append((a, c))
        elif (a, b) == (c, d):
            m = (a + b) // 2
            open_pairs += [((a, m), (a, m)), ((a, m), (m, b)), ((m, b), (m, b))]
        elif b - a >= d - c:
            m = (a + b) // 2
            open_pairs += [((a, m), (c, d)), ((m, b), (c, d))]
        else:
            m = (c + d) // 2
            open_pairs += [((a, b), (c, m)), ((a, b), (m, d))]
    return found


def _placed(directions: np.ndarray, cell: float):
    """Grid cells of each vector's projection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _units(batch.column(2).to_pylist())
                cells = np.floor(unit @ directions.T / cell).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))], names=["node", "copies", "vector", "cells"])

    return run


def _units(vectors: list) -> np.ndarray:
    full = np.array(vectors, float)
    return full / np.linalg.norm(full, axis=1, keepdims=True)


def _cut(directions: np.ndarray):
    """Number the intervals of a sorted partition and give each row its interval and projection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            if batch.num_rows:
                interval = first + (seen + np.arange(batch.num_rows)) // INTERVAL
                seen += batch.num_rows
                at = _units(batch.column(2).to_pylist()) @ directions.T
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(interval), pa.array(at.tolist(), pa.list_(pa.float64()))], names=["node", "copies", "vector", "interval", "at"])

    return run


def _paired(boxes: Callable[[], tuple[np.ndarray, np.ndarray, np.ndarray]], reach: float):
    """For each interval by its place, its pairs with itself and later ones: a row per side of a pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, low, high = boxes()
        for batch in batches:
            for k in batch.column(0).to_pylist():
                other = np.array([c for _, c in close_intervals(low, high, reach, k)], np.int64)
                for side, own, at in ((0, other, np.full(other.size, k)), (1, other[other != k], other[other != k])):
                    yield pa.RecordBatch.from_arrays([pa.array(k * len(names) + own), pa.array(np.full(own.size, side, np.int32)), pa.array(names[at])], names=["pair", "side", "interval"])

    return run


def _compare(least: float):
    """Number of links per vector and a spanning forest of the links, for one pair of intervals."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        same = right.empty
        right = left if same else right
        a, b = np.array(left["vector"].tolist(), float), np.array(right["vector"].tolist(), float)
        norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        linked = np.empty((len(a), len(b)), bool)
        for k in range(0, len(a), 512):
            linked[k : k + 512] = a[k : k + 512] @ b.T / (norm_a[k : k + 512, None] * norm_b) >= least
        nodes_a, nodes_b = left["node"].to_numpy(), right["node"].to_numpy()
        if same:
            np.fill_diagonal(linked, False)
        out = [pd.DataFrame({"a": nodes_a, "b": nodes_a, "n": linked @ right["copies"].to_numpy()})]
        if not same:
            out.append(pd.DataFrame({"a": nodes_b, "b": nodes_b, "n": left["copies"].to_numpy() @ linked}))
        rest = linked.any(axis=1)
        while rest.any():
            rows = np.zeros(len(a), bool)
            front = rows.copy()
            front[rest.argmax()] = True
            columns = np.zeros(len(b), bool)
            while front.any():
                rows |= front
                new = linked[front].any(axis=0) & ~columns
                columns |= new
                front = linked[:, new].any(axis=1) & ~rows
            members = np.concatenate([nodes_a[rows], nodes_b[columns]])
            out.append(pd.DataFrame({"a": members, "b": members.min(), "n": 0}))
            rest &= ~rows
        found = pd.concat(out, ignore_index=True)
        return found[(found["n"] > 0) | (found["a"] != found["b"])]

    return run


def link_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``least``.

    Returns one row per input row: ``id, n_links`` (other rows linked directly) and
    ``component_id`` (the smallest id reachable by links, its own included). Vectors that are
    null, empty or zero, or hold a null or a value that isn't finite, link with nothing, nor do
    vectors of different lengths with each other. Equal vectors are compared once, whatever
    their number. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = written(rows.withColumn("node", F.when(usable, F.xxhash64("vector"))), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"), F.first("vector").alias("vector"))
    nodes = written(nodes, "distinct-vectors")
    found = None
    for (width,) in nodes.select(F.size("vector")).distinct().collect():
        part = _links(nodes.where(F.size("vector") == width).select("node", "copies", "vector"), width, least)
        found = part if found is None else found.unionAll(part)
    if found is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = written(found, "vector-links")
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    nodes = nodes.drop("vector").join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    roots = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    nodes = written(nodes.join(roots, "component").select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "vector-groups")
    own = F.col("node").isNull()
    return rows.join(nodes, "node", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(own, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _links(nodes: DataFrame, width: int, least: float) -> DataFrame:
    """``a, b, n``: edges of a spanning forest (n is 0), and links counted for a node (a equals b)."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    directions = principal_directions(nodes, width)
    cells = nodes.mapInArrow(_placed(directions, max(reach, 1e-3)), "node long, copies long, vector array<double>, cells array<int>")
    ordered = cells.repartitionByRange(*(F.col("cells")[k] for k in range(len(directions))), "node").sortWithinPartitions("cells", "node")
    placed = ordered.drop("cells").mapInArrow(_cut(directions), "node long, copies long, vector array<double>, interval long, at array<double>")
    placed = written(placed, "intervals")
    bounds = [f(F.col("at")[k]).alias(f"{name}{k}") for name, f in (("low", F.min), ("high", F.max)) for k in range(len(directions))]
    boxes = placed.groupBy("interval").agg(*bounds).toPandas().sort_values("interval")
    edges = boxes.to_numpy(float)[:, 1:]
    shared = share(nodes.sparkSession, (boxes["interval"].to_numpy(np.int64), edges[:, : len(directions)], edges[:, len(directions) :]))
    sides = nodes.sparkSession.range(len(boxes)).mapInArrow(_paired(shared, reach), "pair long, side int, interval long")
    sides = written(sides, "interval-pairs")  # its size decides how it is joined
    return placed.drop("at").join(sides, "interval").groupBy("pair").applyInPandas(_compare(least), "a long, b long, n long")

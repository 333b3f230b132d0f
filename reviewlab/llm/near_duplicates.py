"""Groups of near-duplicate texts by SuperMinHash, banding and exact confirmation.

Plan: one pass turns every text into its set of word shingles and a SuperMinHash signature,
whose bands are hashed to keys. Texts that share a key fall into one candidate cluster.
Inside clusters, the sizes of intersections are counted exactly in blocks of bounded size, and
only a spanning forest of the links leaves a task. A large cluster first compares its blocks
with one of them, which joins a group of near copies at a cost linear in its size; only texts
that are then still apart meet all blocks. Equal sets are one node from the start, so a group
of exact copies costs as much as one text, whatever its size.

Bands of 6 values, 48 of them, miss a pair at similarity 0.8 once in about 2 million, and a
more similar pair less often.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.components import connected_components
from reviewlab.llm.few import may_hold
from reviewlab.llm.mapping import map_texts
from reviewlab.llm.scratch import written
from reviewlab.llm.words import binary_slices, mix, shingles

ROWS, BANDS = 6, 48
BLOCK = 512
_EMPTY = np.uint64(2**64 - 1)
_STEP = 0x9E3779B97F4A7C15


def superminhash(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of ``size`` registers, one row per set ``values[bounds[k]:bounds[k + 1]]``.

    In step j every element puts j plus a random fraction into the register that comes j-th
    in the element's own random permutation; a register keeps the least. Later steps only
    write larger values, so a set is finished once its registers are full: after a few steps
    for a long set. An empty set leaves its registers at the greatest value.
    """
    sets = len(bounds) - 1
    out = np.full((sets, size), _EMPTY)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    drawn = np.zeros((4, values.size), np.int16)  # the permutations' swaps so far
    for j in range(size):
        if not values.size:
            break
        r = mix(values + np.uint64((j + 1) * _STEP % 2**64))
        pick = (j + (r & np.uint64(0xFFFFFF)) % np.uint64(size - j)).astype(np.int16)
        if j == len(drawn):
            drawn = np.concatenate([drawn, np.zeros_like(drawn)])
        drawn[j] = pick
        for i in range(j - 1, -1, -1):
            pick = np.where(pick == drawn[i], np.int16(i), pick)
        np.minimum.at(flat, owner * size + pick, (r >> np.uint64(12)) | np.uint64(j << 52))
        full = np.ones(sets, bool)
        open_sets = np.unique(owner)
        full[open_sets] = (out[open_sets] != _EMPTY).all(axis=1)
        live = ~full[owner]
        if live.mean() < 0.7:
            values, owner, drawn = values[live], owner[live], drawn[:, live]
    return out


def _sketch(size: int):
    """Size of a text's set, a hash of the whole set, and the keys of its signature's bands."""

    def apply(texts: pa.Array) -> list[pa.Array]:
        values, bounds = shingles(texts, size)
        count = np.diff(bounds)
        signature = superminhash(values, bounds, ROWS * BANDS).reshape(-1, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2])
        for k in range(ROWS):
            key = mix(key * np.uint64(_STEP) + signature[:, :, k])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
        node = mix(total[bounds[1:]] - total[bounds[:-1]] + count.astype(np.uint64))
        at = np.concatenate([[0], np.cumsum((count > 0) * BANDS)]).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(at), pa.array(key[count > 0].reshape(-1).view(np.int64)))
        return [pa.array(count), pa.array(node.view(np.int64), mask=count == 0), bands]

    return apply


def _links(percent: int):
    """Exact links among the sets of one or two blocks, as a spanning forest."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([s.size for s in sets])
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = seen[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float64)
        for start in range(0, int(column[-1]) + 1 if column.size else 0, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        return spanning_forest(linked, group["node"].to_numpy())

    return run


def spanning_forest(linked: np.ndarray, nodes: np.ndarray) -> pd.DataFrame:
    """Edges ``a, b`` from every linked node to its group's first node, for a symmetric matrix of links."""
    np.fill_diagonal(linked, True)
    root = np.arange(len(nodes))
    left = np.flatnonzero(linked.sum(axis=1) > 1)
    while left.size:
        reach = np.zeros(len(nodes), bool)
        front = left[:1]
        while front.size:
            reach[front] = True
            front = np.flatnonzero(linked[front].any(axis=0) & ~reach)
        root[reach] = left[0]
        left = left[~reach[left]]
    moved = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rooms for the pairs of a cluster that its first block has neither compared nor joined.

    Texts in the cluster's largest group are linked already. Each other text meets all blocks, so
    every pair that could still join two groups shares a room.
    """
    members = members.where("blocks > 2 and block > 0").join(groups.select("node", F.col("component").alias("linked")), "node", "left")
    members = members.withColumn("linked", F.coalesce("linked", "node"))
    sizes = members.groupBy("component", "linked").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "linked"))["linked"].alias("largest"), (F.sum("n") - F.max("n")).alias("others"))
    largest = largest.where("others > 0").withColumn("turns", F.ceil(F.col("others") / BLOCK))
    members = members.join(largest, "component").withColumn("turn", F.pmod(F.xxhash64("node", F.lit(1)), "turns"))
    as_member = F.expr("transform(sequence(0L, turns - 1L), t -> block * turns + t)")
    as_other = F.expr("transform(sequence(1L, blocks - 1L), b -> b * turns + turn)")
    rooms = F.when(F.col("linked") == F.col("largest"), as_member).otherwise(F.array_union(as_member, as_other))
    return written(members.select("row", "node", "component", rooms.alias("rooms")), "apart")


def _groups(docs: DataFrame,id_col: str, text_col: str, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their sketches (columns ``c0, c1, ...``), and ``node, least``: the first row of each set's group."""
    columns = [f"c{k}" for k in range(len(docs.columns))]
    rows = docs.toDF(*columns).select(F.monotonically_increasing_id().alias("row"), "*")
    text, key = columns[docs.columns.index(text_col)], columns[docs.columns.index(id_col)]
    rows = rows.withColumn(text, F.col(text).cast("string"))
    sketch = written(map_texts(rows, text, lambda: _sketch(words), "size long, node long, bands array<long>"), "sketches")

    bands = sketch.select("node", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = written(met.select("band", "low"), "bands")
    bands = bands.where(may_hold(met, "band")("band"))
    near = connected_components(bands.join(met, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))

    rooms = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    near = near.join(rooms, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    one = sketch.select("row", "node").join(near, "node").groupBy("node", "component", "block", "blocks").agg(F.min("row").alias("row"))
    one = written(one, "clusters")

    def compared(members: DataFrame) -> DataFrame:
        """Links among the texts of each room; ``members`` lists the rooms of each text."""
        texts = sketch.select("row", F.col(text).alias("text")).where(may_hold(members, "row")("row")).join(members, "row").drop("row")
        sets = map_texts(texts, "text", lambda: lambda texts: [binary_slices(*shingles(texts, words))], "shingles binary").drop("text")
        sets = sets.select("component", F.explode("rooms").alias("room"), "node", "shingles")
        return written(sets.groupBy("component", "room").applyInPandas(_links(percent), "a long, b long"), "links")

    hubs = F.when(F.expr("block = 0 and blocks > 1"), F.expr("sequence(1L, blocks - 1L)")).otherwise(F.array(F.col("block").cast("long")))
    links = compared(one.select("row", "node", "component", hubs.alias("rooms")))
    groups = connected_components(links)
    apart = _still_apart(one, groups)
    if not apart.isEmpty():
        groups = connected_components(links.unionAll(compared(apart)))

    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("id"), "row")
    nodes = sketch.where("node is not null").select("node", order.alias("own")).groupBy("node").agg(F.min("own").alias("least"))
    nodes = nodes.join(groups, "node", "left")
    roots = nodes.where("component is not null").groupBy("component").agg(F.min("least").alias("root"))
    named = nodes.join(roots, "component", "left").select("node", F.coalesce("root", "least").alias("least"))
    return sketch, written(named, "groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets overlap: ``100 * intersection >= percent * union``.

    Returns one row per input row: ``id, n_shingles`` (distinct ones) and ``component_id``,
    the smallest id reachable by links, its own included.

    Null and empty texts have no shingles and are linked with nothing, each its own group.
    Rows that repeat an id are compared like any others. A null id never names a group unless
    all ids of the group are null. Other columns are ignored.
    """
    sketch, groups = _groups(docs.select(id_col, text_col), id_col, text_col, words, percent)
    return sketch.join(groups, "node", "left").select(
        F.col("c0").alias("id"), F.col("size").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("c0")).otherwise(F.col("least.id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of :func:`near_duplicates`: that with the smallest id.

    If rows repeat an id and a text, exactly one stays. Rows without words all stay. All
    columns are kept.
    """
    sketch, groups = _groups(docs, id_col, text_col, words, percent)
    dropped = written(sketch.select("row", "node").join(groups, "node").where("row != least.row").select("row"), "dropped")
    gone = may_hold(dropped, "row")("row")
    rows = sketch.drop("size", "node", "bands")
    kept = rows.where(~gone).unionAll(rows.where(gone).join(dropped, "row", "left_anti"))
    return kept.drop("row").toDF(*docs.columns)

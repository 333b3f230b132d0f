"""Dense positions in a total order without funnelling the data through one task.

A ``row_number()`` over an unpartitioned window moves every row into a single task. Instead,
the rows are range-sorted across the cluster, each row is tagged with
``monotonically_increasing_id`` (partition index in the upper bits, row index within the
partition in the lower bits), the tagged copy is checkpointed so both passes see the same
rows, and per-partition counts (one row per partition) turn the tags into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.sources.store import cut_lineage

_LOW_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be total)."""
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over this small table is cheap.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = tagged.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_off", "_mid")


def group_positions(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """1-based position within each group, for groups of any size (a hot group is split)."""
    ranked = global_positions(df, [F.col(c) for c in group_cols] + order, "_g")
    starts = ranked.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(group_cols)]).agg(
        F.min("_g").alias("_start")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(group_cols)]
    return (
        ranked.join(starts, cond)
        .withColumn(name, F.col("_g") - F.col("_start") + 1)
        .drop("_g", "_start", *[f"_k{i}" for i in range(len(group_cols))])
    )


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The ``k`` best rows per group, ranked 1..k.

    ``row_number() <= k`` is planned with a per-partition group limit before the shuffle,
    so at most ``k`` rows per group and partition move, however large a group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)

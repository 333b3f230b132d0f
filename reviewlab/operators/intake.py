"""Review intake: the current version of every review.

The feed re-delivers rows and sends edits under the same ``review_id``. The current table keeps
the version with the latest ``ingested_at``; rows equal in (``review_id``, ``ingested_at``) are
identical, so re-deliveries collapse. One hash aggregation by ``review_id`` does it, and the
result stays hash-partitioned by ``review_id`` for every later per-review join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.text import strip_trailing_semicolons

CURRENT_COLUMNS = ["review_id", "text", "dataset", "venue_id", "posted_at", "ingested_at"]


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its latest version, with the trailing ``;`` run removed."""
    latest = reviews.groupBy("review_id").agg(
        F.max_by(F.struct("input", "dataset", "venue_id", "posted_at", "ingested_at"), F.col("ingested_at")).alias("r")
    )
    return latest.select(
        "review_id",
        strip_trailing_semicolons(F.col("r.input")).alias("text"),
        F.col("r.dataset").alias("dataset"),
        F.col("r.venue_id").alias("venue_id"),
        F.col("r.posted_at").alias("posted_at"),
        F.col("r.ingested_at").alias("ingested_at"),
    )


def trailing_semicolon_counts(reviews: DataFrame) -> DataFrame:
    """Per data set: raw rows, rows ending in ``;``, in ``;;``, and rows without text."""
    inp = F.col("input")
    return reviews.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(inp.endswith(";")).alias("ending"),
        F.count_if(inp.endswith(";;")).alias("multiple"),
        F.count_if(inp.isNull()).alias("null_input"),
    )

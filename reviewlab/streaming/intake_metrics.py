"""Count new reviews, edits and re-deliveries while the review feed arrives.

Every micro-batch appends the ids and times of what arrived, without texts, to a table. A batch
that is replayed after a stop appends equal rows, which count once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.sources.tables import SCHEMAS

_ARRIVALS = "review_id long, ingested_at timestamp, batch_file string, rows long, batch long"


def count_arrivals(arrivals: DataFrame, by: str) -> DataFrame:
    """Rows, new reviews, edits and re-deliveries per value of ``by``.

    The first row of a review and time is a delivery, later ones are re-deliveries. A delivery
    is new if nothing earlier is known of the review, else an edit.
    """
    first = F.min("ingested_at").over(Window.partitionBy("review_id"))
    turn = F.row_number().over(Window.partitionBy("review_id", "ingested_at").orderBy("batch", "batch_file"))
    marked = arrivals.select("*", (F.col("ingested_at") == first).alias("is_first"), (turn == 1).alias("delivered"))
    return marked.groupBy(by).agg(
        F.sum("rows").alias("rows"),
        F.count_if(F.col("delivered") & F.col("is_first")).alias("new_reviews"),
        F.count_if(F.col("delivered") & ~F.col("is_first")).alias("edits"),
        (F.sum("rows") - F.count_if("delivered")).alias("redeliveries"),
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every micro-batch; a replayed one reported the same again and counts once."""
    return spark.read.parquet(os.path.join(folder, "reports")).dropDuplicates(["batch"])


def stream_intake_metrics(spark: SparkSession, reviews_path: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Run the feed to the end of its input; return the counts per delivery file.

    ``folder`` keeps the stream's ``checkpoint``, its ``arrivals`` and ``reports``: the same
    counts for each micro-batch, judged by what had arrived until then (see :func:`read_reports`).
    """
    arrivals = os.path.join(folder, "arrivals")

    def arrived() -> DataFrame:
        return spark.read.schema(_ARRIVALS).parquet(arrivals).distinct()

    def handle(batch: DataFrame, number: int) -> None:
        own = batch.groupBy("review_id", "ingested_at", "batch_file").agg(F.count(F.lit(1)).alias("rows"))
        own.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(arrivals)
        known = arrived().where(F.col("batch") <= number)
        touched = known.join(known.where(F.col("batch") == number).select("review_id").distinct(), "review_id", "left_semi")
        count_arrivals(touched, "batch").where(F.col("batch") == number).write.mode("append").parquet(os.path.join(folder, "reports"))

    reader = spark.readStream.schema(SCHEMAS["reviews"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feed = reader.parquet(reviews_path).select("review_id", "ingested_at", "batch_file")
    query = feed.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint")).foreachBatch(handle).trigger(availableNow=True).start()
    query.awaitTermination()
    return count_arrivals(arrived(), "batch_file")

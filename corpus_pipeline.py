"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; :func:`run` writes each
result as Parquet and gives the copy to the next stage. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.llm import stages
from reviewlab.llm.scratch import written

STAGES = [
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("benchmark", stages.drop_benchmark_copies),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs

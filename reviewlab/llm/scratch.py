"""Intermediate tables of one run, under the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlab.sources.store import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name that no other run uses; whoever writes to it creates it."""
    return f"{shared_root(spark).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and go on from the copy: short lineage, safe when executors are lost."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

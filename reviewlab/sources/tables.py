"""Declared schemas and readers for the review tables.

Every table is read with a declared schema, so a file with a drifted or inferred type fails
loudly instead of silently changing the plan. Parquet is the default format: the scans get
column pruning and filter push-down for free.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions.text import strip_trailing_semicolons

SCHEMAS: dict[str, T.StructType] = {
    "reviews": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("input", T.StringType()),
            T.StructField("dataset", T.StringType()),
            T.StructField("venue_id", T.LongType()),
            T.StructField("posted_at", T.TimestampType()),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("batch_file", T.StringType()),
        ]
    ),
    "annotation_log": T.StructType(
        [
            T.StructField("call_id", T.LongType()),
            T.StructField("review_id", T.LongType()),
            T.StructField("annotator", T.StringType()),
            T.StructField("round", T.IntegerType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("response", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    ),
    "adjudications": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("reviewer", T.StringType()),
            T.StructField("decided_at", T.TimestampType()),
            T.StructField("note", T.StringType()),
        ]
    ),
    "term_counts": T.StructType([T.StructField("term", T.StringType()), T.StructField("count", T.LongType())]),
    "word_lists": T.StructType([T.StructField("list_name", T.StringType()), T.StructField("word", T.StringType())]),
    "phrase_rules": T.StructType(
        [
            T.StructField("priority", T.IntegerType()),
            T.StructField("pass_no", T.IntegerType()),
            T.StructField("phrase", T.StringType()),
            T.StructField("replacement", T.StringType()),
        ]
    ),
    "lemmas": T.StructType([T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())]),
    "valence": T.StructType(
        [T.StructField("token", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("kind", T.StringType())]
    ),
    "emoji_names": T.StructType([T.StructField("sequence", T.StringType()), T.StructField("name", T.StringType())]),
    "token_vectors": T.StructType(
        [T.StructField("token", T.StringType()), T.StructField("vector", T.ArrayType(T.FloatType()))]
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


RAW_REVIEW_SCHEMA = T.StructType([T.StructField("review_id", T.LongType()), T.StructField("input", T.StringType())])


def load_raw_reviews(spark: SparkSession, files: dict[str, str], sep: str = "|") -> DataFrame:
    """Load raw delimited review files into one table: ``review_id, dataset, text``.

    ``files`` maps each data set to its file or folder. The first column has no name and holds
    the id; the second is called ``input`` or ``input;``. Texts may hold delimiters, quotes and
    line breaks where they are quoted, and lose only a trailing run of ``;``. A missing and an
    empty text are both null. Such records can't be split, so each file is read by one task.
    """
    found = []
    for dataset, path in files.items():
        raw = spark.read.schema(RAW_REVIEW_SCHEMA).options(header=True, sep=sep, quote='"', escape='"', multiLine=True, mode="FAILFAST").csv(path)
        text = F.when(F.col("input") != "", strip_trailing_semicolons(F.col("input")))
        found.append(raw.select("review_id", F.lit(dataset).alias("dataset"), text.alias("text")))
    return reduce(DataFrame.unionAll, found)

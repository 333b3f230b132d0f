"""Stages that filter, clean and pack a documents table, each ``(spark, docs, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm import decontamination, packing, secret_scan
from reviewlab.llm.language_id import UNKNOWN, UNLEARNED, fit_language_codes, identify_languages
from reviewlab.llm.mapping import unused_name
from reviewlab.llm.near_duplicates import drop_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter or in a language that the model, learned from the table's own, doesn't know.

    If no row has a language, nothing can be told apart and all rows stay. Learned from a few short
    texts, the model drops only those without a letter.
    """
    model = fit_language_codes(docs)
    if not model.languages:
        return docs
    names = tuple(unused_name(docs, n) for n in ("lang_pred", "lang_score", "lang_ambiguous", "lang_evidence"))
    found = identify_languages(docs, model, names=names)
    return found.where((F.col(names[0]) != UNKNOWN) & (F.col(names[3]) >= UNLEARNED)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table in ``folder``."""
    return decontamination.drop_benchmark_copies(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in sequences of 1,024 tokens; one row per piece."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")

"""The operators applied to whole tables in a folder: documents, pages, embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.collocations import top_collocations
from reviewlab.llm.decontamination import find_benchmark_copies
from reviewlab.llm.language_id import fit_language_codes, identify_languages
from reviewlab.llm.language_model import fit_trigram_model, score_texts
from reviewlab.llm.main_text import extract_main_text, learn_weights
from reviewlab.llm.near_duplicates import near_duplicates
from reviewlab.llm.packing import pack_documents
from reviewlab.llm.secret_scan import scan_secrets
from reviewlab.llm.token_counts import count_tokens
from reviewlab.llm.token_files import read_token_files, write_token_files
from reviewlab.llm.vector_links import link_vectors
from reviewlab.llm.web_archive import archive_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _remainder(divisor: int, key: str = "doc_id"):
    """A stable split of the documents: the remainder of the id's checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes and tokens has each document, and which exceed a context of 4,096 tokens?"""
    return count_tokens(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in? A third of the documents is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"))
    model = fit_language_codes(docs.where(_remainder(3) != 1))
    return identify_languages(docs.drop("lang"), model).drop("text")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a benchmark item, verbatim or with other numbers, names or units?"""
    return find_benchmark_copies(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Which secrets does each document hold, and where?"""
    return scan_secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, on shingles of four words?"""
    found = near_duplicates(_table(spark, folder, "documents"), words=4, percent=80).withColumnRenamed("id", "doc_id")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each piece of each document lie in training sequences of 1,024 tokens?"""
    return pack_documents(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is the article of each web page, without menus, adverts and other furniture?"""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).drop("html")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document under a trigram model of six sevenths of the documents?"""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce(_remainder(7) == 2, F.lit(False)).alias("held_out"))
    return score_texts(docs, fit_trigram_model(docs.where(_remainder(7) != 2))).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are close to each other, and which one stands for each group?"""
    found = link_vectors(_table(spark, folder, "embeddings"), least=0.9).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How is each page stored in the web archives, in the order of their capture index?"""
    found = archive_pages(_table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where do each document's token ids lie in the token files, in the order of document ids?"""
    files = write_token_files(_table(spark, folder, "documents"))
    return read_token_files(files).withColumnRenamed("id", "doc_id")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Which two or three words stand together more often than chance, in each language?"""
    return top_collocations(_table(spark, folder, "documents"))

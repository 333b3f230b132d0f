"""Fitted text features: scaling, vocabulary, bag of words, TF-IDF, latent semantic
components, averaged token vectors and token-id encoding.

Long-format results ``(review_id, term, term_index, value)`` are built with joins and
aggregations, so no per-review vector ever has to fit one machine's memory; the classifiers
read the same quantities as sparse MLlib vectors built in the JVM.
"""

from __future__ import annotations

from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.functions.lexicon import Lookup
from reviewlab.operators.ranking import global_positions

# Singular values below this share of the largest are rounding noise of the squared matrix.
RANK_CUT = 1e-7

# Up to this many terms, the squared matrix (at most 128 MB) is summed in one pass and solved at once.
GRAM_TERMS = 4096

# MLlib's eigenvalue solver keeps static state, so fits on several threads take turns.
_ONE_SOLVER = Lock()

NUMERIC = ("has_number", "has_rating_number", "text_length", "n_tokens", "sentiment")


def scaler_stats(fit: DataFrame, cols=NUMERIC) -> dict:
    """Mean and population deviation of each column over the fit rows (one aggregation)."""
    row = fit.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols}


def scale_columns(df: DataFrame, stats: dict, prefix: str = "") -> list:
    """(x - mean) / std, or x - mean when std is 0, as double columns."""
    out = []
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double") - F.lit(m)
        out.append((x / F.lit(s) if s != 0 else x).alias(prefix + c))
    return out


def terms(c) -> "F.Column":
    """Vectorizer terms: lower-cased maximal runs of two or more word characters."""
    return tx.word_runs(F.coalesce(c, F.lit("")), min_len=2)


def fit_vocabulary(fit_terms: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Distinct terms of the fit rows with their idf and position in code-point order.

    idf(t) = ln((1 + n) / (1 + df(t))) + 1 with n fit rows and df(t) rows containing t.
    """
    n = fit_terms.count()
    dfs = (
        fit_terms.select(F.explode(F.array_distinct(terms_col)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    ranked = global_positions(dfs, [F.col("term").asc()], "pos")
    return ranked.select(
        "term",
        (F.col("pos") - 1).cast("int").alias("term_index"),
        (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"),
    )


def term_counts(docs: DataFrame, vocab: DataFrame, terms_col: str = "terms") -> DataFrame:
    """(review_id, term, term_index, occurrences, idf) for vocabulary terms present in each review."""
    occ = docs.select("review_id", F.explode(terms_col).alias("term")).groupBy("review_id", "term").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return occ.join(vocab.select("term", "term_index", "idf"), "term").select("review_id", "term", "term_index", "occurrences", "idf")


def tfidf_weights(counts: DataFrame) -> DataFrame:
    """(review_id, term, term_index, weight): count x idf, scaled to unit Euclidean norm."""
    raw = counts.withColumn("raw", F.col("occurrences") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("review_id")))
    return raw.select("review_id", "term", "term_index", (F.col("raw") / norm).alias("weight")).where(F.col("weight") != 0)


def fit_lsa(fit_vectors: DataFrame, vector_col: str, k: int = 100) -> np.ndarray:
    """Top right singular vectors (vocabulary x k) of the uncentred TF-IDF matrix.

    Up to ``GRAM_TERMS`` terms they are the eigenvectors of the squared matrix, which one pass
    over the rows sums up; for more, MLlib's ARPACK makes a pass per matrix-vector product.
    k is reduced to the matrix rank. Each vector is signed so that its largest-magnitude entry
    is positive, ties to the lower index.
    """
    rows = MLUtils.convertVectorColumnsFromML(fit_vectors.select(vector_col), vector_col).persist()
    mat = RowMatrix(rows)
    n_cols = mat.numCols()
    k_eff = int(min(k, n_cols, max(1, mat.numRows())))
    if n_cols <= GRAM_TERMS:
        values, vectors = np.linalg.eigh(mat.computeGramianMatrix().toArray())
        s = np.sqrt(np.maximum(values[::-1][:k_eff], 0.0))
        v = vectors[:, ::-1][:, :k_eff].copy()
    else:
        with _ONE_SOLVER:
            svd = mat.computeSVD(k_eff, computeU=False, rCond=RANK_CUT)
        s = np.asarray(svd.s.toArray())
        v = np.asarray(svd.V.toArray())[:, : len(s)]
    rows.unpersist()
    keep = s > s[0] * RANK_CUT if len(s) else np.array([], dtype=bool)
    v = v[:, keep]
    for j in range(v.shape[1]):
        col = v[:, j]
        top = np.max(np.abs(col))
        idx = int(np.argmax(np.abs(col) >= top - 1e-12 * max(top, 1.0)))
        if col[idx] < 0:
            v[:, j] = -col
    return v


def components_table(spark, v: np.ndarray) -> DataFrame:
    """(term_index, loadings array<double>): each term's row of the singular vectors."""
    rows = pa.table({"term_index": np.arange(len(v), dtype=np.int32), "loadings": pa.array(v.tolist(), pa.list_(pa.float64()))})
    return spark.createDataFrame(rows)


def shared_loadings(components: DataFrame) -> Broadcast:
    """The singular vectors (vocabulary x k) as one array that each worker holds once."""
    rows = components.orderBy("term_index").toArrow()["loadings"].combine_chunks()
    return components.sparkSession.sparkContext.broadcast(rows.flatten().to_numpy().reshape(len(rows), -1))


def project(term_indexes: Column, weights: Column, loadings: Broadcast) -> Column:
    """One row's weighted terms projected on the singular vectors, as array<double>; zeros without terms."""

    @F.arrow_udf("array<double>")
    def dot(index: pa.Array, weight: pa.Array) -> pa.Array:
        v = loadings.value
        sizes = index.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        index, weight = index.flatten().to_numpy(), weight.flatten().to_numpy()
        out = np.zeros((len(sizes), v.shape[1]))
        for k in range(0, len(sizes), 500):
            filled = k + np.flatnonzero(sizes[k : k + 500])
            if len(filled):
                starts = ends[filled] - sizes[filled]
                terms_here = slice(starts[0], ends[filled[-1]])
                out[filled] = np.add.reduceat(weight[terms_here, None] * v[index[terms_here]], starts - starts[0])
        return pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * v.shape[1], out.ravel())

    return dot(term_indexes, weights)


def lsa_arrays(weights: DataFrame, components: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """(review_id, lsa array<double>): TF-IDF rows projected on the components; zeros if empty."""
    rows = weights.groupBy("review_id").agg(F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias("t"))
    arrays = rows.select("review_id", project(F.col("t.term_index"), F.col("t.weight"), shared_loadings(components)).alias("lsa"))
    return ids.select("review_id").join(arrays, "review_id", "left").select(
        "review_id", F.coalesce("lsa", F.array_repeat(F.lit(0.0), k)).alias("lsa")
    )


class TokenVectors:
    """Stand-in token embeddings: mean vector per review over its first 128 word runs."""

    def __init__(self, token_vectors: DataFrame):
        rows = token_vectors.select("token", "vector").collect()
        self.dim = len(rows[0]["vector"]) if rows else 0
        self.vectors = Lookup(((r["token"], [float(x) for x in r["vector"]]) for r in rows), "array<float>")

    def with_mean_vectors(self, df: DataFrame, text_col: str, max_tokens: int = 128) -> DataFrame:
        """Add ``vector`` (array<float>, null when no listed token) and ``tokens_used``."""
        toks = F.slice(tx.word_runs(F.col(text_col)), 1, max_tokens)
        staged = df.withColumn("_vecs", F.filter(F.transform(toks, self.vectors.get), lambda v: v.isNotNull()))
        zero = F.array_repeat(F.lit(0.0), self.dim)
        total = F.aggregate("_vecs", zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
        n = F.size("_vecs")
        mean = F.transform(total, lambda x: (x / n).cast("float"))
        return (
            staged.withColumn("tokens_used", F.coalesce(n, F.lit(0)).cast("int"))
            .withColumn("vector", F.when(F.col("tokens_used") > 0, mean))
            .drop("_vecs")
        )


def token_id_encoding(df: DataFrame, token_vectors: DataFrame, text_col: str, length: int = 128) -> DataFrame:
    """Ids of the first ``length - 2`` word runs between start (2) and end (3), padded with 0.

    Listed tokens get 5 + their position in code-point order; others get 1 (unknown).
    """
    vocab = sorted(r["token"] for r in token_vectors.select("token").collect())
    ids = Lookup(((t, 5 + i) for i, t in enumerate(vocab)), "int")
    toks = F.slice(tx.word_runs(F.coalesce(F.col(text_col), F.lit(""))), 1, length - 2)
    body = F.transform(toks, lambda t: F.coalesce(ids.get(t), F.lit(1)))
    staged = df.withColumn("_body", body)
    pad = F.array_repeat(F.lit(0), F.lit(length - 2) - F.size("_body"))
    input_ids = F.concat(F.array(F.lit(2)), F.col("_body"), F.array(F.lit(3)), pad)
    return staged.withColumn("input_ids", input_ids.cast("array<int>")).withColumn(
        "attention_mask", F.transform("input_ids", lambda x: F.when(x != 0, 1).otherwise(0)).cast("array<int>")
    ).drop("_body")


def class_weights(fit: DataFrame) -> DataFrame:
    """Balanced weights n / (2 n_c) per class present."""
    counts = fit.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("n"))
    return counts.crossJoin(total).select(  # one-row total
        "target", "rows", (F.col("n") / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )

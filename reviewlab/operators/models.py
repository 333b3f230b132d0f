"""The seven review classifiers, fitted with MLlib and stored with their feature stages.

Inputs are one row per review with the structured features (full and light mode), the
processed text and the averaged token vector (see :func:`reviewlab.plans.training.model_inputs`).
Every fitted piece (scaler statistics, vocabulary and idf weights, singular vectors, the MLlib
model) is saved, so a loaded model predicts exactly as the fitted one.

Logistic regression minimises ``0.5 |w|^2 + C * sum_i(c_i * logloss_i)`` with C = 1 and
per-row class weights c_i. With term features, :mod:`reviewlab.operators.logistic` fits it in few
passes. The other models, and rows of one class, are left to MLlib, which minimises
``sum_i(c_i logloss_i) / sum_i(c_i) + regParam / 2 |w|^2``, so ``regParam = 1 / (C sum_i c_i)``
with standardisation off.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.operators import features as fx
from reviewlab.operators.logistic import fit_logistic
from reviewlab.operators.neural import fit_network
from reviewlab.sources.store import cut_lineage

MODEL_KINDS = ("dummy", "bow_lr", "tfidf_lr", "tfidf_svd_lgbm", "lsa_lr", "bert_ls", "bert_clf_loaded")

LIGHT_NUMERIC = tuple(f"light_{c}" for c in fx.NUMERIC)

LR_C = 1.0
LR_MAX_ITER = 1000
GBT_ROUNDS, GBT_DEPTH, GBT_RATE = 200, 3, 0.05
MLP_EPOCHS, MLP_BATCH, MLP_RATE, MLP_HIDDEN = 3, 8, 0.01, 16
SEED = 42
LSA_COMPONENTS = 100

_CLASSIFIER_LOADERS = {
    "lr": LogisticRegressionModel,
    "gbt": GBTClassificationModel,
    "mlp": MultilayerPerceptronClassificationModel,
}


def _text_part(kind: str) -> str | None:
    return {"bow_lr": "bow", "tfidf_lr": "tfidf", "tfidf_svd_lgbm": "lsa", "lsa_lr": "lsa"}.get(kind)


def _classifier_name(kind: str) -> str:
    return {"tfidf_svd_lgbm": "gbt", "bert_clf_loaded": "mlp"}.get(kind, "lr")


class ReviewClassifier:
    """One fitted review classifier of a given kind."""

    def __init__(self, kind: str, meta: dict, vocab: DataFrame | None = None, components: DataFrame | None = None,
                 pipeline: PipelineModel | None = None):
        if kind not in MODEL_KINDS:
            raise ValueError(f"unknown model kind {kind!r}")
        self.kind = kind
        self.meta = meta
        self.vocab = vocab
        self.components = components
        self.pipeline = pipeline

    # ------------------------------------------------------------ fitting
    @classmethod
    def fit(cls, kind: str, fit: DataFrame, shared: dict | None = None) -> "ReviewClassifier":
        """Fit on rows with ``target`` 0 or 1 (feature stages are fitted on these rows only).

        Models of several kinds that are fitted on the same rows may pass one dict as
        ``shared``: vocabulary and singular vectors are then computed once.
        """
        shared = {} if shared is None else shared
        if kind not in MODEL_KINDS:
            raise ValueError(f"unknown model kind {kind!r}")
        fit = fit.where(F.col("target").isin(0, 1))
        counts = {r["target"]: r["n"] for r in fit.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
        n = sum(counts.values())
        if n == 0:
            raise ValueError("no fit rows with target 0 or 1")
        majority = max(sorted(counts), key=lambda c: (counts[c], -c))
        meta = {"kind": kind, "majority": float(majority), "fit_rows": n}
        if kind == "dummy":
            return cls(kind, meta)
        numeric = LIGHT_NUMERIC if kind == "bert_ls" else fx.NUMERIC
        if kind != "bert_clf_loaded":
            meta["scaler"] = fx.scaler_stats(fit, numeric)
        model = cls(kind, meta)
        part = _text_part(kind)
        if part is not None:
            fit_terms = fit.select("review_id", fx.terms(F.col("processed_text")).alias("terms"))
            if "vocabulary" not in shared:
                shared["vocabulary"] = cut_lineage(fx.fit_vocabulary(fit_terms))
            model.vocab = shared["vocabulary"]
            model.meta["vocab_size"] = model.vocab.count()
        stages = model._vector_stages()
        if part == "lsa":
            if "lsa" not in shared:
                tfidf = PipelineModel(stages=model._tfidf_stages("lsa_tfidf")).transform(fit_terms)
                v = fx.fit_lsa(tfidf, "lsa_tfidf", LSA_COMPONENTS)
                shared["lsa"] = int(v.shape[1]), cut_lineage(fx.components_table(fit.sparkSession, v))
            model.meta["k"], model.components = shared["lsa"]
        if kind == "bert_clf_loaded":
            model.meta["vector_dim"] = len(fit.select("vector").first()[0])
        prepared = model._prepare(fit, stages)
        weighted = prepared.withColumn("label", F.col("target").cast("double"))
        if kind in ("bert_ls", "bert_clf_loaded"):
            weighted = weighted.withColumn("weight", F.lit(1.0))
        else:
            weighted = weighted.withColumn(
                "weight",
                F.when(F.col("target") == 0, F.lit(n / (2.0 * counts.get(0, 1)))).otherwise(F.lit(n / (2.0 * counts.get(1, 1)))),
            )
        weighted = cut_lineage(weighted.select("review_id", "features", "label", "weight"))
        if _classifier_name(kind) == "mlp":
            dim = int(model.meta["vector_dim"])
            initial = _initial_weights(weighted, dim)
            fitted = fit_network(weighted, initial, dim, MLP_HIDDEN, MLP_EPOCHS, MLP_BATCH, MLP_RATE)
        elif part in ("bow", "tfidf") and len(counts) == 2:
            fitted = fit_logistic(weighted, LR_MAX_ITER)
        else:
            fitted = model._classifier(n).fit(weighted)
        model.pipeline = PipelineModel(stages=stages + [fitted])
        return model

    def _classifier(self, n: int):
        name = _classifier_name(self.kind)
        if name == "gbt":
            return GBTClassifier(
                featuresCol="features", labelCol="label", weightCol="weight", maxIter=GBT_ROUNDS, maxDepth=GBT_DEPTH,
                stepSize=GBT_RATE, seed=SEED, checkpointInterval=10,
            )
        return LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / (LR_C * n),
            elasticNetParam=0.0, standardization=False, maxIter=LR_MAX_ITER, fitIntercept=True,
        )

    def _tfidf_stages(self, out_col: str) -> list:
        vocab_rows = self.vocab.select("term", "term_index", "idf").collect()
        ordered = sorted(vocab_rows, key=lambda r: r["term_index"])
        cv = CountVectorizerModel.from_vocabulary([r["term"] for r in ordered], inputCol="terms", outputCol="_tf")
        ep = ElementwiseProduct(scalingVec=DenseVector([r["idf"] for r in ordered]), inputCol="_tf", outputCol="_tfidf_raw")
        return [cv, ep, Normalizer(p=2.0, inputCol="_tfidf_raw", outputCol=out_col)]

    def _vector_stages(self) -> list:
        part = _text_part(self.kind)
        stages = []
        inputs = [] if self.kind == "bert_clf_loaded" else ["_num"]
        if part == "bow":
            vocab_rows = self.vocab.select("term", "term_index").collect()
            ordered = [r["term"] for r in sorted(vocab_rows, key=lambda r: r["term_index"])]
            stages.append(CountVectorizerModel.from_vocabulary(ordered, inputCol="terms", outputCol="_text"))
            inputs.append("_text")
        elif part == "tfidf":
            stages += self._tfidf_stages("_text")
            inputs.append("_text")
        elif part == "lsa":
            inputs.append("_lsa")
        elif self.kind in ("bert_ls", "bert_clf_loaded"):
            inputs.append("_vec")
        stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
        return stages

    # ------------------------------------------------------------ features
    @cached_property
    def _projection(self) -> tuple:
        return PipelineModel(stages=self._tfidf_stages("_tfidf")), fx.shared_loadings(self.components)

    def with_lsa(self, df: DataFrame, out_col: str) -> DataFrame:
        """Add the latent semantic components of each row's ``terms``; rows stay where they are."""
        tfidf, loadings = self._projection
        vector = F.unwrap_udt("_tfidf")
        found = tfidf.transform(df).withColumn(out_col, fx.project(vector["indices"], vector["values"], loadings))
        return found.drop("_tf", "_tfidf_raw", "_tfidf")

    def _prepare(self, df: DataFrame, stages: list | None = None) -> DataFrame:
        """Add the non-MLlib feature columns (scaled numbers, terms, LSA, token vector)."""
        out = df
        scaler = self.meta.get("scaler")
        if scaler:
            out = out.withColumn("_num", array_to_vector(F.array(*fx.scale_columns(out, scaler))))
        part = _text_part(self.kind)
        if part is not None:
            out = out.withColumn("terms", fx.terms(F.col("processed_text")))
        if part == "lsa" and self.components is not None:
            out = self.with_lsa(out, "lsa").withColumn("_lsa", array_to_vector("lsa")).drop("lsa")
        if self.kind in ("bert_ls", "bert_clf_loaded"):
            out = out.withColumn("_vec", array_to_vector(F.col("vector").cast("array<double>")))
        if stages is not None:
            out = PipelineModel(stages=stages).transform(out)
        return out

    # ------------------------------------------------------------ scoring
    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (1.0 when class 1 is strictly more probable) and ``probability_1``."""
        if self.kind == "dummy":
            maj = self.meta["majority"]
            return df.withColumn("probability_1", F.lit(float(maj))).withColumn("prediction", F.lit(float(maj)))
        scored = self.pipeline.transform(self._prepare(df))
        p = vector_to_array(F.col("probability"))
        keep = [c for c in df.columns]
        return scored.select(
            *keep,
            p[1].alias("probability_1"),
            F.when(p[1] > p[0], F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        )

    # ------------------------------------------------------------ storage
    def save(self, path: str) -> None:
        spark = _spark()
        spark.createDataFrame([(json.dumps(self.meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta")
        )
        if self.vocab is not None:
            self.vocab.write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
        if self.components is not None:
            self.components.write.mode("overwrite").parquet(os.path.join(path, "components"))
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))

    @classmethod
    def load(cls, path: str) -> "ReviewClassifier":
        from reviewlab.sources.store import path_exists

        spark = _spark()
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        kind = meta["kind"]
        vocab = components = pipeline = None
        if path_exists(spark, os.path.join(path, "vocabulary")):
            vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
        if path_exists(spark, os.path.join(path, "components")):
            components = spark.read.parquet(os.path.join(path, "components"))
        if path_exists(spark, os.path.join(path, "pipeline")):
            pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
        return cls(kind, meta, vocab, components, pipeline)


def _initial_weights(rows: DataFrame, dim: int) -> np.ndarray:
    """Seeded small weights for the [dim, hidden, 2] network, with one hidden unit that tells the classes' means apart.

    From this start, a few passes over few rows are enough to learn from. MLlib lays out each
    layer as its weight matrix followed by its bias.
    """
    rng = np.random.default_rng(SEED)
    first, first_bias = rng.normal(0.0, 0.1, (dim, MLP_HIDDEN)), np.zeros(MLP_HIDDEN)
    second, second_bias = rng.normal(0.0, 0.01, (MLP_HIDDEN, 2)), np.zeros(2)
    summary = Summarizer.metrics("mean", "variance").summary(F.col("features"))
    found = {int(r["label"]): r["s"] for r in rows.groupBy("label").agg(summary.alias("s")).collect()}
    if len(found) == 2:
        means = [found[c]["mean"].toArray() for c in (0, 1)]
        spread = sum(found[c]["variance"].toArray() for c in (0, 1)) / 2 + 1e-6
        direction = (means[1] - means[0]) / spread
        direction *= 2 / max(1e-9, np.sqrt((direction**2 * spread).sum()))
        first[:, 0], first_bias[0] = direction, -direction @ (means[0] + means[1]) / 2
        second[0], second_bias[:] = (-2, 2), (1, -1)
    else:
        second_bias[list(found)] = 1
    return np.concatenate([first.ravel(), first_bias, second.ravel(), second_bias])


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()

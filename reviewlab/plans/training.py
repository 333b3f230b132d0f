"""Feature, training, evaluation and scoring jobs over a folder of input tables.

The per-review model inputs (processed text, full and light numeric features, averaged token
vector, target) are computed once per job and checkpointed; a job that fits one model computes
only what that model reads.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.functions.lexicon import word_set
from reviewlab.operators import evaluation as ev
from reviewlab.operators import features as fx
from reviewlab.operators import normalise as nz
from reviewlab.operators.annotations import adjudicated_labels
from reviewlab.operators.models import MODEL_KINDS, ReviewClassifier
from reviewlab.operators.monitoring import audit_queue
from reviewlab.plans.context import ReviewJob
from reviewlab.sources.store import cut_lineage
from reviewlab.streaming import upserts


#: Which inputs a model reads: "full" has normalised text and its features, "light" has the
#: features of lightly cleaned text and its averaged token vector.
BOTH = ("full", "light")


def parts_of(kind: str) -> tuple[str, ...]:
    return ("light",) if kind in ("bert_ls", "bert_clf_loaded") else ("full",)


def inputs_for(job: ReviewJob, reviews: DataFrame, suggestions: DataFrame | None = None, parts: tuple[str, ...] = BOTH) -> DataFrame:
    """Model inputs of any (review_id, text, dataset) frame, which may have ``cleaned`` texts too: processed text, numeric
    features (full and light mode), the light text and its averaged token vector (zeros when none)."""
    found = []
    if "full" in parts:
        texts = reviews.select("review_id", "dataset", "text", *(c for c in reviews.columns if c == "cleaned"))
        norm = nz.normalise_frame(texts, job.lex, suggestions=suggestions, protected=job.protected).select(
            "review_id", "dataset", "text", "final_text"
        )
        found.append(nz.feature_columns(norm, job.lex))
    if "light" in parts:
        light = nz.feature_columns(reviews.select("review_id", "text"), job.lex, light=True).select(
            "review_id",
            F.col("processed_text").alias("bert_text"),
            *[F.col(c).alias(f"light_{c}") for c in fx.NUMERIC],
        )
        tv = fx.TokenVectors(job.t.token_vectors)
        found.append(
            tv.with_mean_vectors(light, "bert_text").withColumn(
                "vector", F.coalesce("vector", F.array_repeat(F.lit(0.0).cast("float"), tv.dim))
            )
        )
    return reduce(lambda a, b: a.join(b, "review_id"), found)


def model_inputs(job: ReviewJob, parts: tuple[str, ...] = BOTH) -> DataFrame:
    """Model inputs of every current review with its final target (null when unlabelled)."""
    made = job.__dict__.setdefault("_model_inputs", {})
    if BOTH in made:
        return made[BOTH]
    if parts not in made:
        labels = job.labels.select("review_id", "target")
        suggestions = job.suggestions if "full" in parts else None
        reviews = job.cleaned if "full" in parts else job.current
        made[parts] = cut_lineage(inputs_for(job, reviews, suggestions, parts).join(labels, "review_id", "left"))
    return made[parts]


def fit_rows(job: ReviewJob, parts: tuple[str, ...] = BOTH) -> DataFrame:
    return model_inputs(job, parts).where(F.col("target").isin(0, 1))


def save_model(job: ReviewJob, model: ReviewClassifier) -> str:
    """Save one model on its own, apart from the sets that scoring loads; return its folder."""
    versions = job.store.versions(f"single_models/{model.kind}")
    folder = versions.new_folder()
    model.save(folder)
    versions.publish(folder)
    return folder


def _predictions(model: ReviewClassifier, df: DataFrame) -> DataFrame:
    return model.transform(df).select("review_id", "prediction", "probability_1")


# ---------------------------------------------------------------- feature queries


def standard_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five numeric features centred and scaled with statistics of the labelled rows."""
    job = ReviewJob(spark, tables_dir)
    inputs = model_inputs(job, ("full",))
    return inputs.select("review_id", *fx.scale_columns(inputs, fx.scaler_stats(fit_rows(job, ("full",)))))


def _vocab(job: ReviewJob) -> DataFrame:
    fit_terms = fit_rows(job, ("full",)).select("review_id", fx.terms(F.col("processed_text")).alias("terms"))
    return cut_lineage(fx.fit_vocabulary(fit_terms))


def _docs(job: ReviewJob) -> DataFrame:
    return model_inputs(job, ("full",)).select("review_id", fx.terms(F.col("processed_text")).alias("terms"))


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary term counts per review, vocabulary fitted on the labelled rows."""
    job = ReviewJob(spark, tables_dir)
    return fx.term_counts(_docs(job), _vocab(job)).drop("idf")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed TF-IDF weights per review and term, each review scaled to unit length."""
    job = ReviewJob(spark, tables_dir)
    vocab = _vocab(job)
    return fx.tfidf_weights(fx.term_counts(_docs(job), vocab))


def lsa_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF rows projected on the top 100 singular directions of the labelled rows."""
    job = ReviewJob(spark, tables_dir)
    model = ReviewClassifier.fit("lsa_lr", fit_rows(job, ("full",)))
    return model.with_lsa(_docs(job), "lsa").select("review_id", F.posexplode("lsa").alias("component", "value"))


def sentence_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stand-in token vector of each review's first 128 light-text word runs."""
    job = ReviewJob(spark, tables_dir)
    light = job.current.select("review_id", nz.light_clean(F.col("text"), job.lex).alias("bert_text"))
    return fx.TokenVectors(job.t.token_vectors).with_mean_vectors(light, "bert_text").select(
        "review_id", "vector", "tokens_used"
    )


def token_id_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """128 token ids with start, end and padding markers, plus the attention mask."""
    job = ReviewJob(spark, tables_dir)
    light = job.current.select("review_id", nz.light_clean(F.col("text"), job.lex).alias("bert_text"))
    return fx.token_id_encoding(light, job.t.token_vectors, "bert_text").select("review_id", "input_ids", "attention_mask")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the labelled rows."""
    job = ReviewJob(spark, tables_dir)
    return fx.class_weights(job.fit_labels)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five stratified cross-validation folds of the labelled reviews."""
    return ev.stratified_folds(ReviewJob(spark, tables_dir).fit_labels)


def stratified_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified 80/20 hold-out: size and positive share of each side; splits recorded."""
    job = ReviewJob(spark, tables_dir)
    splits = job.store.write(ev.stratified_holdout(job.fit_labels), "holdout_splits")
    return ev.holdout_summary(splits)


# ---------------------------------------------------------------- single models


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent training label, predicted for every current review."""
    job = ReviewJob(spark, tables_dir)
    model = ReviewClassifier.fit("dummy", job.fit_labels)
    return job.current.select("review_id", F.lit(model.meta["majority"]).alias("prediction"))


def _fit_and_predict(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    job = ReviewJob(spark, tables_dir)
    parts = parts_of(kind)
    model = ReviewClassifier.fit(kind, fit_rows(job, parts))
    save_model(job, model)
    return _predictions(model, model_inputs(job, parts))


def bow_lr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced logistic regression on scaled features and term counts; saved."""
    return _fit_and_predict(spark, tables_dir, "bow_lr")


def tfidf_lr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced logistic regression on scaled features and TF-IDF weights; saved."""
    return _fit_and_predict(spark, tables_dir, "tfidf_lr")


def lsa_lr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced logistic regression on scaled features and LSA components; saved."""
    return _fit_and_predict(spark, tables_dir, "lsa_lr")


def tfidf_svd_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced boosted trees on scaled features and LSA components; saved."""
    return _fit_and_predict(spark, tables_dir, "tfidf_svd_lgbm")


def sentence_vector_lr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on light-mode features and averaged token vectors; saved."""
    return _fit_and_predict(spark, tables_dir, "bert_ls")


def neural_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A two-class neural network over averaged token vectors only; saved."""
    return _fit_and_predict(spark, tables_dir, "bert_clf_loaded")


# ---------------------------------------------------------------- training and scoring


def labels_tag(job: ReviewJob) -> str:
    """A checksum of the final labels and their texts: tells which labels a model set was fitted on."""
    row = job.labels.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("review_id", "text", "target").cast("decimal(38,0)")).alias("sum")).first()
    return hashlib.sha1(f"{row['n']}:{row['sum']}".encode()).hexdigest()[:16]


def train_all(job: ReviewJob) -> dict:
    """Fit the seven classifiers on the labelled rows and publish them as one set; any failure fails all."""
    fit = fit_rows(job)
    shared: dict = {}
    models = {kind: ReviewClassifier.fit(kind, fit, shared) for kind in MODEL_KINDS}
    sets = job.store.versions("model_sets")
    folder = sets.new_folder(labels_tag(job))
    for kind, model in models.items():
        model.save(os.path.join(folder, kind))
    sets.publish(folder)
    return models


def train_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the seven classifiers; report rows and macro F1 on the fit rows."""
    job = ReviewJob(spark, tables_dir)
    models = train_all(job)
    fit = fit_rows(job)
    n = fit.count()
    long = reduce(
        DataFrame.unionByName,
        [m.transform(fit).select(F.lit(k).alias("model"), "target", "prediction") for k, m in models.items()],
    )
    comp = ev.model_comparison(long).select("model", F.lit(n).cast("long").alias("trained_rows"), F.col("macro_f1").alias("train_macro_f1"))
    return comp


def load_models(job: ReviewJob, kinds: tuple[str, ...] | None = None) -> dict:
    """Models (all, or some kinds) of the last set fitted on the job's labels; without one, a set is trained first."""
    kinds = kinds or MODEL_KINDS
    folder = job.store.versions("model_sets").current(labels_tag(job))
    if folder is None:
        trained = train_all(job)
        return {kind: trained[kind] for kind in kinds}
    return {kind: ReviewClassifier.load(os.path.join(folder, kind)) for kind in kinds}


def scored_reviews(job: ReviewJob, models: dict | None = None) -> DataFrame:
    models = models or load_models(job)
    out = model_inputs(job)
    for kind, model in models.items():
        out = model.transform(out).withColumnRenamed("prediction", kind).drop("probability_1")
    return out.select("review_id", "dataset", "target", *MODEL_KINDS)


def write_scores(job: ReviewJob, exported: tuple[str, ...] = ("bert_ls", "bert_clf_loaded")) -> DataFrame:
    """Predict every current review with all models; write result tables and, per exported model, CSV files."""
    scored = job.store.write(scored_reviews(job), "predictions_all")
    job.store.write(scored.where(F.col("dataset") == "train"), "predictions_train")
    valid = job.store.write(scored.where(F.col("dataset") == "valid").drop("target"), "predictions_valid")
    for kind in dict.fromkeys(exported):
        job.store.write(_export(job, valid, kind), f"exports/{kind}", form="csv")
    return scored


def _export(job: ReviewJob, valid: DataFrame, kind: str) -> DataFrame:
    return valid.join(job.texts, "review_id").select("review_id", "text", F.col(kind).alias("prediction"))


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every current review with the seven saved models and write the result tables."""
    return write_scores(ReviewJob(spark, tables_dir))


def export_chosen_predictions(spark: SparkSession, tables_dir: str, model: str = "bert_ls") -> DataFrame:
    """Text and one chosen model's prediction for every scoring review; written per model."""
    if model not in MODEL_KINDS:
        raise ValueError(f"unknown model {model!r}")
    job = ReviewJob(spark, tables_dir)
    scored = write_scores(job, ("bert_ls", "bert_clf_loaded", model))
    return _export(job, scored.where(F.col("dataset") == "valid"), model)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, macro and weighted F1 and confusion counts of all seven models."""
    job = ReviewJob(spark, tables_dir)
    scored = scored_reviews(job).where(F.col("target").isin(0, 1))
    long = scored.select(
        "target",
        F.explode(F.array(*[F.struct(F.lit(k).alias("model"), F.col(k).alias("prediction")) for k in MODEL_KINDS])).alias("m"),
    ).select("m.model", "target", "m.prediction")
    return ev.model_comparison(long)


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives per model, agreement with the reference model, and unanimity, on scoring rows."""
    job = ReviewJob(spark, tables_dir)
    valid = scored_reviews(job).where(F.col("dataset") == "valid")
    ref = F.col("bert_clf_loaded")
    others = [k for k in MODEL_KINDS if k != "dummy"]
    unanimous = reduce(lambda a, b: a & b, [F.col(k) == F.col(others[0]) for k in others[1:]])
    agg = valid.agg(
        *[F.count_if(F.col(k) == 1.0).alias(f"p_{k}") for k in MODEL_KINDS],
        *[F.count_if(F.col(k) == ref).alias(f"a_{k}") for k in MODEL_KINDS],
        F.count_if(unanimous).alias("unanimous"),
    )
    rows = [F.struct(F.lit(k).alias("model"), F.col(f"p_{k}").alias("positives"), F.col(f"a_{k}").alias("agrees_with_reference")) for k in MODEL_KINDS]
    rows.append(F.struct(F.lit("unanimous").alias("model"), F.lit(None).cast("long").alias("positives"), F.col("unanimous").alias("agrees_with_reference")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each fitted model, load it back, and count predictions that differ."""
    job = ReviewJob(spark, tables_dir)
    fit = fit_rows(job)
    inputs = model_inputs(job)
    shared: dict = {}
    out = []
    for kind in MODEL_KINDS:
        model = ReviewClassifier.fit(kind, fit, shared)
        loaded = ReviewClassifier.load(save_model(job, model))
        a = model.transform(inputs).select("review_id", F.col("prediction").alias("a"))
        b = loaded.transform(inputs).select("review_id", F.col("prediction").alias("b"))
        cmp = a.join(b, "review_id", "full_outer").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("mismatches")
        )
        out.append(cmp.select(F.lit(kind).alias("model"), "rows", "mismatches"))
    return reduce(DataFrame.unionByName, out)


# ---------------------------------------------------------------- evaluation


def lexicon_rule(job: ReviewJob) -> DataFrame:
    """A rule baseline for every current review: 0.0 if its cleaned text holds a negative lexicon word, else 1.0."""
    words = job.t.valence.where((F.col("kind") == "word") & (F.col("score") < 0)).select("token").distinct()
    negative = word_set(sorted(r["token"] for r in words.collect()))
    hit = F.exists(tx.space_tokens(nz.clean(F.coalesce("text", F.lit("")), job.lex)), negative.has)
    return job.current.select("review_id", F.when(hit, 0.0).otherwise(1.0).alias("prediction"))


def lexicon_rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How would a rule without any model classify each review?"""
    return lexicon_rule(ReviewJob(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the lexicon rule against the final labels."""
    job = ReviewJob(spark, tables_dir)
    return ev.classification_report(job.fit_labels.join(lexicon_rule(job), "review_id"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and shares of the lexicon rule against the final labels."""
    job = ReviewJob(spark, tables_dir)
    return ev.confusion_matrix(job.fit_labels.join(lexicon_rule(job), "review_id"))


def oof_predictions(job: ReviewJob, kinds: tuple[str, ...], k: int = 5, seed: int = 42) -> dict[str, DataFrame]:
    """Each fit row predicted by models (and feature stages) fitted without its fold, by model kind.

    Folds are fitted side by side, as their many short jobs leave executors idle; the models
    of one fold share its vocabulary and singular vectors.
    """
    fit = fit_rows(job, BOTH if len({parts_of(kind) for kind in kinds}) > 1 else parts_of(kinds[0]))
    folds = ev.stratified_folds(fit.select("review_id", "target"), k, seed)
    with_fold = cut_lineage(fit.join(folds.select("review_id", "fold"), "review_id"))

    def one(f: int) -> list[DataFrame]:
        shared: dict = {}
        held = with_fold.where(F.col("fold") == f)
        models = [ReviewClassifier.fit(kind, with_fold.where(F.col("fold") != f), shared) for kind in kinds]
        return [cut_lineage(m.transform(held).select("review_id", "fold", "target", "prediction", "probability_1")) for m in models]

    with ThreadPoolExecutor(k) as pool:
        parts = list(pool.map(inheritable_thread_target(job.spark)(one), range(k)))
    return {kind: reduce(DataFrame.unionByName, found) for kind, found in zip(kinds, zip(*parts))}


def out_of_fold_predictions(spark: SparkSession, tables_dir: str, model: str = "tfidf_lr") -> DataFrame:
    """Cross-validated predictions of one model; the model is then refitted on all rows."""
    job = ReviewJob(spark, tables_dir)
    oof = job.store.write(oof_predictions(job, (model,))[model].drop("probability_1"), f"oof/{model}")
    save_model(job, ReviewClassifier.fit(model, fit_rows(job, parts_of(model))))
    return oof


def audit_labels(spark: SparkSession, tables_dir: str, model: str = "tfidf_lr") -> DataFrame:
    """Which labels does a model contradict that never saw them? Most confident first, for human review."""
    job = ReviewJob(spark, tables_dir)
    found = oof_predictions(job, (model,))[model]
    return audit_queue(found, job.labels, adjudicated_labels(job.t.adjudications))


def cross_validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold reports for six models and a hold-out report for the neural model."""
    job = ReviewJob(spark, tables_dir)
    reports = []
    for kind, found in oof_predictions(job, tuple(k for k in MODEL_KINDS if k != "bert_clf_loaded")).items():
        rep = ev.classification_report(found)
        reports.append(rep.select(F.lit(kind).alias("model"), F.lit("cv5").alias("protocol"), "*"))
    fit = fit_rows(job)
    splits = ev.stratified_holdout(fit.select("review_id", "target"))
    fit = fit.join(splits.select("review_id", "split"), "review_id")
    model = ReviewClassifier.fit("bert_clf_loaded", fit.where(F.col("split") == "train"))
    held = model.transform(fit.where(F.col("split") == "test"))
    rep = ev.classification_report(held)
    reports.append(rep.select(F.lit("bert_clf_loaded").alias("model"), F.lit("holdout").alias("protocol"), "*"))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- streams


def _stream_source(tables_dir: str, name: str) -> str:
    """A glob naming the table's Parquet file(s); stream sources read folders or globs."""
    return os.path.join(tables_dir, f"{name}.parque[t]")


def _stream_dirs(job: ReviewJob, name: str) -> tuple[str, str]:
    """The stream's table and checkpoint: the same ones on every call, so a stopped stream goes on."""
    return job.store.path(f"streams/{name}/table"), job.store.path(f"streams/{name}/checkpoint")


def review_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review feed read as a stream and upserted into a current review table."""
    job = ReviewJob(spark, tables_dir)
    table, checkpoint = _stream_dirs(job, "review_stream")
    return upserts.review_stream_upsert(spark, _stream_source(tables_dir, "reviews"), table, checkpoint)


def annotation_stream_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annotation log read as a stream into the current rating store."""
    job = ReviewJob(spark, tables_dir)
    table, checkpoint = _stream_dirs(job, "annotation_stream")
    return upserts.annotation_stream_current(spark, _stream_source(tables_dir, "annotation_log"), table, checkpoint)


def stream_score_reviews(spark: SparkSession, tables_dir: str, model: str = "tfidf_lr") -> DataFrame:
    """Newly arriving scoring reviews predicted with a saved model, edits re-scored."""
    job = ReviewJob(spark, tables_dir)
    loaded = load_models(job, (model,))[model]

    def score_batch(batch: DataFrame) -> DataFrame:
        return loaded.transform(inputs_for(job, batch, parts=parts_of(model))).select("review_id", "prediction")

    table, checkpoint = _stream_dirs(job, f"scores_{model}")
    return upserts.stream_score_reviews(spark, _stream_source(tables_dir, "reviews"), score_batch, table, checkpoint)

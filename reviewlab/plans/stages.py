"""Jobs that call out to annotators, judges or supplied models, and the all-stages run.

Each function takes the callables it needs: annotators and judges map pandas frames to reply
strings, and a batch model maps arrays of token ids to logits. They run on the executors in
Arrow batches; the jobs own the bookkeeping around them.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.operators import annotations as ann
from reviewlab.operators import corpus
from reviewlab.operators import labelling
from reviewlab.operators import requests
from reviewlab.operators.encoding import encode_texts
from reviewlab.operators.intake import current_reviews
from reviewlab.operators.normalise import fuse_phrases, light_clean, normalise_frame, phrase_rules
from reviewlab.plans import jobs
from reviewlab.plans import training
from reviewlab.plans.context import ReviewJob
from reviewlab.sources.buckets import BucketTable
from reviewlab.sources.store import cut_lineage

log = logging.getLogger(__name__)

STAGES = (
    "review_intake",
    "label_reviews",
    "reconcile_labels",
    "normalise_reviews",
    "enrich_reviews",
    "train_classifiers",
    "score_reviews",
)


def label_reviews(job: ReviewJob, annotators: dict, store: str | None = None, names=ann.DEFAULT_ANNOTATORS,
                  max_rounds: int = 10) -> DataFrame:
    """Label pending train cells in rounds (resuming from ``store``) and return every cell."""
    store = store or job.store.path("annotation_calls")

    def report(r, missing):
        log.info("labelling round %d: missing cells per annotator %s", r, missing)

    return labelling.label_in_rounds(
        job.spark, job.current_train, job.log, store, annotators, names, max_rounds, report=report
    )


def label_with_retries(job: ReviewJob, annotators: dict, policies: dict[str, labelling.CallPolicy], max_rounds: int = 10) -> DataFrame:
    """Label pending train cells, each annotator under its own policy for retries, pauses and concurrent calls."""

    def report(r, missing):
        log.info("round %d: cells still missing per annotator %s", r, missing)

    return labelling.label_with_retries(job.current_train, job.log, job.store.path("calls_with_retries"), annotators, policies, max_rounds, report)


def corrections_without_protection(job: ReviewJob) -> DataFrame:
    """First correction pass: blocked words kept, no protected words."""
    return job.normalised_current(protected=[]).select("review_id", "corrected_text", "corrections")


def judge_corrections(job: ReviewJob, judge) -> DataFrame:
    """A verdict from ``judge`` for every word the first correction pass changed."""
    return labelling.judge_corrections(corrections_without_protection(job), judge)


def derive_protected_words(job: ReviewJob, judge) -> DataFrame:
    """Derive the protected list from the judge, store it, and rerun correction with it."""
    derived = job.store.write(labelling.derive_protected_words(judge_corrections(job, judge)), "lexicon_protected_words")
    words = sorted(r["word"] for r in derived.select("word").collect())
    second = job.normalised_current(protected=words).select("review_id", "corrected_text", "corrections")
    job.store.write(second, "corrected_with_derived_protection")
    return derived


def judge_phrase_candidates(job: ReviewJob, judge) -> DataFrame:
    """A keep-or-discard verdict from ``judge`` for every mined phrase candidate."""
    return corpus.judge_phrase_candidates(jobs.phrase_candidates(job), judge)


def curate_phrases(job: ReviewJob, judge, removed=(), added=None) -> DataFrame:
    """Judged phrases minus manual removals, plus additions (default: pass-4 rule phrases)."""
    if added is None:
        added = [r["phrase"] for r in job.t.phrase_rules.where(F.col("pass_no") == 4).select("phrase").collect()]
    return corpus.curate_phrases(judge_phrase_candidates(job, judge), list(removed), list(added))


def judge_requests(job: ReviewJob, correction_prompt: str = requests.CORRECTION_PROMPT, phrase_prompt: str = requests.PHRASE_PROMPT) -> DataFrame:
    """The prompts for both judges: one per spelling change and one per phrase candidate."""
    changes = requests.correction_requests(labelling.correction_questions(corrections_without_protection(job)), correction_prompt)
    return changes.unionByName(requests.phrase_requests(jobs.phrase_candidates(job), phrase_prompt))


def rebuild_lexicons(job: ReviewJob, correction_judge, phrase_judge) -> DataFrame:
    """Derive protected words and phrase rules from the corpus, and normalise the labelled reviews with them.

    Both lists are stored as new versions of the lexicon tables ``derived_protected_words`` and
    ``derived_phrase_rules``, from which normalising and enriching read them; the given word
    lists and rules stay as they are. The rules are the given ones before pass 4, in order, and
    then the judged phrases, each fused with ``_``.
    """
    judged = labelling.derive_protected_words(judge_corrections(job, correction_judge))
    words = job.store.write(judged, "derived_protected_words")
    again = job.with_protected(sorted(r["word"] for r in words.select("word").collect()))
    phrases = sorted(r["phrase"] for r in curate_phrases(again, phrase_judge).select("phrase").collect())
    given = phrase_rules(job.t.phrase_rules.where(F.col("pass_no") < 4))
    rules = [(k, p, r) for k, (p, r) in enumerate([*given, *((p, p.replace(" ", "_")) for p in phrases)], 1)]
    stored = job.store.write(job.spark.createDataFrame(rules, "priority int, phrase string, replacement string"), "derived_phrase_rules")
    fused = fuse_phrases(F.coalesce("final_text", F.lit("")), phrase_rules(stored))
    return again.normalised_labels.select("review_id", "final_text", fused.alias("final_text_enriched"))


def update_features(job: ReviewJob, reviews: DataFrame, table: BucketTable, run: int) -> int:
    """Bring a table of text features up to date with a feed; return the number of reviews computed.

    Only reviews without stored features, or whose latest version arrived after the stored one,
    are computed; their rows get ``computed_in = run``. Without such reviews nothing is written.
    """
    current, stored = current_reviews(reviews), table.read()
    if stored is not None:
        known = stored.select("review_id", F.col("ingested_at").alias("known"))
        current = current.join(known, "review_id", "left").where("known is null or ingested_at > known")
    todo = cut_lineage(current.select("review_id", "ingested_at", "text"))
    count = todo.count()
    if count:
        made = jobs.full_features(normalise_frame(todo, job.lex), job.lex).withColumn("computed_in", F.lit(run))
        table.merge(todo.select("review_id", "ingested_at").join(made, "review_id"))
    return count


def encode_reviews(job: ReviewJob, load_encoder, batch_size: int = 32) -> DataFrame:
    """A vector for the lightly cleaned text of every current review, from a supplied encoder."""
    light = job.current.select("review_id", light_clean(F.col("text"), job.lex).alias("text"))
    return encode_texts(light, load_encoder, batch_size=batch_size).select("review_id", "vector")


def neural_batch_scoring(job: ReviewJob, make_predict_fn, batch_size: int = 8) -> DataFrame:
    """Score token-id encodings in batches with a supplied two-logit model.

    ``make_predict_fn`` follows ``pyspark.ml.functions.predict_batch_udf``: called once per
    Python worker, it returns a function from (ids, mask) arrays to an (n, 2) logit array.
    The prediction is the position of the larger logit, ties to 0.
    """
    from pyspark.ml.functions import predict_batch_udf

    enc = training.token_id_encoding(job.spark, job.tables_dir)
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[128], [128]],
    )
    scored = enc.withColumn("_logits", udf("input_ids", "attention_mask"))
    l0, l1 = F.col("_logits")[0], F.col("_logits")[1]
    return scored.select(
        "review_id", l0.alias("logit_0"), l1.alias("logit_1"), F.when(l1 > l0, 1.0).otherwise(0.0).alias("prediction")
    )


class StagedJob(ReviewJob):
    """A job whose stages read the tables that earlier stages wrote, apart from those of single jobs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        super().__init__(spark, tables_dir)
        self.calls = self.store.path("annotation_calls")
        self.store.root = os.path.join(self.store.root, "all_stages")

    @property
    def current(self) -> DataFrame:
        return self.store.read("reviews_current")

    @property
    def labels(self) -> DataFrame:
        return self.store.read("labels")


def run_all_stages(spark: SparkSession, tables_dir: str, annotators: dict, names=ann.DEFAULT_ANNOTATORS,
                   max_rounds: int = 10) -> DataFrame:
    """Run intake, labelling, reconciliation, normalisation, enrichment, training and scoring.

    Each stage reads what the earlier ones wrote; the first failure stops the run and the
    later stages are reported as skipped. Calls to annotators are stored where
    :func:`label_reviews` stores them, so neither repeats a call that the other has made.
    """
    job = StagedJob(spark, tables_dir)

    def intake():
        return job.store.write(current_reviews(job.t.reviews), "reviews_current").count()

    def label():
        return job.store.write(label_reviews(job, annotators, job.calls, names, max_rounds), "labelling").count()

    def reconcile():
        job.extra_log = labelling.read_run_log(spark, job.calls)
        made = ann.reconcile_labels(job.agreement(), job.t.adjudications, job.texts)
        return job.store.write(made, "labels").count()

    def normalise():
        return jobs.write_normalised(job).count()

    def enrich():
        return jobs.write_enriched(job, job.store.read("normalised")).count()

    def train():
        return len(training.train_all(job))

    def score():
        return training.write_scores(job).count()

    steps = dict(zip(STAGES, (intake, label, reconcile, normalise, enrich, train, score)))
    rows, failed = [], False
    for pos, name in enumerate(STAGES, start=1):
        if failed:
            rows.append((pos, name, "skipped", None))
            continue
        try:
            rows.append((pos, name, "done", int(steps[name]())))
        except Exception:
            log.exception("stage %s failed", name)
            failed = True
            rows.append((pos, name, "failed", None))
    return spark.createDataFrame(rows, "position int, stage string, status string, rows_written long")

"""A job over one folder of input tables: lazily built, shared intermediates.

Queries that build on each other (current reviews -> labels -> normalised text -> features)
share one :class:`ReviewJob`, so each intermediate is planned once per job. Intermediates
that several actions read (the spelling suggestions, the normalised stage table) are
checkpointed or written to the stage store, which also cuts their lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import annotations as ann
from reviewlab.operators.intake import current_reviews
from reviewlab.operators.normalise import TextLexicons, clean, corpus_suggestions, light_clean, normalise_frame
from reviewlab.functions import text as tx
from reviewlab.sources.store import StageStore, cut_lineage
from reviewlab.sources.tables import Tables


class ReviewJob:
    def __init__(self, spark: SparkSession, tables_dir: str, store: StageStore | None = None,
                 extra_log: DataFrame | None = None, protected: list | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.t = Tables(spark, tables_dir)
        self.store = store or StageStore(spark, tables_dir)
        self.extra_log = extra_log
        self.protected = protected

    def with_protected(self, words: list[str]) -> ReviewJob:
        """The same job with other protected words; labels, cleaned text and suggestions don't depend on them and are shared."""
        other = ReviewJob(self.spark, self.tables_dir, self.store, self.extra_log, words)
        other.labels, other.cleaned, other.suggestions = self.labels, self.cleaned, self.suggestions
        return other

    @property
    def log(self) -> DataFrame:
        """The annotation log, plus calls made by a labelling run of this job (if any)."""
        base = self.t.annotation_log
        if self.extra_log is None:
            return base
        return base.unionByName(self.extra_log.select(*base.columns))

    # ------------------------------------------------------------ reviews and labels
    @cached_property
    def lex(self) -> TextLexicons:
        return TextLexicons.from_tables(self.t)

    @property
    def current(self) -> DataFrame:
        return current_reviews(self.t.reviews)

    @property
    def current_train(self) -> DataFrame:
        return self.current.where(F.col("dataset") == "train").select("review_id", "text")

    @property
    def texts(self) -> DataFrame:
        return self.current.select("review_id", "text")

    def matrix(self, annotators=ann.ALL_ANNOTATORS) -> DataFrame:
        return ann.annotation_matrix(self.current_train, self.log, annotators)

    def agreement(self, annotators=ann.DEFAULT_ANNOTATORS, primary: str = "alpha") -> DataFrame:
        return ann.agreement_and_consensus(self.matrix(annotators), annotators, primary)

    @cached_property
    def labels(self) -> DataFrame:
        """Final labels (reconcile_labels), kept as a checkpointed copy for reuse."""
        return cut_lineage(ann.reconcile_labels(self.agreement(), self.t.adjudications, self.texts))

    @property
    def fit_labels(self) -> DataFrame:
        return self.labels.where(F.col("target").isin(0, 1))

    # ------------------------------------------------------------ normalised text
    @cached_property
    def cleaned(self) -> DataFrame:
        """Every current review with its ``cleaned`` text, kept as a checkpointed copy for reuse."""
        return cut_lineage(self.current.withColumn("cleaned", clean(F.col("text"), self.lex)))

    @cached_property
    def suggestions(self) -> DataFrame:
        """Spelling suggestions over all current reviews' cleaned text."""
        return corpus_suggestions(self.cleaned.select("cleaned"), self.lex)

    def normalised_current(self, protected=None) -> DataFrame:
        """Every current review through clean -> spelling -> lemmas -> stop words."""
        chosen = self.protected if protected is None else protected
        return normalise_frame(self.cleaned, self.lex, suggestions=self.suggestions, protected=chosen)

    @cached_property
    def normalised_current_cached(self) -> DataFrame:
        return cut_lineage(self.normalised_current())

    @cached_property
    def normalised_labels(self) -> DataFrame:
        """The normalised stage table: labelled reviews with flags, final and light text."""
        base = normalise_frame(self.labels, self.lex, suggestions=self.suggestions, protected=self.protected)
        raw = F.col("text")
        return cut_lineage(
            base.select(
                "review_id",
                "text",
                "target",
                tx.has_number(raw).alias("has_number"),
                tx.has_rating_number(raw).alias("has_rating_number"),
                "final_text",
                light_clean(raw, self.lex).alias("bert_text"),
            )
        )

    @property
    def labelled_final(self) -> DataFrame:
        """(review_id, target, final_text) of normalised rows with target 0 or 1."""
        return self.normalised_labels.where(F.col("target").isin(0, 1)).select("review_id", "target", "final_text")

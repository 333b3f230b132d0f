"""Jobs over a folder of input tables, one per result a data team asks for.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from that folder, and
returns the result as a DataFrame. Jobs that produce a stage table write it to the stage store
under the session's shared checkpoint folder (replacing the previous version) and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.operators import annotations as ann
from reviewlab.operators import corpus
from reviewlab.operators import intake
from reviewlab.operators import normalise as nz
from reviewlab.operators import spelling
from reviewlab.plans.context import ReviewJob

# ---------------------------------------------------------------- intake


def review_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review table: latest version per review, trailing ``;`` removed; written."""
    job = ReviewJob(spark, tables_dir)
    return job.store.write(job.current, "reviews_current")


def trailing_semicolon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per data set ending in the stray delimiter (``;`` and ``;;``)."""
    return intake.trailing_semicolon_counts(ReviewJob(spark, tables_dir).t.reviews)


def missing_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews whose text is null or is cleaned away to nothing."""
    job = ReviewJob(spark, tables_dir)
    cur = job.current
    reason = F.when(F.col("text").isNull(), F.lit("null")).when(
        nz.clean(F.col("text"), job.lex) == "", F.lit("empty_after_cleaning")
    )
    return cur.select("review_id", "dataset", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- annotations


def parse_annotator_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged call with its reply text and integer rating."""
    return ann.parse_annotator_replies(ReviewJob(spark, tables_dir).t.annotation_log)


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored rating per review and annotator, with the calls made for it."""
    return ann.current_ratings(ReviewJob(spark, tables_dir).t.annotation_log)


def annotation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current train review with its current rating from each annotator."""
    return ReviewJob(spark, tables_dir).matrix()


def pending_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation cells still to do, with attempts so far and the last error."""
    job = ReviewJob(spark, tables_dir)
    return ann.pending_annotations(job.current_train, job.log)


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating prompt of every pending annotation cell."""
    job = ReviewJob(spark, tables_dir)
    pending = ann.pending_annotations(job.current_train, job.log)
    return ann.render_prompts(pending, job.current_train)


def labelling_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated and pending train reviews per annotator after each labelling round."""
    job = ReviewJob(spark, tables_dir)
    return ann.labelling_progress(job.current_train, job.log)


def agreement_and_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement score and consensus rating per train review."""
    return ReviewJob(spark, tables_dir).agreement()


def disagreement_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting train reviews in review order, in review batches of ten."""
    job = ReviewJob(spark, tables_dir)
    return ann.disagreement_queue(job.agreement(), job.current_train)


def reconcile_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final binary training labels from ratings and adjudications; written."""
    job = ReviewJob(spark, tables_dir)
    return job.store.write(job.labels, "labels")


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each final label."""
    return ann.label_distribution(ReviewJob(spark, tables_dir).labels)


def rating_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most common (alpha, beta) rating pairs."""
    return ann.rating_combinations(ReviewJob(spark, tables_dir).matrix())


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts shared by several labelled reviews and whether their labels conflict."""
    return ann.duplicate_texts(ReviewJob(spark, tables_dir).labels)


def annotator_agreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise agreement and Cohen's kappa between the annotators."""
    return ann.annotator_agreement(ReviewJob(spark, tables_dir).matrix())


# ---------------------------------------------------------------- text normalisation


def demojize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emoji flag and emoji-named text of every current review with text."""
    job = ReviewJob(spark, tables_dir)
    t = F.col("text")
    return job.current.where(t.isNotNull()).select(
        "review_id", job.lex.emoji.contains(t).alias("has_emoji"), job.lex.emoji.replace(t).alias("demojized")
    )


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag-of-words cleaned text of every current review."""
    job = ReviewJob(spark, tables_dir)
    return job.current.select("review_id", nz.clean(F.col("text"), job.lex).alias("cleaned"))


def light_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lightly cleaned text (emoji names, single spaces) of every current review."""
    job = ReviewJob(spark, tables_dir)
    return job.current.select("review_id", nz.light_clean(F.col("text"), job.lex).alias("bert_text"))


def number_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit and 0-10 rating flags of every current review."""
    job = ReviewJob(spark, tables_dir)
    t = F.col("text")
    return job.current.select("review_id", tx.has_number(t).alias("has_number"), tx.has_rating_number(t).alias("has_rating_number"))


def term_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling dictionary: one total count per exact term."""
    return spelling.term_dictionary(ReviewJob(spark, tables_dir).t.term_counts)


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest dictionary term within two edits for every unknown cleaned word."""
    return ReviewJob(spark, tables_dir).suggestions


def correct_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling-corrected text and the words changed, for every current review."""
    job = ReviewJob(spark, tables_dir)
    return job.normalised_current_cached.select("review_id", "corrected_text", "corrections")


def correction_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each misspelt word was replaced by each suggestion."""
    job = ReviewJob(spark, tables_dir)
    corr = job.normalised_current_cached.select(F.explode("corrections").alias("word"))
    keep = sorted(set(job.lex.blocked) | set(job.lex.protected))
    sugg = spelling.usable_suggestions(job.suggestions, keep).select("word", F.col("suggestion").alias("replacement"))
    return corr.join(sugg, "word").groupBy("word", "replacement").agg(F.count(F.lit(1)).alias("occurrences"))


def lemmatise_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmatised corrected text of every current review."""
    job = ReviewJob(spark, tables_dir)
    return job.normalised_current_cached.select("review_id", "lemmatised")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final normalised text (stop words dropped) of every current review."""
    job = ReviewJob(spark, tables_dir)
    return job.normalised_current_cached.select("review_id", "final_text")


def fuse_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised text with the ordered phrase rewrites applied."""
    job = ReviewJob(spark, tables_dir)
    f = F.coalesce(F.col("final_text"), F.lit(""))
    return job.normalised_current_cached.select("review_id", nz.fuse_phrases(f, job.lex.rules).alias("enriched"))


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence sentiment of every current review's normalised text."""
    job = ReviewJob(spark, tables_dir)
    return nz.with_sentiment(job.normalised_current_cached.select("review_id", "final_text"), "final_text", job.lex.valence).select(
        "review_id", "sentiment"
    )


def token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters and tokens of every current review's normalised text."""
    job = ReviewJob(spark, tables_dir)
    f = F.coalesce(F.col("final_text"), F.lit(""))
    return job.normalised_current_cached.select(
        "review_id", tx.code_points(f).cast("int").alias("text_length"), tx.n_white_tokens(f).cast("int").alias("n_tokens")
    )


def normalise_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised stage table of the labelled reviews; written with its word lists."""
    job = ReviewJob(spark, tables_dir)
    return write_normalised(job)


def write_normalised(job: ReviewJob) -> DataFrame:
    lists = [("blocked", w) for w in job.lex.blocked] + [("protected", w) for w in job.lex.protected]
    lists += [("stop", w) for w in job.lex.stop]
    job.store.write(job.spark.createDataFrame(lists, "list_name string, word string"), "lexicon_word_lists")
    return job.store.write(job.normalised_labels, "normalised")


def enriched_frame(job: ReviewJob, normalised: DataFrame) -> DataFrame:
    f = F.coalesce(F.col("final_text"), F.lit(""))
    enriched = nz.fuse_phrases(f, job.lex.rules)
    out = normalised.select(
        "review_id",
        "text",
        "target",
        "has_number",
        "has_rating_number",
        "bert_text",
        enriched.alias("final_text_enriched"),
        tx.code_points(f).cast("int").alias("text_length"),
        "final_text",
    ).withColumn("n_tokens", tx.n_white_tokens("final_text_enriched").cast("int"))
    return nz.with_sentiment(out, "final_text", job.lex.valence).drop("final_text")


def enrich_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched stage table: fused phrases plus length, token and sentiment features."""
    job = ReviewJob(spark, tables_dir)
    return write_enriched(job)


def write_enriched(job: ReviewJob, normalised: DataFrame | None = None) -> DataFrame:
    rules = [(i + 1, p, r) for i, (p, r) in enumerate(job.lex.rules)]
    job.store.write(job.spark.createDataFrame(rules, "priority int, phrase string, replacement string"), "lexicon_phrase_rules")
    src = normalised if normalised is not None else job.normalised_labels
    return job.store.write(enriched_frame(job, src), "enriched")


def full_features(texts: DataFrame, lex: nz.TextLexicons, light: bool = False) -> DataFrame:
    """Processed text and five numeric features of reviews (``text`` and, unless light, ``final_text``)."""
    return nz.feature_columns(texts, lex, light=light).select(
        "review_id", "processed_text", "has_number", "has_rating_number", "text_length", "n_tokens", "sentiment"
    )


def structured_features(spark: SparkSession, tables_dir: str, light: bool = False) -> DataFrame:
    """Processed text and five numeric features of every current review."""
    job = ReviewJob(spark, tables_dir)
    return full_features(job.texts if light else job.normalised_current_cached.select("review_id", "text", "final_text"), job.lex, light)


# ---------------------------------------------------------------- corpus statistics


def _labelled_text(job: ReviewJob) -> DataFrame:
    return job.labelled_final.withColumnRenamed("final_text", "text")


def top_words_by_class(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The most frequent normalised tokens within each label class."""
    return corpus.top_words_by_class(_labelled_text(ReviewJob(spark, tables_dir)), n)


def word_share_by_class(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Top tokens per class as a share of the class's tokens, before and after fusion."""
    job = ReviewJob(spark, tables_dir)
    before = _labelled_text(job)
    after = before.withColumn("text", nz.fuse_phrases(F.coalesce(F.col("text"), F.lit("")), job.lex.rules))
    return corpus.word_share(before, "before", n).unionByName(corpus.word_share(after, "after", n))


def side_by_side_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's top-20 token ranking aligned by rank."""
    return corpus.side_by_side(corpus.top_words_by_class(_labelled_text(ReviewJob(spark, tables_dir)), 20))


def top_bigrams(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The most frequent bigrams within reviews, per class and overall."""
    return corpus.top_bigrams(_labelled_text(ReviewJob(spark, tables_dir)), n)


def pmi_bigrams(spark: SparkSession, tables_dir: str, n: int = 20, min_freq: int = 2, cross_documents: bool = False) -> DataFrame:
    """Bigrams ranked by pointwise mutual information, per class and overall."""
    return corpus.pmi_bigrams(_labelled_text(ReviewJob(spark, tables_dir)), n, min_freq, cross_documents)


def phrase_contexts(spark: SparkSession, tables_dir: str, seed: str = "come back") -> DataFrame:
    """Every trigram containing the seed phrase, by frequency."""
    return corpus.phrase_contexts(_labelled_text(ReviewJob(spark, tables_dir)), seed)


def phrase_search(spark: SparkSession, tables_dir: str, keyword: str = "never", seed: str = "come back") -> DataFrame:
    """Mined trigrams containing a keyword, in code-point order."""
    return corpus.phrase_search(corpus.phrase_contexts(_labelled_text(ReviewJob(spark, tables_dir)), seed), keyword)


def phrase_candidates(job: ReviewJob, n: int = 50) -> DataFrame:
    text = _labelled_text(job)
    frequent = corpus.top_bigrams(text, n).where(F.col("target").isNull())
    best_pmi = corpus.pmi_bigrams(text, n, 2).where(F.col("target").isNull())
    return corpus.mine_phrase_candidates(frequent, best_pmi)


def mine_phrase_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent and 50 highest-PMI bigrams, outer-joined into one candidate list."""
    return phrase_candidates(ReviewJob(spark, tables_dir))


def enriched_table(job: ReviewJob) -> DataFrame:
    return enriched_frame(job, job.normalised_labels)


def class_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, token and sentiment statistics per label class."""
    job = ReviewJob(spark, tables_dir)
    return corpus.class_feature_summary(enriched_table(job).where(F.col("target").isin(0, 1)))


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot quartiles, whiskers and outlier counts per label class and feature."""
    job = ReviewJob(spark, tables_dir)
    return corpus.box_statistics(enriched_table(job).where(F.col("target").isin(0, 1)))


def approx_feature_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate feature quartiles per label class, for very large corpora."""
    job = ReviewJob(spark, tables_dir)
    return corpus.approx_feature_quartiles(enriched_table(job).where(F.col("target").isin(0, 1)))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct normalised tokens per label class and overall."""
    return corpus.approx_vocabulary_size(_labelled_text(ReviewJob(spark, tables_dir)))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types and non-null counts of the enriched stage table."""
    job = ReviewJob(spark, tables_dir)
    return corpus.table_profile(write_enriched(job))

"""Annotation bookkeeping: parse annotator replies, keep the current rating per cell, find the
work still to do, and reconcile several annotators and human decisions into final labels.

The annotation store is long: one row per call ``(call_id, review_id, annotator, round, ...)``.
Every view over it is an aggregation keyed by ``review_id`` (or ``review_id, annotator``) whose
functions are idempotent (``max``, ``count(distinct)``), so re-delivered log rows never change a
result and no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.text import NON_WHITE, WHITE
from reviewlab.operators.ranking import global_positions

DEFAULT_ANNOTATORS = ("alpha", "beta")
ALL_ANNOTATORS = ("alpha", "beta", "gamma")

_REPLY_SCHEMA = "choices array<struct<message: struct<content: string>>>"

DEFAULT_PROMPT = (
    "You rate restaurant reviews. Reply with one number: -1 for negative, 0 for neutral, 1 for positive.\n"
    'Review: "{text}"\n'
    "Reply with the number only."
)


def reply_content(response: Column, status: Column | None = None) -> Column:
    """``choices[0].message.content`` of a JSON reply; null for errors or unparseable bodies."""
    parsed = F.from_json(response, _REPLY_SCHEMA)
    content = F.get(parsed["choices"], 0)["message"]["content"]
    if status is None:
        return content
    return F.when(status == 200, content)


def reply_rating(content: Column) -> Column:
    """First white-space-separated token as an integer when it is ``[+-]digits``; else null."""
    first = F.regexp_extract(content, f"^{WHITE}*({NON_WHITE}+)", 1)
    return F.when(first.rlike(r"^[+-]?[0-9]+\z"), first.try_cast("int"))


def reply_verdict(reply: Column) -> Column:
    """1 when a judge's reply contains the character ``1``, else 0 (so ``10`` means yes)."""
    return F.when(F.coalesce(reply, F.lit("")).contains("1"), F.lit(1)).otherwise(F.lit(0))


def parse_calls(log: DataFrame) -> DataFrame:
    """Add ``content`` and ``rating`` to every logged call (duplicates kept)."""
    return log.withColumn("content", reply_content(F.col("response"), F.col("status"))).withColumn(
        "rating", reply_rating(F.col("content"))
    )


def parse_annotator_replies(log: DataFrame) -> DataFrame:
    """One row per distinct ``call_id`` with its reply text and integer rating."""
    parsed = parse_calls(log.dropDuplicates(["call_id"]))
    return parsed.select(
        "call_id", "review_id", "annotator", "round", "attempt", "requested_at", "content", "rating"
    )


def _latest_rated(rating: Column) -> Column:
    """Aggregate: (requested_at, call_id, rating) of the latest call with a rating."""
    return F.max(F.when(rating.isNotNull(), F.struct("requested_at", "call_id", rating.alias("rating"))))


def current_ratings(log: DataFrame) -> DataFrame:
    """Latest stored rating per (review_id, annotator), with the number of distinct calls."""
    parsed = parse_calls(log)
    agg = parsed.groupBy("review_id", "annotator").agg(
        _latest_rated(F.col("rating")).alias("best"), F.count_distinct("call_id").alias("calls")
    )
    return agg.where(F.col("best").isNotNull()).select(
        "review_id",
        "annotator",
        F.col("best.rating").alias("rating"),
        F.col("best.requested_at").alias("rated_at"),
        "calls",
    )


def rating_columns(log: DataFrame, annotators=ALL_ANNOTATORS) -> DataFrame:
    """Wide current ratings: one ``rating_<annotator>`` column each, one row per review_id.

    A single aggregation by ``review_id`` (conditional maxima) replaces a per-cell
    aggregation followed by a pivot, so the log is shuffled once.
    """
    parsed = parse_calls(log)
    aggs = [
        F.max(
            F.when(
                (F.col("annotator") == a) & F.col("rating").isNotNull(),
                F.struct("requested_at", "call_id", "rating"),
            )
        )["rating"].alias(f"rating_{a}")
        for a in annotators
    ]
    return parsed.groupBy("review_id").agg(*aggs)


def annotation_matrix(current_train: DataFrame, log: DataFrame, annotators=ALL_ANNOTATORS) -> DataFrame:
    """Resume-or-start view: every current train review with its current rating per annotator.

    With an empty log every rating is null (the start case); log rows for other ids are ignored.
    """
    wide = rating_columns(log, annotators)
    out = current_train.select("review_id", "text").join(wide, "review_id", "left")
    return out.select("review_id", "text", *[f"rating_{a}" for a in annotators])


def cell_history(log: DataFrame) -> DataFrame:
    """Per (review_id, annotator): distinct calls, whether a rating is stored, last error."""
    parsed = parse_calls(log)
    return parsed.groupBy("review_id", "annotator").agg(
        F.count_distinct("call_id").alias("attempts"),
        F.max(F.col("rating").isNotNull()).alias("rated"),
        F.max(F.struct("requested_at", "call_id", "error"))["error"].alias("last_error"),
    )


def pending_annotations(current_train: DataFrame, log: DataFrame, annotators=DEFAULT_ANNOTATORS) -> DataFrame:
    """Cells (train review, annotator) with no usable rating yet, with attempts and last error."""
    cells = current_train.select(
        "review_id", F.explode(F.array(*[F.lit(a) for a in annotators])).alias("annotator")
    )
    hist = cell_history(log)
    joined = cells.join(hist, ["review_id", "annotator"], "left")
    return joined.where(~F.coalesce(F.col("rated"), F.lit(False))).select(
        "review_id",
        "annotator",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "last_error",
    )


def render_prompts(pending: DataFrame, texts: DataFrame, template: str = DEFAULT_PROMPT) -> DataFrame:
    """Fill ``{text}`` of the template with each pending cell's review text, verbatim."""
    joined = pending.join(texts.select("review_id", "text"), "review_id", "left")
    return joined.select(
        "review_id",
        "annotator",
        F.replace(F.lit(template), F.lit("{text}"), F.coalesce(F.col("text"), F.lit(""))).alias("prompt"),
    )


def labelling_progress(current_train: DataFrame, log: DataFrame) -> DataFrame:
    """Per annotator and round: train reviews rated by that round and reviews still pending."""
    ids = current_train.select("review_id")
    total = ids.agg(F.count(F.lit(1)).alias("total"))
    parsed = parse_calls(log).join(ids, "review_id", "left_semi")
    first = (
        parsed.where(F.col("rating").isNotNull())
        .groupBy("annotator", "review_id")
        .agg(F.min("round").alias("first_round"))
    )
    newly = first.groupBy("annotator", "first_round").agg(F.count(F.lit(1)).alias("n"))
    max_round = log.agg(F.max("round").alias("max_round"))
    grid = (
        log.select("annotator")
        .distinct()
        .crossJoin(max_round)  # one row: the largest round in the log
        .select("annotator", F.explode(F.sequence(F.lit(1), F.col("max_round"))).alias("round"))
    )
    from pyspark.sql import Window

    cum = (
        grid.join(newly.withColumnRenamed("first_round", "round"), ["annotator", "round"], "left")
        .withColumn(
            "rated",
            F.sum(F.coalesce("n", F.lit(0))).over(
                Window.partitionBy("annotator").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .crossJoin(total)  # one row: the number of current train reviews
    )
    return cum.select(
        "annotator",
        F.col("round").cast("int").alias("round"),
        F.col("rated").cast("long").alias("rated"),
        (F.col("total") - F.col("rated")).cast("long").alias("pending"),
    )


def agreement_and_consensus(matrix: DataFrame, annotators=DEFAULT_ANNOTATORS, primary: str = "alpha") -> DataFrame:
    """Number of distinct non-null ratings, and the primary's rating when it is exactly one."""
    cols = [F.col(f"rating_{a}") for a in annotators]
    score = F.size(F.array_distinct(F.array_compact(F.array(*cols)))).cast("int")
    return matrix.select(
        "review_id",
        *[f"rating_{a}" for a in annotators],
        score.alias("agreement_score"),
        F.when(score == 1, F.col(f"rating_{primary}")).alias("consensus"),
    )


def disagreement_queue(agreement: DataFrame, texts: DataFrame, batch_size: int = 10) -> DataFrame:
    """Reviews whose annotators disagree, numbered in review_id order, in batches of ten."""
    conflicts = agreement.where(F.col("agreement_score") > 1).join(
        texts.select("review_id", "text"), "review_id", "left"
    )
    ranked = global_positions(conflicts, [F.col("review_id")], "queue_position")
    return ranked.select(
        "review_id",
        "text",
        "rating_alpha",
        "rating_beta",
        "queue_position",
        F.floor((F.col("queue_position") - 1) / batch_size).cast("long").alias("review_batch"),
    )


def adjudicated_labels(adjudications: DataFrame) -> DataFrame:
    """Latest non-skipped human decision per review (skipped decisions are ignored)."""
    return (
        adjudications.where(F.col("label").isNotNull())
        .groupBy("review_id")
        .agg(F.max_by("label", "decided_at").alias("adjudicated"))
    )


def reconcile_labels(agreement: DataFrame, adjudications: DataFrame, texts: DataFrame) -> DataFrame:
    """Final binary targets.

    Conflicts take the adjudicated label (null without one); other rows keep the consensus.
    Neutral (0) rows are dropped while null labels stay, then -1 becomes 0.
    """
    adj = adjudicated_labels(adjudications)
    merged = agreement.join(adj, "review_id", "left").withColumn(
        "label", F.when(F.col("agreement_score") > 1, F.col("adjudicated")).otherwise(F.col("consensus"))
    )
    kept = merged.where(~F.col("label").eqNullSafe(0))
    out = kept.join(texts.select("review_id", "text"), "review_id", "left")
    return out.select(
        "review_id",
        "text",
        F.when(F.col("label") == -1, F.lit(0)).otherwise(F.col("label")).cast("int").alias("target"),
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Rows and share of each non-null target."""
    counts = labels.where(F.col("target").isNotNull()).groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("total"))
    return counts.crossJoin(total).select(  # one-row total
        "target", "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def rating_combinations(matrix: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common (rating_alpha, rating_beta) pairs; null is a value of its own."""
    groups = matrix.groupBy("rating_alpha", "rating_beta").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("rating_alpha").asc_nulls_last(), F.col("rating_beta").asc_nulls_last()]
    from pyspark.sql import Window

    top = groups.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "rating_alpha", "rating_beta", "rows"
    )


def duplicate_texts(labels: DataFrame) -> DataFrame:
    """Texts held by two or more labelled reviews and whether their targets conflict."""
    g = labels.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("target").alias("distinct_targets")
    )
    return g.where(F.col("reviews") >= 2).select(
        "text", "reviews", "distinct_targets", (F.col("distinct_targets") > 1).alias("conflicting")
    )


def annotator_agreement(matrix: DataFrame, annotators=ALL_ANNOTATORS) -> DataFrame:
    """Pairwise counts, raw agreement and Cohen's kappa over reviews both annotators rated."""
    names = sorted(annotators)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    stacked = matrix.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("annotator_a"),
                        F.lit(b).alias("annotator_b"),
                        F.col(f"rating_{a}").alias("ra"),
                        F.col(f"rating_{b}").alias("rb"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    both = stacked.where(F.col("ra").isNotNull() & F.col("rb").isNotNull())
    base = both.groupBy("annotator_a", "annotator_b").agg(
        F.count(F.lit(1)).alias("both"), F.count_if(F.col("ra") == F.col("rb")).alias("equal")
    )
    marg_a = both.groupBy("annotator_a", "annotator_b", F.col("ra").alias("v")).agg(F.count(F.lit(1)).alias("na"))
    marg_b = both.groupBy("annotator_a", "annotator_b", F.col("rb").alias("v")).agg(F.count(F.lit(1)).alias("nb"))
    pe_terms = marg_a.join(marg_b, ["annotator_a", "annotator_b", "v"]).groupBy("annotator_a", "annotator_b").agg(
        F.sum(F.col("na").cast("double") * F.col("nb")).alias("pe_num")
    )
    grid = matrix.sparkSession.createDataFrame(pairs, "annotator_a string, annotator_b string")
    out = grid.join(base, ["annotator_a", "annotator_b"], "left").join(pe_terms, ["annotator_a", "annotator_b"], "left")
    n = F.coalesce(F.col("both"), F.lit(0)).cast("long")
    po = F.col("equal") / F.col("both")
    pe = F.coalesce(F.col("pe_num"), F.lit(0)) / (F.col("both").cast("double") * F.col("both"))
    return out.select(
        "annotator_a",
        "annotator_b",
        n.alias("both"),
        F.coalesce(F.col("equal"), F.lit(0)).cast("long").alias("equal"),
        F.when(n > 0, po).alias("agreement"),
        F.when((n > 0) & (pe != 1), (po - pe) / (1 - pe)).alias("kappa"),
    )

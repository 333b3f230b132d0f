"""Corpus statistics over normalised review text: top tokens, n-grams, PMI, phrase mining,
feature summaries and table profiles.

Inputs are ``(review_id, target, text)`` frames. Counting is a distributed aggregation with
map-side combining; top-k per class uses ``row_number() <= k``, which Spark plans with a
per-partition group limit before the shuffle. "Overall" rows (target null) are derived from
the per-class counts, never by re-reading the tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions import text as tx
from reviewlab.operators.ranking import global_positions, group_positions, top_k_per_group

FEATURES = ("text_length", "n_tokens", "sentiment")


def _with_overall(counts: DataFrame, key_cols: list[str], value: str) -> DataFrame:
    """Append the all-classes rows (target null) summed from per-class counts."""
    overall = counts.groupBy(*key_cols).agg(F.sum(value).alias(value)).withColumn(
        "target", F.lit(None).cast("int")
    )
    return counts.unionByName(overall)


def token_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """(target, token, occurrences) over white-space tokens."""
    return (
        df.select("target", F.explode(tx.white_tokens(F.coalesce(F.col(text_col), F.lit("")))).alias("token"))
        .groupBy("target", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_words_by_class(df: DataFrame, n: int = 20, text_col: str = "text") -> DataFrame:
    """The ``n`` most frequent white-space tokens per target (ties by token)."""
    counts = token_counts(df, text_col)
    top = top_k_per_group(counts, ["target"], [F.col("occurrences").desc(), F.col("token").asc()], n)
    return top.select("target", F.col("rank").cast("int").alias("rank"), "token", "occurrences")


def word_share(df: DataFrame, stage: str, n: int = 20, text_col: str = "text") -> DataFrame:
    """Top tokens per class with their share of all the class's token occurrences."""
    counts = token_counts(df, text_col)
    totals = counts.groupBy("target").agg(F.sum("occurrences").alias("total"))
    top = top_k_per_group(counts, ["target"], [F.col("occurrences").desc(), F.col("token").asc()], n)
    return top.join(totals, "target").select(
        F.lit(stage).alias("stage"),
        "target",
        F.col("rank").cast("int").alias("rank"),
        "token",
        "occurrences",
        (F.lit(100.0) * F.col("occurrences") / F.col("total")).alias("share_pct"),
    )


def side_by_side(top_words: DataFrame) -> DataFrame:
    """Class 0's and class 1's rankings aligned by rank."""
    zero = top_words.where(F.col("target") == 0).select(
        "rank", F.col("token").alias("token_0"), F.col("occurrences").alias("occurrences_0")
    )
    one = top_words.where(F.col("target") == 1).select(
        "rank", F.col("token").alias("token_1"), F.col("occurrences").alias("occurrences_1")
    )
    return zero.join(one, "rank", "full_outer").select(
        F.col("rank").cast("int").alias("rank"), "token_0", "occurrences_0", "token_1", "occurrences_1"
    )


def ngram_counts(df: DataFrame, size: int, text_col: str = "text", with_overall: bool = True) -> DataFrame:
    """(target, ngram, occurrences) of adjacent word-run n-grams within each review."""
    toks = tx.word_runs(F.coalesce(F.col(text_col), F.lit("")), min_len=2)
    grams = tx.adjacent_pairs(toks) if size == 2 else tx.adjacent_triples(toks)
    counts = (
        df.select("target", F.explode(grams).alias("ngram")).groupBy("target", "ngram").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return _with_overall(counts, ["ngram"], "occurrences") if with_overall else counts


def top_bigrams(df: DataFrame, n: int = 20, text_col: str = "text") -> DataFrame:
    """The ``n`` most frequent bigrams per target and overall (target null)."""
    counts = ngram_counts(df, 2, text_col)
    top = top_k_per_group(counts, ["target"], [F.col("occurrences").desc(), F.col("ngram").asc()], n)
    return top.select("target", F.col("rank").cast("int").alias("rank"), F.col("ngram").alias("bigram"), "occurrences")


def pmi_bigrams(
    df: DataFrame, n: int = 20, min_freq: int = 2, cross_documents: bool = False, text_col: str = "text"
) -> DataFrame:
    """Bigrams ranked by pointwise mutual information, per target and overall (target null).

    pmi = log2(c(ab) N / (c(a) c(b))) with N the group's token count. Pairs below
    ``min_freq`` are cut after the word counts are taken. With ``cross_documents`` each
    review's last token also pairs with the next review's first token in review_id order.
    """
    toks = tx.white_tokens(F.coalesce(F.col(text_col), F.lit("")))
    base = df.select("review_id", "target", toks.alias("toks"))
    words = _with_overall(
        base.select("target", F.explode("toks").alias("w")).groupBy("target", "w").agg(F.count(F.lit(1)).alias("c")),
        ["w"],
        "c",
    )
    n_tokens = words.groupBy("target").agg(F.sum("c").alias("N"))
    pairs = base.select(
        "target",
        F.explode(
            F.zip_with(
                F.slice("toks", 1, F.greatest(F.size("toks") - 1, F.lit(0))),
                F.slice("toks", 2, F.greatest(F.size("toks") - 1, F.lit(0))),
                lambda a, b: F.struct(a.alias("a"), b.alias("b")),
            )
        ).alias("p"),
    ).select("target", "p.a", "p.b")
    pair_counts = _with_overall(pairs.groupBy("target", "a", "b").agg(F.count(F.lit(1)).alias("cab")), ["a", "b"], "cab")
    if cross_documents:
        pair_counts = _add_boundary_pairs(base, pair_counts)
    kept = pair_counts.where(F.col("cab") >= min_freq)
    wa = words.select(F.col("target"), F.col("w").alias("a"), F.col("c").alias("ca"))
    wb = words.select(F.col("target"), F.col("w").alias("b"), F.col("c").alias("cb"))
    def cond(x, y, k):
        return x[k].eqNullSafe(y[k])

    j = kept.join(wa, [cond(kept, wa, "target"), kept["a"] == wa["a"]]).select(kept["*"], wa["ca"])
    j = j.join(wb, [cond(j, wb, "target"), j["b"] == wb["b"]]).select(j["*"], wb["cb"])
    n_tokens = F.broadcast(n_tokens)  # one row per class
    j = j.join(n_tokens, [cond(j, n_tokens, "target")]).select(j["*"], n_tokens["N"])
    scored = j.select(
        "target",
        F.concat_ws(" ", "a", "b").alias("bigram"),
        F.col("cab").alias("frequency"),
        (F.log2(F.col("cab").cast("double") * F.col("N") / (F.col("ca").cast("double") * F.col("cb")))).alias("pmi_score"),
    )
    top = top_k_per_group(
        scored.withColumn("_r", F.round("pmi_score", 6)), ["target"], [F.col("_r").desc(), F.col("bigram").asc()], n
    )
    return top.select("target", F.col("rank").cast("int").alias("rank"), "bigram", "frequency", "pmi_score")


def _add_boundary_pairs(base: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Add pairs of (last token, next review's first token) in review_id order, per group."""
    ends = base.where(F.size("toks") > 0).select(
        "review_id", "target", F.element_at("toks", 1).alias("first"), F.element_at("toks", -1).alias("last")
    )
    stacked = ends.withColumn("grp", F.col("target")).unionByName(ends.withColumn("grp", F.lit(-1)))
    ranked = group_positions(stacked, ["grp"], [F.col("review_id")], "p")
    nxt = ranked.select("grp", (F.col("p") - 1).alias("p"), F.col("first").alias("b"))
    bound = ranked.select("grp", "p", F.col("last").alias("a")).join(nxt, ["grp", "p"])
    extra = bound.groupBy("grp", "a", "b").agg(F.count(F.lit(1)).alias("cab")).select(
        F.when(F.col("grp") == -1, F.lit(None)).otherwise(F.col("grp")).cast("int").alias("target"), "a", "b", "cab"
    )
    return pair_counts.unionByName(extra).groupBy("target", "a", "b").agg(F.sum("cab").alias("cab"))


def phrase_contexts(df: DataFrame, seed: str, text_col: str = "text") -> DataFrame:
    """Every word-run trigram containing ``seed`` as a substring, ranked by frequency."""
    toks = tx.word_runs(F.coalesce(F.col(text_col), F.lit("")), min_len=2)
    # A review can only yield a matching trigram if its joined tokens contain the seed.
    docs = df.select(toks.alias("toks")).where(F.array_join("toks", " ").contains(seed))
    grams = docs.select(F.explode(tx.adjacent_triples(F.col("toks"))).alias("trigram")).where(
        F.col("trigram").contains(seed)
    )
    counts = grams.groupBy("trigram").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = global_positions(counts, [F.col("occurrences").desc(), F.col("trigram").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "trigram", "occurrences")


def phrase_search(trigrams: DataFrame, keyword: str) -> DataFrame:
    """Distinct trigrams containing ``keyword``, numbered in code-point order."""
    hits = trigrams.select("trigram").where(F.col("trigram").contains(keyword)).distinct()
    ranked = global_positions(hits, [F.col("trigram").asc()], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "trigram")


def mine_phrase_candidates(top_frequent: DataFrame, top_pmi: DataFrame) -> DataFrame:
    """Full outer join of the most frequent and the highest-PMI bigrams."""
    a = top_frequent.select("bigram", F.col("occurrences").alias("frequency_x"))
    b = top_pmi.select("bigram", F.col("frequency").alias("frequency_y"), "pmi_score")
    return a.join(b, "bigram", "full_outer").select("bigram", "frequency_x", "frequency_y", "pmi_score")


def judge_phrase_candidates(candidates: DataFrame, judge) -> DataFrame:
    """Ask ``judge`` whether each candidate should become a single token.

    ``judge`` maps a pandas frame with ``bigram``, ``frequency`` and ``pmi_score`` to a Series
    of replies; it runs in Arrow batches on the executors. keep = 1 when a reply contains ``1``.
    """
    framed = candidates.select(
        "bigram", F.coalesce("frequency_x", "frequency_y").alias("frequency"), "pmi_score"
    )

    def run(batches):
        for pdf in batches:
            out = pdf.copy()
            out["reply"] = list(judge(pdf))
            yield out

    replied = framed.mapInPandas(run, "bigram string, frequency long, pmi_score double, reply string")
    return replied.select(
        "bigram",
        "frequency",
        "pmi_score",
        F.when(F.coalesce("reply", F.lit("")).contains("1"), 1).otherwise(0).alias("keep"),
    )


def curate_phrases(judged: DataFrame, removed: list[str], added: list[str]) -> DataFrame:
    """(kept - removed) together with added; origin tells which side a phrase came from."""
    spark = judged.sparkSession
    kept = judged.where(F.col("keep") == 1).select(F.col("bigram").alias("phrase")).distinct()
    if removed:
        rem = spark.createDataFrame([(p,) for p in removed], "phrase string")
        kept = kept.join(F.broadcast(rem), "phrase", "left_anti")
    judged_side = kept.withColumn("origin", F.lit("judged"))
    add = spark.createDataFrame([(p,) for p in added], "phrase string").distinct()
    added_side = add.join(kept, "phrase", "left_anti").withColumn("origin", F.lit("added"))
    return judged_side.unionByName(added_side)


def feature_values(df: DataFrame, features=FEATURES) -> DataFrame:
    """(target, feature, value) rows of the numeric features, nulls dropped."""
    stacked = df.select(
        "target",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ).alias("fv"),
    ).select("target", "fv.feature", "fv.value")
    return stacked.where(F.col("value").isNotNull())


def class_feature_summary(df: DataFrame, features=FEATURES) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles per class."""
    vals = feature_values(df, features)
    agg = vals.groupBy("target", "feature").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        "target",
        "feature",
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
        "max",
    )


def box_statistics(df: DataFrame, features=FEATURES) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per class and feature."""
    vals = feature_values(df, features)
    summ = class_feature_summary(df, features).select(
        "target", "feature", "q25", "q75", (F.col("q75") - F.col("q25")).alias("iqr")
    )
    lo = F.col("q25") - 1.5 * F.col("iqr")
    hi = F.col("q75") + 1.5 * F.col("iqr")
    j = vals.join(F.broadcast(summ), ["target", "feature"])  # one row per class and feature
    return j.groupBy("target", "feature", "q25", "q75", "iqr").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
        F.count_if(F.col("value") < lo).alias("low_outliers"),
        F.count_if(F.col("value") > hi).alias("high_outliers"),
    )


def approx_feature_quartiles(df: DataFrame, features=FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error at most n / accuracy) and exact counts."""
    vals = feature_values(df, features)
    agg = vals.groupBy("target", "feature").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "target", "feature", "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75")
    )


def approx_vocabulary_size(df: DataFrame, text_col: str = "text", rsd: float = 0.01) -> DataFrame:
    """Exact token totals and HyperLogLog++ distinct-token estimates, per class and overall."""
    toks = df.select("target", F.explode(tx.white_tokens(F.coalesce(F.col(text_col), F.lit("")))).alias("t"))
    per = toks.groupBy("target").agg(
        F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("t", rsd).alias("distinct_tokens")
    )
    overall = toks.agg(
        F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("t", rsd).alias("distinct_tokens")
    ).select(F.lit(None).cast("int").alias("target"), "tokens", "distinct_tokens")
    return per.unionByName(overall)


def type_name(dt: T.DataType) -> str:
    """A column type in short form, as stage-table schemas are documented ('long', 'array<string>')."""
    if isinstance(dt, T.ArrayType):
        return f"array<{type_name(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{type_name(dt.keyType)},{type_name(dt.valueType)}>"
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{type_name(f.dataType)}" for f in dt.fields) + ">"
    return {
        T.LongType: "long",
        T.IntegerType: "int",
        T.ShortType: "short",
        T.ByteType: "byte",
        T.StringType: "string",
        T.BooleanType: "boolean",
        T.DoubleType: "double",
        T.FloatType: "float",
        T.TimestampType: "timestamp",
        T.TimestampNTZType: "timestamp_ntz",
        T.DateType: "date",
        T.BinaryType: "binary",
    }.get(type(dt), dt.simpleString())


def table_profile(df: DataFrame) -> DataFrame:
    """Type and non-null count of every column, in schema order; one aggregation pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(type_name(f.dataType)).alias("data_type"),
                    F.col(f"_c{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(rows.alias("p"), "_rows").select(
        F.col("p.position").cast("int").alias("position"),
        "p.column_name",
        "p.data_type",
        F.col("p.non_null").cast("long").alias("non_null"),
        F.col("_rows").cast("long").alias("rows"),
    )

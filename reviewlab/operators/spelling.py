"""Spelling correction as a similarity join.

For every distinct unknown word the nearest dictionary term within two edits is found with
the symmetric-delete method: words and terms each expand into the strings left after deleting
up to two characters of their first seven characters, and an equi-join on those deletion keys
(plus the other side's length, within two) yields a complete candidate set. Candidates are
checked with Spark's bounded Levenshtein distance first (an OSA distance of at most 2 implies a
Levenshtein distance of at most 4), and the survivors with an exact optimal-string-alignment
distance computed in Arrow batches. Only distinct words are looked up, once per job.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions.lexicon import Lookup
from reviewlab.functions.text import space_tokens

MAX_DISTANCE = 2
PREFIX_LENGTH = 7
MIN_WORD_LENGTH = 3


def term_dictionary(term_counts: DataFrame) -> DataFrame:
    """One row per exact term: the sum of its non-null counts (null if none) and its rows."""
    return term_counts.groupBy("term").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("entries")
    )


def osa_within(a: str, b: str, bound: int = MAX_DISTANCE) -> int:
    """Optimal string alignment distance over code points, or ``bound + 1`` when larger."""
    la, lb = len(a), len(b)
    if abs(la - lb) > bound:
        return bound + 1
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        ai = a[i - 1]
        row_min = cur[0]
        for j in range(1, lb + 1):
            cost = 0 if ai == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and ai == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
            if v < row_min:
                row_min = v
        if row_min > bound:
            return bound + 1
        prev2, prev = prev, cur
    return min(prev[lb], bound + 1)


@F.pandas_udf(T.IntegerType())
def osa_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched OSA distance capped at ``MAX_DISTANCE + 1``."""
    return pd.Series([osa_within(x, y) for x, y in zip(a, b)], dtype="int32")


def deletion_keys(word: Column, prefix: int = PREFIX_LENGTH) -> Column:
    """Distinct strings left after deleting 0, 1 or 2 characters of the word's prefix."""
    p = F.substring(word, 1, prefix)
    n = F.length(p)
    idx = F.sequence(F.lit(1), n)

    def drop1(s, i):
        return F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, 1_000_000))

    one = F.transform(idx, lambda i: drop1(p, i))
    two = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.filter(idx, lambda j: j > i),
                lambda j: F.concat(
                    F.substring(p, 1, i - 1), F.substring(p, i + 1, j - i - 1), F.substring(p, j + 1, 1_000_000)
                ),
            ),
        )
    )
    return F.array_distinct(F.concat(F.array(p), one, two))


def unknown_words(tokens: DataFrame, dictionary: DataFrame, token_col: str = "token") -> DataFrame:
    """Distinct tokens of at least three characters that are not dictionary terms."""
    words = tokens.select(F.col(token_col).alias("word")).where(F.length("word") >= MIN_WORD_LENGTH).distinct()
    terms = dictionary.where(F.col("count").isNotNull()).select(F.col("term").alias("word"))
    return words.join(terms, "word", "left_anti")


def spelling_suggestions(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Nearest dictionary term (count not null) within two OSA edits for each word.

    Ties go to the larger count, then the smaller term. Words with no term in reach get no row.
    """
    terms = dictionary.where(F.col("count").isNotNull()).select("term", F.col("count").alias("term_count"))
    term_keys = terms.select(
        "term", "term_count", F.length("term").alias("tlen"), F.explode(deletion_keys(F.col("term"))).alias("key")
    )
    word_keys = words.select(
        "word",
        F.explode(deletion_keys(F.col("word"))).alias("key"),
        F.length("word").alias("wlen"),
    ).select("word", "key", F.explode(F.sequence(F.col("wlen") - 2, F.col("wlen") + 2)).alias("tlen"))
    candidates = (
        word_keys.join(term_keys, ["key", "tlen"])
        .select("word", "term", "term_count")
        .distinct()
        .where(F.levenshtein("word", "term", 2 * MAX_DISTANCE) >= 0)
    )
    scored = candidates.withColumn("distance", osa_distance("word", "term")).where(F.col("distance") <= MAX_DISTANCE)
    best = scored.groupBy("word").agg(
        F.min(F.struct("distance", (-F.col("term_count")).alias("neg"), "term", "term_count")).alias("b")
    )
    return best.select(
        "word",
        F.col("b.term").alias("suggestion"),
        F.col("b.distance").cast("int").alias("distance"),
        F.col("b.term_count").alias("term_count"),
    )


def usable_suggestions(suggestions: DataFrame, keep_words: list[str]) -> DataFrame:
    """Suggestions for words that are neither blocked nor protected."""
    if not keep_words:
        return suggestions
    keep = suggestions.sparkSession.createDataFrame([(w,) for w in keep_words], "word string")
    return suggestions.join(F.broadcast(keep), "word", "left_anti")


def correct_tokens(df: DataFrame, id_col: str, tokens_col: str, suggestions: DataFrame, known: Lookup | None = None) -> DataFrame:
    """Replace tokens that have a suggestion; add ``corrected`` and ``corrections`` arrays.

    ``corrections`` lists the original tokens replaced, in text order with repeats, or null.
    Only words that may need a correction are joined with the suggestions: those of three
    characters or more that aren't ``known``. Each row then applies its own few corrections.
    """
    words = df.select(id_col, F.explode(F.array_distinct(tokens_col)).alias("word")).where(F.length("word") >= MIN_WORD_LENGTH)
    if known is not None:
        words = words.where(~known.has(F.col("word")))
    fixes = (
        words.join(suggestions.select("word", "suggestion"), "word")
        .groupBy(id_col)
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "suggestion"))).alias("_fixes"))
    )
    tokens, fix = F.col(tokens_col), F.col("_fixes")
    hits = F.filter(tokens, lambda t: F.try_element_at(fix, t).isNotNull())
    return (
        df.join(fixes, id_col, "left")
        .withColumn("corrected", F.when(fix.isNull(), tokens).otherwise(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(fix, t), t))))
        .withColumn("corrections", F.when(fix.isNotNull(), hits))
        .drop("_fixes")
    )


def cleaned_word_tokens(cleaned: DataFrame, cleaned_col: str = "cleaned") -> DataFrame:
    """Space-split tokens of cleaned text, one row per occurrence."""
    return cleaned.select(F.explode(space_tokens(F.col(cleaned_col))).alias("token"))

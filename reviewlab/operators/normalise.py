"""Review text normalisation: cleaning, spelling, lemmas, stop words, phrase fusion and
lexicon sentiment.

Every step is an array expression over one row's tokens, compiled from small lexicons into
literal maps and arrays, so the whole chain runs inside whole-stage code generation without
shuffles. The one corpus-dependent step, spelling suggestions, is a distributed similarity
join over the distinct unknown words (see :mod:`reviewlab.operators.spelling`), computed once
per job and checkpointed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.functions.lexicon import (
    EmojiLexicon,
    Lookup,
    word_list,
    word_set,
)
from reviewlab.operators import spelling
from reviewlab.sources.store import cut_lineage
from reviewlab.sources.tables import Tables

# Sentiment constants of the valence rules: emphasis for all-capital words, booster decay
# with distance, the negation factor, the contrast weights around "but", and the
# exclamation-mark step with its cap, then the normalisation constant alpha.
CAPS_INCREMENT = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_CAP = 0.292, 4
NORMALISATION_ALPHA = 15.0


@dataclass(frozen=True)
class Valence:
    words: tuple  # ((token, score), ...)
    boosters: tuple
    negations: tuple

    @classmethod
    def from_table(cls, valence: DataFrame) -> "Valence":
        low = valence.select(F.lower("token").alias("token"), "score", "kind")
        words = low.where((F.col("kind") == "word") & F.col("score").isNotNull()).groupBy("token").agg(
            F.max("score").alias("score")
        )
        boosters = low.where((F.col("kind") == "booster") & F.col("score").isNotNull()).groupBy("token").agg(
            F.max("score").alias("score")
        )
        negs = low.where(F.col("kind") == "negation").select("token").distinct()
        return cls(
            tuple(sorted((r["token"], r["score"]) for r in words.collect())),
            tuple(sorted((r["token"], r["score"]) for r in boosters.collect())),
            tuple(sorted(r["token"] for r in negs.collect())),
        )


@dataclass
class TextLexicons:
    """The lexicons the normalisation chain reads, collected once per job."""

    emoji: EmojiLexicon
    dictionary: DataFrame
    blocked: list
    protected: list
    stop: list
    lemmas: tuple
    rules: tuple  # ((phrase, replacement), ...) in ascending priority
    valence: Valence
    extra_stop: list = field(default_factory=list)

    @cached_property
    def known_terms(self) -> Lookup:
        """The spelling dictionary's usable terms."""
        return word_set(r["term"] for r in self.dictionary.where(F.col("count").isNotNull()).select("term").collect())

    @classmethod
    def from_tables(cls, t: Tables) -> "TextLexicons":
        lem = t.lemmas.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()).groupBy("form").agg(
            F.min("lemma").alias("lemma")
        )
        return cls(
            emoji=EmojiLexicon.from_table(t.emoji_names),
            dictionary=spelling.term_dictionary(t.term_counts),
            blocked=word_list(t.word_lists, "blocked"),
            protected=word_list(t.word_lists, "protected"),
            stop=word_list(t.word_lists, "stop"),
            lemmas=tuple(sorted((r["form"], r["lemma"]) for r in lem.collect())),
            rules=phrase_rules(t.phrase_rules),
            valence=Valence.from_table(t.valence),
        )


def phrase_rules(rules: DataFrame) -> tuple:
    """Ordered (phrase, replacement) pairs; a null replacement joins the words with ``_``."""
    rows = rules.select("priority", "phrase", "replacement").where(F.col("phrase").isNotNull()).collect()
    ordered = sorted(rows, key=lambda r: r["priority"])
    return tuple(
        (r["phrase"], r["replacement"] if r["replacement"] is not None else r["phrase"].replace(" ", "_"))
        for r in ordered
    )


# ---------------------------------------------------------------- scalar steps


def clean(c: Column, lex: TextLexicons) -> Column:
    return tx.clean_text(c, lex.emoji.replace)


def light_clean(c: Column, lex: TextLexicons) -> Column:
    return tx.light_clean_text(c, lex.emoji.replace)


def fuse_phrases(c: Column, rules) -> Column:
    """Apply the rewrites in order, each to the whole text left by the earlier ones.

    Each rule replaces every non-overlapping occurrence, left to right, as a plain substring.
    """
    pairs = F.from_json(F.lit(json.dumps([{"p": p, "r": r} for p, r in rules])), "array<struct<p:string,r:string>>")
    return F.aggregate(pairs, c, lambda text, rule: F.replace(text, rule["p"], rule["r"]))


def lemmatise(tokens: Column, lemmas) -> Column:
    known = Lookup(lemmas)
    return F.transform(tokens, lambda t: F.coalesce(known.get(t), t))


def drop_stop_words(tokens: Column, stop) -> Column:
    words = word_set(stop)
    return F.filter(tokens, lambda t: ~words.has(t))


def with_sentiment(df: DataFrame, text_col: str, val: Valence, out_col: str = "sentiment", tokens_col: str | None = None) -> DataFrame:
    """Add a valence score in [-1, 1] with booster, negation, contrast and emphasis rules.

    Tokens are white-space runs matched lower-cased. A token of two or more characters with a
    word score v scores v, plus 0.733 in magnitude when it is all capitals in a text that also
    has lower-case letters, plus sign(v) times each booster among the previous three tokens
    (decayed 1, 0.95, 0.9), all times -0.74 once if a negation is among them; before the first
    ``but`` it counts half, after it 1.5 times. Each ``!`` (at most four) adds 0.292 to the
    magnitude of a non-zero sum s, and the score is s / sqrt(s^2 + 15) rounded to 4 places.
    Null text scores 0.

    The tokens (``tokens_col``, if they are a column already) and their word scores are projected
    as columns first, so the per-token lambda reads them instead of splitting and looking up anew.
    """
    t = F.coalesce(F.col(text_col), F.lit(""))
    words = Lookup(val.words, "double")
    boost = Lookup(val.boosters, "double")
    negs = word_set(val.negations)
    staged = (
        df.withColumn("_s_text", t)
        .withColumn("_s_toks", F.col(tokens_col) if tokens_col else tx.white_tokens(F.col("_s_text")))
        .withColumn("_s_low", F.transform("_s_toks", lambda x: F.lower(x)))
        .withColumn("_s_scores", F.transform("_s_low", words.get))
        .withColumn("_s_lower", F.col("_s_text").rlike(r"\p{Ll}"))
        .withColumn("_s_but", F.array_position("_s_low", "but"))
    )
    low, first_but, has_lower = F.col("_s_low"), F.col("_s_but"), F.col("_s_lower")

    def score(tok, i):
        v = F.get("_s_scores", i)
        sgn = F.signum(v)
        caps = F.when(
            has_lower & tok.rlike(r"\p{Lu}") & ~tok.rlike(r"[\p{Ll}\p{Lt}]"), sgn * CAPS_INCREMENT
        ).otherwise(0.0)
        boosted = F.lit(0.0)
        negated = F.lit(False)
        for d, decay in enumerate(BOOSTER_DECAY, start=1):
            prev = F.get(low, i - d)
            boosted = boosted + F.coalesce(boost.get(prev), F.lit(0.0)) * decay * sgn
            negated = negated | negs.has(prev)
        base = (v + caps + boosted) * F.when(negated, NEGATION_FACTOR).otherwise(1.0)
        weight = (
            F.when(first_but == 0, 1.0)
            .when(i + 1 < first_but, BEFORE_BUT)
            .when(i + 1 > first_but, AFTER_BUT)
            .otherwise(1.0)
        )
        return F.when((F.length(tok) >= 2) & v.isNotNull(), base * weight).otherwise(0.0)

    s = F.aggregate(F.transform("_s_toks", score), F.lit(0.0), lambda a, x: a + x)
    txt = F.col("_s_text")
    bangs = F.least(F.length(txt) - F.length(F.replace(txt, F.lit("!"), F.lit(""))), F.lit(EXCLAMATION_CAP))
    staged = staged.withColumn("_s_sum", s)
    s2 = F.when(F.col("_s_sum") != 0, F.col("_s_sum") + F.signum("_s_sum") * EXCLAMATION_STEP * bangs).otherwise(
        F.col("_s_sum")
    )
    return staged.withColumn(out_col, F.round(s2 / F.sqrt(s2 * s2 + NORMALISATION_ALPHA), 4)).drop(
        "_s_text", "_s_toks", "_s_low", "_s_scores", "_s_lower", "_s_but", "_s_sum"
    )


# ---------------------------------------------------------------- the chain


def corpus_suggestions(cleaned: DataFrame, lex: TextLexicons, cleaned_col: str = "cleaned") -> DataFrame:
    """Spelling suggestions for the distinct unknown words of a cleaned corpus (checkpointed)."""
    words = spelling.unknown_words(spelling.cleaned_word_tokens(cleaned, cleaned_col), lex.dictionary)
    return cut_lineage(spelling.spelling_suggestions(words, lex.dictionary))


def normalise_frame(
    df: DataFrame,
    lex: TextLexicons,
    id_col: str = "review_id",
    text_col: str = "text",
    suggestions: DataFrame | None = None,
    protected: list | None = None,
    extra_stop=(),
) -> DataFrame:
    """Add ``cleaned``, ``corrected_text``, ``corrections``, ``lemmatised`` and ``final_text``.

    ``final_text`` is clean -> spelling -> lemmas -> stop words. Empty text stays empty and
    null stays null. ``protected`` overrides the lexicon's protected words (e.g. a list derived
    in the same run); ``suggestions`` may be passed to share one suggestion table, and
    ``cleaned`` may be a column of ``df``. Otherwise the cleaned rows are checkpointed, as
    several steps read them.
    """
    base = df if "cleaned" in df.columns else cut_lineage(df.withColumn("cleaned", clean(F.col(text_col), lex)))
    if suggestions is None:
        suggestions = corpus_suggestions(base, lex)
    keep = sorted(set(lex.blocked) | set(lex.protected if protected is None else protected))
    usable = spelling.usable_suggestions(suggestions, keep)
    tokd = base.withColumn("_tokens", tx.space_tokens(F.col("cleaned")))
    corrected = spelling.correct_tokens(tokd, id_col, "_tokens", usable, lex.known_terms)
    corrected_text = F.array_join(F.col("corrected"), " ")
    lem_tokens = lemmatise(tx.space_tokens(corrected_text), lex.lemmas)
    lemmatised = F.array_join(lem_tokens, " ")
    final = F.array_join(drop_stop_words(tx.space_tokens(lemmatised), list(lex.stop) + list(extra_stop)), " ")
    return (
        corrected.withColumn("corrected_text", corrected_text)
        .withColumn("lemmatised", lemmatised)
        .withColumn("final_text", final)
        .drop("_tokens", "corrected")
    )


def feature_columns(df: DataFrame, lex: TextLexicons, raw_col: str = "text", light: bool = False) -> DataFrame:
    """Processed text and the five numeric features of the structured extractor.

    Full mode: processed text = fused ``final_text`` (``normalise_frame`` must have run).
    Light mode: processed text = lightly cleaned raw text. Null text is read as ''. The flags
    come from the raw text; length, tokens and sentiment from the processed text.
    """
    raw = F.coalesce(F.col(raw_col), F.lit(""))
    if light:
        processed = light_clean(raw, lex)
    else:
        processed = fuse_phrases(F.coalesce(F.col("final_text"), F.lit("")), lex.rules)
    p = F.col("processed_text")
    out = df.withColumn("processed_text", processed).withColumn("_white_tokens", tx.white_tokens(p))
    out = out.select(
        *df.columns,
        "processed_text",
        tx.has_number(raw).cast("int").alias("has_number"),
        tx.has_rating_number(raw).cast("int").alias("has_rating_number"),
        tx.code_points(p).cast("int").alias("text_length"),
        F.size("_white_tokens").alias("n_tokens"),
        "_white_tokens",
    )
    return with_sentiment(out, "processed_text", lex.valence, tokens_col="_white_tokens").drop("_white_tokens")

"""Prompts for the judges of spelling changes and of phrase candidates."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRECTION_PROMPT = "Sentence: {text}\nOriginal word: {word}\nReply 1 to keep the original word, else 0."
PHRASE_PROMPT = "Phrase: {bigram}\nFrequency: {frequency}\nPMI: {pmi}\nReply 1 to make it one token, else 0."


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Put values in place of their ``{name}``, verbatim: braces inside a value are never replaced."""
    parts = re.split("({(?:" + "|".join(map(re.escape, values)) + ")})", template)
    return F.concat(*(values[p[1:-1]] if k % 2 else F.lit(p) for k, p in enumerate(parts)))


def correction_requests(questions: DataFrame, template: str = CORRECTION_PROMPT) -> DataFrame:
    """One prompt per changed word (``review_id, position, original_word, corrected_text``)."""
    name = F.concat_ws(":", F.lit("correction"), "review_id", "position")
    prompt = fill_template(template, {"text": F.col("corrected_text"), "word": F.col("original_word")})
    return questions.select(name.alias("request_id"), F.lit("correction").alias("judge"), prompt.alias("prompt"))


def phrase_requests(candidates: DataFrame, template: str = PHRASE_PROMPT) -> DataFrame:
    """One prompt per phrase candidate (``bigram, frequency_x, frequency_y, pmi_score``)."""
    pmi = F.when(F.col("pmi_score").isNull(), "unknown").otherwise(F.format_string("%.2f", F.round("pmi_score", 2)))
    values = {"bigram": F.col("bigram"), "frequency": F.coalesce("frequency_x", "frequency_y").cast("string"), "pmi": pmi}
    name = F.concat(F.lit("phrase:"), "bigram")
    return candidates.select(name.alias("request_id"), F.lit("phrase").alias("judge"), fill_template(template, values).alias("prompt"))

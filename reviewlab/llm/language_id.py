"""Language identification by error-correcting output codes over character trigrams.

Every language gets a codeword of plus and minus ones. For each bit, a linear trigram
classifier tells the languages with a plus from those with a minus. A text's margins are
compared with all codewords; each bit's loss is weighted by how reliably its classifier
separates that language in training, and the nearest codeword wins. When the runner-up is
nearly as near, the answer is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.mapping import map_texts, share
from reviewlab.llm.words import slices

FEATURES = 1 << 15
UNKNOWN = "und"
#: Texts with less evidence than this are in no learned language: at least seven strange trigrams.
UNLEARNED = -20.0
_LETTER = None


def _letters() -> np.ndarray:
    """Which code points below 65,536 are letters; made once per worker."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.array([chr(c).isalpha() for c in range(65536)])
    return _LETTER


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of lower-cased letters and word gaps, end to end, and where each text starts.

    A text without letters has none; all others have at least one.
    """
    lowered = [(t or "").lower() for t in texts]
    chars = np.frombuffer("".join(f" {t} \n" for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(t) + 3 for t in lowered], np.int64)
    letter = _letters()[np.minimum(chars, 65535)]
    rare = np.flatnonzero(chars > 65535)
    letter[rare] = [chr(c).isalpha() for c in chars[rare]]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap after each word
    keep[np.cumsum(size) - size] = True  # and one before the first
    owner = np.repeat(np.arange(len(texts)), size)[keep]
    code = np.where(letter, chars, 0)[keep].astype(np.uint64)
    h = code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + code[2:] * np.uint64(0x165667B19E3779F9)
    inside = owner[:-2] == owner[2:]
    feature = ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49))[inside]
    return feature.astype(np.int64), np.searchsorted(owner[:-2][inside], np.arange(len(texts) + 1))


def codewords(languages: int) -> np.ndarray:
    """A row of plus and minus ones per language: all splits for up to 6, else a seeded random code."""
    if languages <= 6:
        bits = max(0, 2 ** (languages - 1) - 1)
        columns = [[1] + [1 if (b >> k) & 1 else -1 for k in range(languages - 1)] for b in range(bits)]
        return np.array(columns, float).reshape(bits, languages).T
    random = np.random.default_rng(7)
    width = 10 * int(np.ceil(np.log2(languages)))
    half = np.where(np.arange(languages) % 2, 1.0, -1.0)
    codes = [np.column_stack([random.permutation(half) for _ in range(width)]) for _ in range(50)]
    return max(codes, key=lambda c: width - (c @ c.T - 2 * width * np.eye(languages)).max())


@dataclass
class LanguageCodes:
    """A fitted model: small enough for every worker (one column of weights per bit)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray
    familiar: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, ambiguity and evidence of each text."""
        feature, bounds = trigrams(texts)
        count = np.diff(bounds)
        some = np.flatnonzero(count)
        score, unsure, names = np.zeros(len(texts)), np.ones(len(texts), bool), np.full(len(texts), UNKNOWN, object)
        evidence = np.zeros(len(texts))
        if not self.languages or not some.size:
            return names.tolist(), score, unsure, evidence
        margin = np.empty((some.size, self.weights.shape[1]))
        for b in range(margin.shape[1]):
            margin[:, b] = np.add.reduceat(self.weights[:, b][feature], bounds[:-1][some]) / count[some] / self.scale[b]
        loss = np.stack([np.log1p(np.exp(-4 * margin * code)) @ trust for code, trust in zip(self.codes, self.trust)], axis=1)
        near = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        share = near / near.sum(axis=1, keepdims=True)
        best = loss.argmin(axis=1)
        names[some] = np.array(self.languages, object)[best]
        score[some] = share[np.arange(some.size), best]
        unsure[some] = score[some] < 0.6 if len(self.languages) > 1 else False
        evidence[some] = np.add.reduceat(self.familiar[np.repeat(best, count[some]), feature], bounds[:-1][some], dtype=float)
        return names.tolist(), score, unsure, evidence


def fit_language_codes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageCodes:
    """Learn from all rows with a language and a text.

    Every task counts trigrams per language, so what is gathered is one count per language
    and trigram bucket (32,768 of them), whatever the corpus's size. Languages weigh the
    same, however many texts they have. Without labelled rows the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in slices(whole, 1):
                feature, bounds = trigrams(batch.column(1).to_pylist())
                langs = np.array(batch.column(0).to_pylist(), object)
                owner = np.repeat(langs, np.diff(bounds))
                for lang in set(langs):
                    counts[lang] = counts.get(lang, 0) + np.bincount(feature[owner == lang], minlength=FEATURES)
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * at.size, pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])], names=["lang", "feature", "n"])

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    found = rows.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageCodes([], *(np.zeros((0, 0)) for _ in range(5)))
    share = np.full((len(languages), FEATURES), 0.5)
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        share[k, own["feature"]] += own["n"]
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([np.log(share[c > 0].mean(axis=0) / share[c < 0].mean(axis=0)) for c in codes.T], axis=1) if codes.size else np.zeros((FEATURES, 0))
    mean = share @ weights
    spread = np.sqrt(np.maximum(share @ weights**2 - mean**2, 1e-12))
    trust = np.maximum(mean * codes / spread, 1e-3)
    familiar = np.clip(np.log(share * FEATURES), -3, 3).astype(np.float32)
    return LanguageCodes(languages, codes, weights, np.abs(mean).mean(axis=0), trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-12), familiar)


def identify_languages(
    docs: DataFrame, model: LanguageCodes, text_col: str = "text", names: tuple[str, str, str, str] = ("lang_pred", "score", "ambiguous", "evidence")
) -> DataFrame:
    """Append the predicted language, a score from 0 to 1, whether the runner-up is close, and evidence.

    The evidence adds up how much likelier each trigram is in that language than any trigram at
    random, as logarithms from -3 to 3. Below ``UNLEARNED``, the text is in no language that the
    model knows. A text that is null or has no letter is ``und`` with score and evidence 0, as is
    every text if the model knows no language.
    """
    shared = share(docs.sparkSession, model)

    def start():
        model = shared()

        def predict(texts: pa.Array) -> list[pa.Array]:
            lang, *numbers = model.predict(texts.to_pylist())
            return [pa.array(lang, pa.string()), *map(pa.array, numbers)]

        return predict

    return map_texts(docs, text_col, start, f"`{names[0]}` string, `{names[1]}` double, `{names[2]}` boolean, `{names[3]}` double")

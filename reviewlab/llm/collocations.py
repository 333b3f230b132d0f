"""Mine phrases whose words stand together more often than chance, per language.

Prefix polynomials over the bytes of a text give the Rabin-Karp fingerprint of each word, and
prefix polynomials over those give the fingerprint of every run of words. Tasks add up the
fingerprints of some megabytes of text and shuffle only these, each with a second hash and a
pointer to a document that holds the phrase. Runs of n words are counted only where both runs
of n - 1 words inside them may be frequent. Only frequent phrases are read back from the
documents pointed to, where both hashes are held against the text; phrases that collide in one
hash stay apart by the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.few import bitmap, in_bitmap, may_hold
from reviewlab.llm.mapping import share
from reviewlab.llm.scratch import written
from reviewlab.llm.words import hash_spans, mix, slices, text_bytes, word_spans

UNKNOWN = "und"
HELD_PHRASES = 1_000_000
BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[list(b" \t")] = True
_BYTES, _WORDS, _CHECKS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F


@lru_cache(maxsize=6)
def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]), dtype=np.uint64)


def fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial hash of each stretch of ``values``, from differences of one prefix polynomial.

    Neither starts nor ends may decrease. Long arrays are taken in blocks, each with its own prefix.
    """
    out, k = np.zeros(starts.size, np.uint64), 0
    while k < starts.size:
        low = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        part = values[low : ends[stop - 1]].astype(np.uint64) + np.uint64(1)
        size = max(BLOCK, part.size)
        prefix = np.concatenate([[np.uint64(0)], np.cumsum(part * _powers(base, size)[: part.size], dtype=np.uint64)])
        start, end = starts[k:stop] - low, ends[k:stop] - low
        out[k:stop] = (prefix[end] - prefix[start]) * _powers(pow(base, -1, 1 << 64), size)[start]
        k = stop
    return out


class Phrases:
    """Runs of words of some texts. Punctuation and line ends part them; words lie between spaces and tabs."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, offsets = text_bytes(texts)
        self._data = _LOWER[data]
        self._starts, self._ends = word_spans(data, offsets, _BETWEEN)
        self.text = np.searchsorted(offsets, self._starts, side="right") - 1
        # Both terms never decrease, so that equal sums mean the same text and the same piece of it.
        self._piece = np.cumsum(_BREAK[data])[self._starts] + self.text
        names, name_offsets = text_bytes(languages)
        self._language = hash_spans(names, name_offsets[:-1], name_offsets[1:])[self.text]
        length = (self._ends - self._starts).astype(np.uint64)
        self._word = mix(fingerprints(self._data, self._starts, self._ends, _BYTES) + length)
        self._other = hash_spans(data, self._starts, self._ends)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, fingerprint and second hash of every run of ``size`` words; 0 words stand before each word."""
        first = np.arange(max(0, self._word.size - max(size, 1) + 1))
        first = first[self._piece[first] == self._piece[first + max(size, 1) - 1]]
        language = self._language[first] + np.uint64(size)
        key = mix(fingerprints(self._word, first, first + size, _WORDS) ^ language)
        check = mix(fingerprints(self._other, first, first + size, _CHECKS) + language) >> np.uint64(32)
        return first, key.view(np.int64), check.astype(np.uint32)

    def spell(self, first: int, size: int) -> str:
        words = zip(self._starts[first : first + size].tolist(), self._ends[first : first + size].tolist())
        return b" ".join(self._data[a:b].tobytes() for a, b in words).decode()


def tally(key: np.ndarray, check: np.ndarray, n: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up ``n`` for each pair of hashes, and keep the smallest pointer."""
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    if (same & (check[order][1:] != check[order][:-1])).any():
        order = np.lexsort((check, key))
        same = (key[order][1:] == key[order][:-1]) & (check[order][1:] == check[order][:-1])
    start = np.flatnonzero(np.concatenate([[True], ~same])) if key.size else np.zeros(0, int)
    if not start.size:
        return key, check, n, at
    return key[order][start], check[order][start], np.add.reduceat(n[order], start), np.minimum.reduceat(at[order], start)


def _count(sizes: tuple[int, ...], shorter):
    """Columns: text, language, pointer. Fingerprints with their counts, added up over some megabytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, held, size = shorter and shorter(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            columns = tally(*map(np.concatenate, zip(*held)))
            whole = pa.RecordBatch.from_arrays([pa.array(c.astype(kind)) for c, kind in zip(columns, ("i8", "i8", "i8", "i4"))], names=["key", "check", "n", "at"])
            yield from (whole.slice(k, 100_000) for k in range(0, whole.num_rows, 100_000))

        for whole in batches:
            for batch in slices(whole, 0):
                phrases, pointer = Phrases(batch.column(0), batch.column(1)), batch.column(2).to_numpy()
                for words in sizes:
                    first, key, check = phrases.of(words)
                    if frequent is not None:
                        inner, inner_key, _ = phrases.of(words - 1)
                        good = np.zeros(phrases.text.size + 1, bool)
                        good[inner] = in_bitmap(frequent, inner_key)
                        kept = good[first] & good[first + 1]
                        first, key, check = first[kept], key[kept], check[kept]
                    held.append(tally(key, check, np.ones(key.size, np.int64), pointer[phrases.text[first]]))
                    size += held[-1][0].size
                if size > HELD_PHRASES:
                    yield from flush()
                    held, size = [], 0
        if size:
            yield from flush()

    return run


def _spelt(longest: int):
    """Columns: text, language, phrases to read from the text. One row per phrase found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0):
                phrases, rows = Phrases(batch.column(0), batch.column(1)), []
                key, check, n = (batch.column(2).flatten().field(name).to_numpy() for name in ("key", "check", "n"))
                for size in range(longest + 1):
                    first, keys, checks = phrases.of(size)
                    order = np.lexsort((checks, keys))
                    # Phrases that share the fingerprint follow each other in the order of their second hash.
                    low, high = np.searchsorted(keys[order], key), np.searchsorted(keys[order], key, side="right")
                    for k in np.flatnonzero(low < high).tolist():
                        at = low[k] + np.searchsorted(checks[order[low[k] : high[k]]], check[k])
                        if at < high[k] and checks[order[at]] == check[k]:
                            place = first[order[at]]
                            rows.append((phrases.text[place], phrases.spell(place, size), size, n[k]))
                if rows:
                    text, phrase, size, count = zip(*rows)
                    columns = [batch.column(1).take(pa.array(text)), pa.array(phrase), pa.array(size, pa.int32()), pa.array(count, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])

    return run


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Count all phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns ``lang, phrase, size, n``: the phrase's words, lower-cased (A-Z) and with single
    spaces between them, their number, and all its occurrences, overlapping ones too. The
    phrase of no words stands before every word, so its count is that of all words. Phrases
    don't reach across ``. , ; : ! ?`` or line ends. A null text is empty and a null language
    is ``und``. Ids only serve to find a document again; they may be null or repeat.
    """
    text, language = F.col(text_col).cast("string"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN))
    rows = docs.select(text.alias("text"), language.alias("lang"), F.hash(F.col(id_col), text).alias("at")).where("text != ''")
    found, shorter = [], None
    for sizes in ((0, 1), *((n,) for n in range(2, longest + 1))):
        counted = rows.mapInArrow(_count(sizes, shorter), "key long, check long, n long, at int")
        level = counted.groupBy("key", "check").agg(F.sum("n").alias("n"), F.min("at").alias("at")).where(F.col("n") >= least)
        level = written(level, "frequent-phrases")
        found.append(level)
        shorter = share(docs.sparkSession, bitmap(level, F.col("key")))
    wanted = written(reduce(DataFrame.unionByName, found).groupBy("at").agg(F.collect_list(F.struct("key", "check", "n")).alias("wanted")), "phrases-by-document")
    held = rows.where(may_hold(wanted, "at")("at")).join(wanted, "at").select("text", "lang", "wanted")
    return held.mapInArrow(_spelt(longest), "lang string, phrase string, size int, n long").dropDuplicates(["lang", "phrase"])


def score_collocations(phrases: DataFrame, inside_percent: int = 50) -> DataFrame:
    """Score the phrases of two and more words that :func:`count_phrases` found.

    A phrase that occurs ``a`` times is cut in two parts with ``l`` and ``r`` occurrences; its
    ``score`` is the millionfold of a * a / (l * r), rounded down, at the cut where that is
    lowest (the first of equal ones). Phrases are dropped if a longer one around them has at
    least ``inside_percent`` of their occurrences.
    """
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").cast("decimal(19,0)").alias("f"))
    words = F.split("phrase", " ", -1)
    longer = phrases.where("size >= 2").withColumn("words", words)
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    cuts = cuts.join(counts.withColumnsRenamed({"part": "left", "f": "l"}), ["lang", "left"]).join(counts.withColumnsRenamed({"part": "right", "f": "r"}), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(19,0)) * cast(a as decimal(19,0)) * 1000000) div (l * r)"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), k -> array_join(slice(words, k, m), ' '))))")
    around = longer.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = best.join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {int(inside_percent)} * a")
    total = phrases.where("size = 0").select("lang", "n")
    return kept.join(total, "lang").select("lang", "phrase", "a", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), "n", "cut.score")


def top_collocations(docs: DataFrame, top: int = 2000, **options) -> DataFrame:
    """The ``top`` phrases of each language by score, number of occurrences and phrase; see :func:`count_phrases`."""
    scored = score_collocations(written(count_phrases(docs, **options), "phrases"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Collocations against plain counting. The texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reviewlab.llm import collocations
from reviewlab.llm.collocations import Phrases, count_phrases, fingerprints, score_collocations, tally, top_collocations


def by_counting(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for words, a in f.items():
            if len(words) < 2 or a < least:
                continue
            score, _, left, right = min((10**6 * a * a // (f[words[:k]] * f[words[k:]]), k, f[words[:k]], f[words[k:]]) for k in range(1, len(words)))
            around = (m for w, m in f.items() if m >= least and len(w) > len(words) and any(w[k : k + len(words)] == words for k in range(len(w))))
            if not any(100 * m >= 50 * a for m in around):
                found.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest, least, top", [(2, 3, 2000), (3, 10, 2000), (4, 4, 15)])
def test_collocations_equal_counting(spark, monkeypatch, longest, least, top):
    monkeypatch.setattr(collocations, "BLOCK", 50)
    r = random.Random(longest)
    words = ["new", "New", "york", "the", "the", "é", "日本", "a b", "x" * 40, "of", "one", "two"]
    rows = []
    for k in range(200):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " - "]) for _ in range(r.randint(0, 60)))
        rows.append((r.choice([None, k, 7]), r.choice([text, text, "New York City hall", None]), r.choice(["en", "en", "fr", "", None, "und"]), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, at int").repartition(3)
    got = sorted(map(tuple, top_collocations(docs, top, longest=longest, least=least).collect()))
    assert got == by_counting([x[1:3] for x in rows], longest, least, top) and got


def test_empty_table(spark):
    assert top_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_equal_words_have_equal_fingerprints_anywhere():
    r = np.random.default_rng(1)
    values = r.integers(0, 3, 5000).astype(np.uint64)
    starts = np.arange(4990)
    found = fingerprints(values, starts, starts + 4, 0x9E3779B97F4A7C15)
    runs = [tuple(values[k : k + 4]) for k in starts]
    assert len(set(zip(runs, found.tolist()))) == len(set(runs)) == len(set(found.tolist()))


def test_phrases_that_share_a_fingerprint_are_counted_apart():
    key, check = np.array([5, 5, 5, 1]), np.array([2, 9, 2, 2], np.uint32)
    out = tally(key, check, np.array([1, 10, 100, 7]), np.array([4, 3, 2, 1]))
    assert list(zip(*(c.tolist() for c in out))) == [(1, 2, 7, 1), (5, 2, 101, 2), (5, 9, 10, 3)]


def test_phrases_that_share_a_fingerprint_are_spelt_apart(spark, monkeypatch):
    real = Phrases.of

    def colliding(self, size):
        first, key, check = real(self, size)
        return first, key % 2, check

    monkeypatch.setattr(Phrases, "of", colliding)
    texts, langs = pa.array(["a b c", "b c d"]), pa.array(["en", "en"])
    first, key, check = Phrases(texts, langs).of(2)
    wanted = pa.array([[{"key": int(k), "check": int(c), "n": int(f)} for k, c, f in zip(key, check, first)], []])
    batch = pa.RecordBatch.from_arrays([texts, langs, wanted], names=["text", "lang", "wanted"])
    rows = [x for out in collocations._spelt(2)(iter([batch])) for x in out.to_pylist()]
    assert {(x["phrase"], x["n"]) for x in rows if x["size"] == 2} == {("a b", 0), ("b c", 1), ("b c", 3), ("c d", 4)}


def test_products_may_pass_64_bits(spark):
    f = 3 * 10**12
    rows = [("en", "", 0, 9 * f), ("en", "a", 1, f + 1), ("en", "b", 1, f), ("en", "a b", 2, f - 1)]
    row = score_collocations(spark.createDataFrame(rows, "lang string, phrase string, size int, n long")).first()
    assert (row.l, row.r, row.score) == (f + 1, f, 10**6 * (f - 1) ** 2 // (f * (f + 1)))


def test_counts_are_whole_without_ids(spark):
    docs = spark.createDataFrame([(None, "same words here", "en")] * 12, "doc_id long, text string, lang string")
    got = {r.phrase: r.n for r in count_phrases(docs).collect()}
    assert got == dict.fromkeys(["same", "words", "here", "same words", "words here", "same words here"], 12) | {"": 36}

"""Interpolated modified Kneser-Ney trigram model, counted in Spark and memory-mapped by workers.

A first pass counts words and numbers them, frequent ones lowest. A second pass counts runs of three
such numbers, which meet in partitions by the first two. From these come, by the word before, the
pairs with the number of words each one followed, and then the same for single words. Small numbers
in order compress well, so little is shuffled. Partitions are stored as sorted arrays in a folder
that all workers mount: what follows a context stands together, so most totals need no table.
Scoring tasks map these files into memory and look words up by binary search, so workers on
one machine share the pages, and only those that are needed are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.mapping import map_texts
from reviewlab.llm.scratch import new_folder
from reviewlab.llm.words import mix, slices, word_hashes

PART_BYTES = 12 << 20
HELD_WORDS = 1_500_000
#: Contexts with more followers than this have their totals stored.
FEW = 8
#: Counts from here on stand in a table of their own, as nearly all others fit one byte.
LARGE = 255
END = np.uint64(0x454E44)
#: Numbers of a word that the model doesn't know, and of what stands before a text.
UNSEEN, START = np.uint64(0), np.uint64(1)
HALF = np.uint64(32)
LAST = np.uint64(2**32 - 1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and then an end token, and the number of tokens per text."""
    words, counts = word_hashes(texts)
    token = np.full(words.size + counts.size, END)
    inner = np.ones(token.size, bool)
    inner[np.cumsum(counts + 1) - 1] = False
    token[inner] = words
    return token, counts + 1


def contexts(number: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The two numbers before each token: the nearer one in the upper half."""
    starts = np.cumsum(counts) - counts
    before = np.roll(number, 1)
    before[starts] = START
    first = np.roll(before, 1)
    first[starts] = START
    return before << HALF | first


def triple_keys(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """36 hashed bits of the context, then 28 of the token; a partition holds about a million contexts."""
    return mix(context) >> np.uint64(28) << np.uint64(28) | mix(token) >> np.uint64(36)


def pair_keys(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    return context << HALF | token


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of each one's ``n``, and where each was first seen."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(keys.size, bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    at = np.flatnonzero(new)
    return keys[order][at], np.add.reduceat(n[order], at) if at.size else n[:0], order[at]


def count_classes(n: np.ndarray) -> list[int]:
    """How many values are 1, 2, 3 and 4: what the discounts are made from."""
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()


def discounts(classes: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more; 0.5 where classes are empty."""
    n1, n2, n3, n4 = classes
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def _save(folder: str, name: str, **columns: np.ndarray) -> None:
    """Write one file per column; a repeated task replaces them with equal ones."""
    os.makedirs(folder, exist_ok=True)
    for column, values in columns.items():
        part = os.path.join(folder, f".{uuid.uuid4().hex}")
        values.tofile(part)
        os.replace(part, os.path.join(folder, f"{name}.{column}"))


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, the first one by its steps; equal bytes of all numbers stand together."""
    first, *rest = (c.astype("<u8") for c in columns)
    table = np.stack([np.diff(first, prepend=np.uint64(0)), *rest])
    return zstandard.compress(table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpack(rows: pd.Series, columns: int) -> list[np.ndarray]:
    """The columns of all packed rows, end to end."""
    found = [np.zeros((columns, 0), np.uint64)]
    for row in rows.dropna():
        table = np.frombuffer(zstandard.decompress(row), np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)
        found.append(np.ascontiguousarray(table).view("<u8")[..., 0])
        found[-1][0] = np.cumsum(found[-1][0], dtype=np.uint64)
    return list(np.concatenate(found, axis=1))


def _dealt(parts: int, home: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """One packed row per partition, which the remainder of ``home`` tells."""
    part = (home % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    return [(int(p), _pack(*(c[order[bounds[p] : bounds[p + 1]]] for c in columns)), None) for p in np.flatnonzero(np.diff(bounds))]


_COLUMNS = ["part", "data", "totals"]
_ROWS = "part long, data binary, totals array<long>"


def _totals(part: int, level: int, n: np.ndarray) -> tuple:
    """Sum, number and classes of a level's counts, at that level's places."""
    totals = np.zeros((3, 6), np.int64)
    totals[level] = n.sum(), n.size, *count_classes(n)
    return part, None, totals.ravel()


def _counted(start: Callable[[], Callable], count: Callable[..., list[tuple]]):
    """Turn each batch's texts into arrays, and count these whenever they hold many tokens."""

    def pack(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        part, data, _ = zip(*count(*(np.concatenate(x) for x in zip(*held))))
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(data, pa.binary())], names=["part", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply, held, size = start(), [], 0
        for whole in batches:
            for batch in slices(whole, 0):
                held.append(apply(batch.column(0)))
                size += held[-1][0].size
                if size > HELD_WORDS:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    return run


def _count_words(parts: int):
    def count(token: np.ndarray) -> list[tuple]:
        word, n, _ = summed(token, np.ones(token.size, np.int64))
        return _dealt(parts, word, word, n)

    return _counted(lambda: lambda texts: tokens(texts)[:1], count)


def _count_triples(folder: str, parts: int):
    def start():
        words = known_words(folder, parts)

        def numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            token, counts = tokens(texts)
            word, back = np.unique(token, return_inverse=True)
            number = words.find(word, word)[1].astype(np.uint64)[back]
            return contexts(number, counts), number

        return numbered

    def count(context: np.ndarray, token: np.ndarray) -> list[tuple]:
        order = np.lexsort((token, context))
        context, token = context[order], token[order]
        at = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (token[1:] != token[:-1])]))
        n = np.diff(at, append=token.size)
        context, token = context[at], token[at]
        return _dealt(parts, mix(context), context >> HALF, context & LAST, token, n)

    return _counted(start, count)


def _store_words(folder: str, parts: int):
    """Store a partition's words with counts and numbers; words beyond four billion share the last number."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        word, n = _unpack(group["data"], 2)
        word, n, _ = summed(word, n.astype(np.int64))
        number = np.empty(n.size, np.int64)
        number[np.argsort(-n, kind="stable")] = 2 + part + parts * np.arange(n.size)
        _save(folder, f"words-{part}", key=word, n=n, number=np.minimum(number, 2**32 - 1).astype("<u4"))
        return pd.DataFrame({"tokens": [n.sum()], "words": [n.size]})

    return run


def _save_level(folder: str, name: str, part: int, key: np.ndarray, n: np.ndarray, token_bits: int) -> None:
    """Store counts by context and token, and totals of contexts with many followers or large counts."""
    _save(folder, f"{name}-{part}", key=key, n=np.minimum(n, LARGE).astype(np.uint8))
    _save(folder, f"{name}-large-{part}", key=key[n >= LARGE], n=n[n >= LARGE])
    context = key >> np.uint64(token_bits)
    own, total, starts = summed(context, n)
    many = (np.diff(starts, append=key.size) > FEW) | (total >= LARGE)
    spread = [np.add.reduceat(np.minimum(n, 3) == k, starts, dtype=np.int64)[many] if n.size else n for k in (1, 2, 3)]
    _save(folder, f"{name}-contexts-{part}", key=own[many], n=total[many], spread=np.stack(spread, axis=1))


def _store_triples(folder: str, parts: int):
    """Store a partition's runs of three; pass on how many words each pair followed.

    Nothing stands before a text's start, so its pairs are passed on with their own counts.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        before, first, token, n = _unpack(group["data"], 4)
        key, n, at = summed(triple_keys(before << HALF | first, token), n.astype(np.int64))
        before, token = before[at], token[at]
        inner = before != START
        _save_level(folder, "triples", part, key[inner], n[inner], 28)
        pair, kinds, _ = summed(pair_keys(before, token), np.where(inner, 1, n))
        before = pair >> HALF
        return pd.DataFrame([_totals(part, 2, n[inner]), *_dealt(parts, mix(before), before, pair & LAST, kinds)], columns=_COLUMNS)

    return run


def _store_pairs(folder: str, parts: int):
    """Store a partition's pairs; pass on how many words each token followed, and the totals so far."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        before, token, n = _unpack(group["data"], 3)
        key, n, _ = summed(pair_keys(before, token), n.astype(np.int64))
        _save_level(folder, "pairs", part, key, n, 32)
        token, kinds, _ = summed(key & LAST, np.ones(key.size, np.int64))
        rows = pd.DataFrame([_totals(part, 1, n), *_dealt(parts, token, token, kinds)], columns=_COLUMNS)
        return pd.concat([group[group["data"].isna()], rows])

    return run


def _store_followers(folder: str):
    """Store for each token how many different words it followed; pass on all totals."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        token, n = _unpack(group["data"], 2)
        token, n, _ = summed(token, n.astype(np.int64))
        _save(folder, f"followers-{part}", key=token, n=n)
        return pd.DataFrame({"totals": [*group["totals"][group["data"].isna()], _totals(part, 0, n)[2]]})

    return run


class SortedArrays:
    """Partitions of sorted keys with values, mapped into memory when first used."""

    def __init__(self, folder: str, name: str, parts: int, **columns: tuple[str, int]):
        self.folder, self.name, self.parts, self.columns, self.open = folder, name, parts, columns, {}

    def _part(self, part: int) -> dict[str, np.ndarray]:
        if part not in self.open:
            self.open[part] = {}
            for column, (kind, width) in {"key": ("<u8", 1), **self.columns}.items():
                path = os.path.join(self.folder, f"{self.name}-{part}.{column}")
                values = np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, kind)
                self.open[part][column] = values.reshape(-1, width) if width > 1 else values
        return self.open[part]

    def by_part(self, home: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]]:
        """For each partition that isn't empty: places of its keys, its arrays, and where the keys belong in them."""
        part_of = (home % np.uint64(self.parts)).astype(np.int64)
        order = np.lexsort((keys, part_of))
        bounds = np.searchsorted(part_of[order], np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            own, part = order[bounds[p] : bounds[p + 1]], self._part(int(p))
            if part["key"].size:
                yield own, part, np.searchsorted(part["key"], keys[own])

    def find(self, home: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """Values of each key, which lies in the partition that ``home`` tells; 0 where it is unknown."""
        out = [np.zeros((keys.size, width) if width > 1 else keys.size, np.int64) for _, width in self.columns.values()]
        for own, part, at in self.by_part(home, keys):
            at = np.minimum(at, part["key"].size - 1)
            hit = part["key"][at] == keys[own]
            for values, column in zip(out, self.columns):
                values[own[hit]] = part[column][at[hit]]
        return out


def known_words(folder: str, parts: int) -> SortedArrays:
    return SortedArrays(folder, "words", parts, n=("<i8", 1), number=("<u4", 1))


class Followers:
    """How often tokens follow contexts, and each context's total and spread."""

    def __init__(self, folder: str, name: str, parts: int, keys: Callable[[np.ndarray, np.ndarray], np.ndarray], token_bits: int):
        self.keys, self.token_bits = keys, np.uint64(token_bits)
        self.counts = SortedArrays(folder, name, parts, n=("u1", 1))
        self.large = SortedArrays(folder, f"{name}-large", parts, n=("<i8", 1))
        self.totals = SortedArrays(folder, f"{name}-contexts", parts, n=("<i8", 1), spread=("<i8", 3))

    def count(self, context: np.ndarray, token: np.ndarray) -> np.ndarray:
        home, key = mix(context), self.keys(context, token)
        (n,) = self.counts.find(home, key)
        large = np.flatnonzero(n == LARGE)
        n[large] = self.large.find(home[large], key[large])[0]
        return n

    def total(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each context's sum of counts, and how many of them are 1, 2 and more."""
        home, prefix = mix(context), self.keys(context, np.zeros_like(context)) >> self.token_bits
        total, spread = self.totals.find(home, prefix)
        rest = np.flatnonzero(total == 0)
        for own, part, low in self.counts.by_part(home[rest], prefix[rest] << self.token_bits):
            own = rest[own]
            at = np.minimum(low[:, None] + np.arange(FEW), part["key"].size)
            inside = at < part["key"].size
            at[~inside] = 0
            inside &= part["key"][at] >> self.token_bits == prefix[own][:, None]
            n = np.where(inside, part["n"][at], 0).astype(np.int64)
            total[own] = n.sum(axis=1)
            spread[own] = np.stack([(n == 1).sum(axis=1), (n == 2).sum(axis=1), (n > 2).sum(axis=1)], axis=1)
        return total, spread


@dataclass
class TrigramModel:
    """Where the arrays are, and the few totals that scoring needs."""

    folder: str
    parts: int
    tokens: int
    words: int
    triple_classes: list[int]
    pair_classes: list[int]
    followed: int
    follower_classes: list[int]

    def scorer(self):
        """A function from texts to token counts, known tokens, unigram and model log10 probabilities."""
        words, followers = known_words(self.folder, self.parts), SortedArrays(self.folder, "followers", self.parts, n=("<i8", 1))
        low = discounts(self.follower_classes)
        kinds = [*self.follower_classes[:2], max(0, self.words - sum(self.follower_classes[:2]))]
        left = float(low[1:] @ kinds) / self.followed if self.followed else 1.0
        pairs = Followers(self.folder, "pairs", self.parts, pair_keys, 32), discounts(self.pair_classes)
        triples = Followers(self.folder, "triples", self.parts, triple_keys, 28), discounts(self.triple_classes)

        def refined(level: tuple[Followers, np.ndarray], context: np.ndarray, token: np.ndarray, lower: np.ndarray) -> np.ndarray:
            """Probabilities of tokens behind a context, from those behind a shorter one."""
            found, off = level
            n = found.count(context, token)
            own, at = np.unique(context, return_inverse=True)
            total, spread = found.total(own)
            weight = np.where(total > 0, spread @ off[1:] / np.maximum(total, 1), 1.0)
            return (n - off[np.minimum(n, 3)]) / np.maximum(total, 1)[at] + weight[at] * lower

        def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            token, counts = tokens(texts)
            word, back = np.unique(token, return_inverse=True)
            seen, number = words.find(word, word)
            number = number.astype(np.uint64)
            (lefts,) = followers.find(number, number)
            base = np.log10((seen + 1) / (self.tokens + self.words + 1))[back]
            lower = (lefts - low[np.minimum(lefts, 3)]) / max(1, self.followed) + left / (self.words + 1)
            number = number[back]
            context = contexts(number, counts)
            p = refined(triples, context, number, refined(pairs, context >> HALF, number, lower[back]))
            starts = np.cumsum(counts) - counts
            add = lambda x: np.add.reduceat(x, starts) if starts.size else x[:0]
            return counts, add((seen > 0)[back].astype(np.int64)), add(base), add(np.log10(p))

        return score


def fit_trigram_model(texts: DataFrame, text_col: str = "text") -> TrigramModel:
    """Count all texts and store the model under the shared folder, which workers must have mounted.

    A model of no texts gives every token the same probability, 1.
    """
    spark = texts.sparkSession
    target = urlparse(new_folder(spark, "trigrams"))
    if target.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted shared folder, not {target.scheme}://")
    folder = target.path
    rows = texts.select(F.col(text_col).cast("string").alias("text"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    packed = "part long, data binary"
    words = rows.mapInArrow(_count_words(parts), packed).groupBy("part").applyInPandas(_store_words(folder, parts), "tokens long, words long")
    tokens, distinct = (n or 0 for n in words.agg(F.sum("tokens"), F.sum("words")).first())
    triples = rows.mapInArrow(_count_triples(folder, parts), packed).groupBy("part").applyInPandas(_store_triples(folder, parts), _ROWS)
    pairs = triples.groupBy("part").applyInPandas(_store_pairs(folder, parts), _ROWS)
    found = pairs.groupBy("part").applyInPandas(_store_followers(folder), "totals array<long>")
    totals = np.zeros(18, np.int64)
    for place, n in found.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect():
        totals[place] = n
    followers, pair, triple = totals.reshape(3, 6).tolist()
    return TrigramModel(folder, parts, tokens, distinct, triple[2:], pair[2:], followers[0], followers[2:])


def score_texts(docs: DataFrame, model: TrigramModel, text_col: str = "text") -> DataFrame:
    """Append ``n_tokens, n_known, train_tokens, base_score, score`` to every row.

    Tokens are the words and one end; a null or empty text is the end alone. ``score`` is the
    text's log10 probability under the model; ``base_score`` that of single words with one
    added to each count.
    """

    def start():
        score = model.scorer()

        def apply(texts: pa.Array) -> list[pa.Array]:
            counts, known, base, full = score(texts)
            return [pa.array(counts), pa.array(known), pa.array(np.full(len(texts), model.tokens)), pa.array(base), pa.array(full)]

        return apply

    return map_texts(docs, text_col, start, "n_tokens long, n_known long, train_tokens long, base_score double, score double")

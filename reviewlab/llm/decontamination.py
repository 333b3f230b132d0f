"""Find benchmark items in documents, also when their numbers, names or units were changed.

Words are made canonical: numbers, units behind numbers and capitalised names inside a
sentence become typed placeholders. Short windows of words, plain and canonical, are looked up
in those of the benchmark; the benchmark side comes in blocks of bounded size, so documents are
never shuffled. Any shared window proposes an item, which is then aligned with the text around
it: words may be changed, inserted or dropped, but enough of the item must be there in order,
and each changed slot value must be changed the same way throughout.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.mapping import map_texts, share, unused_name
from reviewlab.llm.words import hash_spans, mix, text_bytes, word_spans

WINDOW = 8
SHORTEST = 5
BLOCK_CHARS = 32_000_000
#: Measures, currencies and spans of time that count as units behind a number.
UNITS = """% percent mm cm m km in inch inches ft foot feet yd yards mile miles g kg mg lb lbs oz
pound pounds gram grams ton tons l ml litre litres liter liters gallon gallons s sec second seconds min minute
minutes h hour hours day days week weeks month months year years usd eur gbp dollar dollars euro euros cent
cents mph kmh degree degrees celsius fahrenheit""".split()
_MASK = np.uint64(2**64 - 8)
CAPITAL, SENTENCE_END, DIGIT = np.uint64(1), np.uint64(2), np.uint64(4)
NUMBER, UNIT, NAME = np.uint64(8), np.uint64(16), np.uint64(24)
_PUNCTUATION = np.array([chr(b).isascii() and not chr(b).isalnum() and chr(b) != "%" for b in range(256)])
_STOPS = np.isin(np.arange(256), list(b".!?:"))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A code per word of all texts in order, and the number of words of each text.

    The code is a hash of the word in lower case without ASCII punctuation at its ends; a word of
    nothing else keeps it, so that ``3 + 4`` differs from ``3 - 4``. Its lowest three bits say whether it starts with a capital, ends a sentence or starts with a digit.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    whole = starts.copy(), ends.copy()
    stop = np.zeros(starts.size, bool)
    live = np.arange(starts.size)
    while live.size:
        live = live[_PUNCTUATION[data[ends[live] - 1]]]
        stop[live] |= _STOPS[data[ends[live] - 1]]
        ends[live] -= 1
        live = live[ends[live] > starts[live]]
    live = np.flatnonzero(ends > starts)
    while live.size:
        live = live[_PUNCTUATION[data[starts[live]]]]
        starts[live] += 1
    bare = ends == starts
    codes = hash_spans(data, np.where(bare, whole[0], starts), np.where(bare, whole[1], ends)) & _MASK
    some = np.flatnonzero(~bare)
    head, second = data[starts[some]], data[np.minimum(starts[some] + 1, data.size - 1)]
    capital = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    codes[some] |= capital * CAPITAL | ((head >= 48) & (head <= 57)) * DIGIT
    return codes | stop * SENTENCE_END, counts


def template(codes: np.ndarray, first: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Canonical words and the words themselves, as hashes: slots have the placeholder's value in the first.

    A name is a word with a capital whose predecessor doesn't end a sentence. ``first`` has the
    places where a text starts, which no word stands before.
    """
    plain = codes & _MASK
    number = (codes & DIGIT) > 0
    after_number = np.concatenate([[False], number[:-1]])
    inside = np.concatenate([[False], (codes[:-1] & SENTENCE_END) == 0])
    after_number[first] = inside[first] = False
    canonical = np.where(((codes & CAPITAL) > 0) & inside, NAME, plain)
    canonical = np.where(after_number & np.isin(plain, _UNIT_CODES), UNIT, canonical)
    return np.where(number, NUMBER, canonical), plain


_UNIT_CODES = word_codes(pa.array(UNITS))[0] & _MASK


def windows(words: np.ndarray, size: int) -> np.ndarray:
    h = np.zeros(max(0, words.size - size + 1), np.uint64)
    for k in range(size):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[k : k + h.size]
    return mix(h)


def slots_once(canonical: np.ndarray) -> np.ndarray:
    """Places of all words but those that go on with a name, as a name may be one word or more."""
    more = (canonical[1:] == NAME) & (canonical[:-1] == NAME)
    return np.flatnonzero(np.concatenate([[True], ~more])[: canonical.size])


class Windows:
    """Hashes of all windows of one size, sorted, with their item and place."""

    def __init__(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        h, item, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(h, kind="stable")
        self.hashes, self.item, self.at = h[order], item[order], at[order]
        bits = min(26, max(16, int(8 * h.size).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[h >> self.shift] = True

    def hits(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``h`` that are known here, and where their entries start and end."""
        hit = np.flatnonzero(self.maybe[h >> self.shift])
        low, high = (np.searchsorted(self.hashes, h[hit], side=side) for side in ("left", "right"))
        known = high > low
        return hit[known], low[known], high[known]


class BenchmarkIndex:
    """Windows of a block of benchmark items, by their size and whether their words are canonical.

    A window has half of a short item's words, so one is left whole wherever a single word was
    changed, inserted or dropped. Items of fewer than five words are looked for as they are.
    """

    def __init__(self, items: list[tuple[int, str]], least: float):
        self.least = least
        self.items = []
        parts = defaultdict(list)
        codes, counts = word_codes(pa.array([text for _, text in items], pa.string()))
        for (key, _), own in zip(items, np.split(codes, np.cumsum(counts)[:-1]) if items else []):
            if own.size:
                canonical, plain = template(own)
                size = min(WINDOW, own.size // 2) if own.size >= SHORTEST else own.size
                h = windows(plain, size)
                parts[size, False].append((h, np.full(h.size, len(self.items)), np.arange(h.size)))
                place = slots_once(canonical)
                size = min(WINDOW, place.size // 2)
                if own.size >= SHORTEST and size > 1:
                    n = np.convolve(canonical[place] <= NAME, np.ones(size, int), "valid")
                    some = np.flatnonzero((n > 0) & (n < size))  # placeholders alone say nothing
                    parts[size, True].append((windows(canonical[place], size)[some], np.full(some.size, len(self.items)), place[some]))
                if own[0] & CAPITAL:
                    canonical[0] = NAME  # behind a heading without a full stop, texts have it so
                self.items.append((key, canonical, plain))
        self.windows = {k: Windows(found) for k, found in parts.items()}

    def find(self, texts: pa.Array) -> list[list[tuple[int, float, int]]]:
        """Items found in each text: ``(item id, share of the item, changed slots)``."""
        codes, counts = word_codes(texts)
        ends = np.cumsum(counts)
        out: list[list[tuple[int, float, int]]] = [[] for _ in counts]
        if codes.size:
            words = template(codes, (ends - counts)[counts > 0])
            for k, shifts in self._proposed(*words, ends).items():
                start, end = ends[k] - counts[k], ends[k]
                canonical, plain = (w[start:end] for w in words)
                found = {}
                for item, own in shifts.items():
                    best = self._best(item, {s - start: n for s, n in own.items()}, canonical, plain)
                    key = self.items[item][0]
                    if best and best > found.get(key, (0.0, 0)):
                        found[key] = best
                out[k] = [(key, share, -changed) for key, (share, changed) in sorted(found.items(), key=lambda x: (x[0] is None, x[0]))]
        return out

    def _proposed(self, canonical: np.ndarray, plain: np.ndarray, ends: np.ndarray) -> dict[int, dict[int, Counter]]:
        """By text and item: where the item would start, by each window they share, and how many say so."""
        out: dict[int, dict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))
        places = np.arange(plain.size), slots_once(canonical)
        words = plain, canonical[places[1]]
        for (size, slots), known in self.windows.items():
            hit, low, high = known.hits(windows(words[slots], size))
            last, hit = places[slots][hit + size - 1], places[slots][hit]
            text = np.searchsorted(ends, hit, side="right")
            inside = last < ends[text]
            hit, low, high, text = hit[inside], low[inside], high[inside], text[inside]
            n = high - low
            place = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            runs = np.stack([np.repeat(text, n), known.item[place], np.repeat(hit, n) - known.at[place]], axis=1)
            for (k, item, shift), seen in zip(*(x.tolist() for x in np.unique(runs, axis=0, return_counts=True))):
                out[k][item][shift] += seen
        return out

    def _best(self, item: int, shifts: dict[int, int], canonical: np.ndarray, plain: np.ndarray) -> tuple[float, int] | None:
        """Greatest share of the item at any of these places in a text, and minus its changed slots."""
        _, own, own_plain = self.items[item]
        n = own.size
        if any(s >= 0 and np.array_equal(plain[s : s + n], own_plain) for s in shifts):
            return 1.0, 0
        if n < SHORTEST:
            return None
        slack, done, best = max(4, n // 2), [], None
        for shift in sorted(shifts, key=lambda s: (-shifts[s], s)):
            if any(abs(shift - s) <= slack // 2 for s in done):
                continue
            done.append(shift)
            a, b = max(0, shift - slack), shift + n + slack
            straight = [s - a for s in shifts if abs(s - shift) <= slack]
            pairs = aligned(own, own_plain, canonical[a:b], plain[a:b], straight)
            found = judged(pairs, own, own_plain, canonical[a:b], plain[a:b])
            if n < WINDOW and found and (found[0] < n or inserted(pairs, canonical[a:b])):
                continue  # so few common words stand in many texts by chance
            if found and found[0] >= max(self.least * n, min(n - 1, WINDOW)):
                best = max(best or (0.0, 0), (found[0] / n, -found[1]))
        return best


def aligned(item: np.ndarray, item_plain: np.ndarray, text: np.ndarray, text_plain: np.ndarray, straight: list[int]) -> list[tuple[int, int]]:
    """Pairs of places, in order, that match the most words of an item with a text; equal words before equal slots.

    Away from the shifts ``straight``, only words that match together with a neighbour count, as
    single common words stand everywhere.
    """
    equal = item_plain[:, None] == text_plain
    match = equal | ((item[:, None] == text) & (text <= NAME))
    near = np.zeros_like(match)
    near[1:, 1:] = match[:-1, :-1]
    near[:-1, :-1] |= match[1:, 1:]
    for s in straight:
        at = np.arange(max(0, -s), min(item.size, text.size - s))
        near[at, at + s] = True
    worth = np.where(match & near, 1024 + equal, 0)
    total = np.zeros((item.size + 1, text.size + 1), np.int64)
    for k in range(item.size):
        np.maximum(total[k, 1:], total[k, :-1] + worth[k], out=total[k + 1, 1:])
        np.maximum.accumulate(total[k + 1], out=total[k + 1])
    pairs, i, j = [], item.size, text.size
    while i and j and total[i, j]:
        if total[i, j] == total[i, j - 1]:
            j -= 1
        elif total[i, j] == total[i - 1, j]:
            i -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def inserted(pairs: list[tuple[int, int]], text: np.ndarray) -> bool:
    """Whether words other than parts of names stand between those that match."""
    start, end = pairs[0][1], pairs[-1][1] + 1
    return bool((np.delete(text[start:end], [j - start for _, j in pairs]) != NAME).any())


def judged(pairs: list[tuple[int, int]], item: np.ndarray, item_plain: np.ndarray, text: np.ndarray, text_plain: np.ndarray) -> tuple[int, int] | None:
    """How many of the item's words are there, and how many slot values differ.

    None if one value was changed in two ways or most words differ. Names behind a matched name
    belong to the same slot: ``Anna`` may become ``Anna Maria``, and the other way round.
    """
    values: dict[int, list[tuple[frozenset[int], bool]]] = defaultdict(list)
    there = differing = 0
    for (i, j), (next_i, next_j) in zip(pairs, [*pairs[1:], (item.size, 0)]):
        end_i, end_j = i + 1, j + 1
        if item[i] <= NAME and text[j] == item[i]:
            while item[i] == NAME and end_i < next_i and item[end_i] == NAME:
                end_i += 1
            while item[i] == NAME and end_j < next_j and text[end_j] == NAME:
                end_j += 1
            old, new = frozenset(item_plain[i:end_i].tolist()), frozenset(text_plain[j:end_j].tolist())
            differing += (end_i - i) * (not old & new)
            values[int(item_plain[i])].append((new, old != new))
        there += end_i - i
    if 2 * differing > there or not all(frozenset.intersection(*(new for new, _ in found)) for found in values.values()):
        return None
    return there, sum(any(changed for _, changed in found) for found in values.values())


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of bounded size."""
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null").distinct()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_CHARS
    for k in range(count):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).collect()]


def _scan(docs: DataFrame, text_col: str, name: str, items: list[tuple[int, str]], least: float) -> DataFrame:
    shared = share(docs.sparkSession, BenchmarkIndex(items, least))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("changed_slots", pa.int64())]))

    def start():
        index = shared()

        def find(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([[dict(zip(("item_id", "share", "changed_slots"), m)) for m in found] for found in index.find(texts)], kind)]

        return find

    return map_texts(docs, text_col, start, f"`{name}` array<struct<item_id:long,share:double,changed_slots:long>>")


def find_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item of which it holds at least the share ``least`` of the words, in order.

    At least eight words must be there, or seven of an item of eight. Items of five to seven words
    may differ in numbers, units and names only; those of fewer words are only found unchanged. Returns ``id, item_id, share, changed_slots`` (0 for
    a verbatim copy). Null and empty texts hold nothing. Repeated rows give repeated findings;
    repeated items give one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for items in _blocks(benchmark, item_id_col, item_text_col):
        part = _scan(rows, "text", "found", items, least).select("id", F.explode("found").alias("m")).select("id", "m.*")
        found = part if found is None else found.unionAll(part)
    return found


def drop_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """All rows, unchanged, whose text holds no benchmark item by :func:`find_benchmark_copies`."""
    name = unused_name(docs, "found")
    docs = docs.withColumn(text_col, docs[text_col].cast("string"))
    for items in _blocks(benchmark, item_id_col, item_text_col):
        docs = _scan(docs, text_col, name, items, least).where(F.size(name) == 0).drop(name)
    return docs

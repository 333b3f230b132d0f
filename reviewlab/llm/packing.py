"""Pack tokenised documents into training sequences of a fixed length.

Tasks tokenise texts and cut off whole sequences at once, so only each document's remainder
still needs company. Remainders are dealt at random into groups of about a thousand
documents. Within a group, first-fit decreasing puts each into the first open sequence with
room, found in a tournament tree of free capacities. What is then still free is filled with
cuts from the emptiest sequences, so a group ends with one unfilled sequence at most.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.words import mix, slices

GROUP = 1024
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
#: How byte-level BPE splits words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def fast_encoding(definition: str) -> tiktoken.Encoding:
    """A faster encoder with the ids of a byte-level BPE ``tokenizer.json``.

    It merges by token id, so the definition must number its merges in their order.
    """
    parts = json.loads(definition)
    vocabulary, merges = parts["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
    ids = [vocabulary[a + b] for a, b in merges]
    if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"] or ids != sorted(ids):
        raise ValueError("only byte-level BPE whose merges are numbered in order is supported")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of texts. The fast encoder can't split very long white space, so the library reads such texts."""

    def __init__(self, definition: str):
        self._fast, self._definition = fast_encoding(definition), definition

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer  # hardly any task needs it

        return Tokenizer.from_str(self._definition)

    def __call__(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")


class Capacities:
    """Tournament tree over bins: each inner node holds the larger free capacity of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin that has as much, and return the bin."""
        at = 1
        while at < self.leaves:
            at = 2 * at if self.free[2 * at] >= size else 2 * at + 1
        place = at - self.leaves
        self.free[at] -= size
        while at > 1:
            at //= 2
            self.free[at] = max(self.free[2 * at], self.free[2 * at + 1])
        return place


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pack items into bins; each bin lists ``(item, start, length)``, and all but one bin are full.

    First-fit decreasing decides the bins; ties keep the items' order. Then gaps are filled
    with parts cut from the emptiest bins.
    """
    tree = Capacities(len(lengths), capacity)
    bins: list[list[tuple[int, int, int]]] = []
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        place = tree.place(lengths[item])
        if place == len(bins):
            bins.append([])
        bins[place].append((item, 0, lengths[item]))
    used = [sum(n for _, _, n in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda k: -used[k])
    full, last = 0, len(order) - 1
    while full < last:
        to, source = order[full], order[last]
        if used[to] == capacity:
            full += 1
        elif not bins[source]:
            last -= 1
        else:
            item, start, n = bins[source].pop()
            part = min(n, capacity - used[to])
            bins[to].append((item, start + n - part, part))
            if part < n:
                bins[source].append((item, start, n - part))
            used[to] += part
            used[source] -= part
    return [b for b in bins if b]


_PIECE = "id long, start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(definition: str, end_id: int, capacity: int, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = Encoder(definition), TaskContext.get().partitionId() << 36
        for whole in batches:
            for batch in slices(whole, 1):
                rows = []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], "<u4")
                    for start in range(0, len(ids), capacity):
                        part = ids[start : start + capacity].tobytes()
                        rows.append((key, start, len(part) // 4, zlib.crc32(part), len(ids), part if len(part) < 4 * capacity else None))
                group = mix(np.arange(seen, seen + len(rows), dtype=np.uint64)) % np.uint64(groups)
                seen += len(rows)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(group.astype(np.int64))], names=["id", "start", "length", "ids_crc32", "doc_tokens", "ids", "room"])

    return run


def _sequences(capacity: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "start", "ids_crc32", "length"], ignore_index=True)
        whole = group[group["length"] == capacity]
        rest = group[group["length"] < capacity].reset_index(drop=True)
        first = int(group["room"].iloc[0]) << 32
        out = whole.drop(columns=["ids", "room"]).assign(sequence_id=first + np.arange(len(whole)), offset=0)
        rows = []
        for k, packed in enumerate(pack_lengths(rest["length"].tolist(), capacity)):
            offset = 0
            for item, start, length in packed:
                ids = rest["ids"].iat[item][4 * start : 4 * (start + length)]
                rows.append((item, rest["start"].iat[item] + start, length, zlib.crc32(ids), first + len(whole) + k, offset))
                offset += length
        cut = pd.DataFrame(rows, columns=["item", "start", "length", "ids_crc32", "sequence_id", "offset"])
        own = rest[["id", "doc_tokens"]].iloc[cut["item"].to_numpy(int)].reset_index(drop=True)
        cut = pd.concat([own, cut.drop(columns="item")], axis=1)[out.columns]
        return pd.concat([out, cut], ignore_index=True) if len(cut) else out

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Lay out all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. A document is its tokens and then ``end_id``; a null or empty text is that one
    token. Rows that repeat an id are packed one by one. ``tokenizer_path`` is read by the
    driver; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    groups = max(1, -(-rows.count() // GROUP))
    pieces = rows.mapInArrow(_pieces(definition, end_id, capacity, groups), f"{_PIECE}, ids binary, room long")
    return pieces.groupBy("room").applyInPandas(_sequences(capacity), f"{_PIECE}, sequence_id long, offset long")

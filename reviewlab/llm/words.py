"""Vectorised words, word hashes and shingles of Arrow text columns.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Texts are hashed straight from Arrow's buffers,
without a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_LONG_WORD = 1024
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text stands alone."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(size.astype(np.int64) + 16)
    start = 0
    while start < batch.num_rows:
        base = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, base + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of all texts starts and ends in their bytes; ``between`` tells which bytes are in no word."""
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < data.size]
    first[at] = inside[at]  # a text's first byte starts a word even where the text before ends in one
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, with A-Z lower-cased."""
    padded = np.zeros(data.size + 8, np.uint8)
    padded[: data.size] = _LOWER[data]
    lanes = np.ndarray(data.size + 1, "<u8", buffer=padded, strides=(1,))
    length = ends - starts
    hashes = mix(length.astype(np.uint64) * _SPREAD)
    live, done = np.flatnonzero((length > 0) & (length <= _LONG_WORD)), 0
    while live.size:
        left = length[live] - done
        part = lanes[starts[live] + done] & _KEEP[np.minimum(left, 8)]
        hashes[live] = mix((hashes[live] ^ part) + _SPREAD)
        live, done = live[left > 8], done + 8
    for k in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(padded[starts[k] : ends[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts in order, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, sorted, end to end; and where each text's set starts.

    A text of fewer words has its whole sequence as one shingle, one without words has none.
    """
    words, counts = word_hashes(texts)
    text_of = np.repeat(np.arange(counts.size), counts)
    n = words.size - size + 1
    parts, owners = [], []
    if n > 0:
        full = text_of[:n] == text_of[size - 1 :]
        h = np.zeros(n, np.uint64)
        for k in range(size):
            h = h * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
        parts.append(mix(h[full]))
        owners.append(text_of[:n][full])
    starts = np.cumsum(counts) - counts
    for k in np.flatnonzero((counts > 0) & (counts < size)):
        h = np.uint64(counts[k])
        for w in words[starts[k] : starts[k] + counts[k]]:
            h = mix(np.array([h ^ w]) + _SPREAD)[0]
        parts.append(np.array([h], np.uint64))
        owners.append(np.array([k]))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(counts.size + 1, np.int64)
    values, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.argsort(values)
    if counts.size <= 65536:
        order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    else:
        order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(values.size, bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(counts.size + 1))


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per text: its run of ``values`` between two neighbouring bounds."""
    at = (bounds * values.itemsize).astype(np.int64)
    out = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])
    return out.cast(pa.binary())

"""Store tokenised documents in compact binary files and read them back.

A file holds the token ids of a run of documents end to end, then where each document ends
and its key, both as Elias-Fano codes: the low bits of each value as they are, the high bits
as one set bit per value. That takes about two bits per document more than the theoretical
minimum, and a small table of hints finds any document without decoding the ones before it.

Layout: ids, key code, boundary code, then a JSON line that describes them and its length in
the last four bytes.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlab.llm.mapping import share
from reviewlab.llm.scratch import new_folder, written
from reviewlab.llm.words import slices

HINT_EVERY = 256
CACHED_WORDS = 600_000


@dataclass
class SortedCode:
    """Elias-Fano code of a non-decreasing array of integers."""

    size: int
    first: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    hints: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> SortedCode:
        first = int(values[0]) if values.size else 0
        rest = values.astype(np.uint64) - np.array(first, np.int64).astype(np.uint64)
        width = max(0, (int(rest[-1]) // rest.size).bit_length() - 1) if rest.size else 0
        at = (rest >> np.uint64(width)).astype(np.int64) + np.arange(rest.size)
        if at.size and at[-1] >= 2**32:
            raise ValueError("too many values for one code; write more files")
        high = np.zeros(int(at[-1]) + 1 if at.size else 0, bool)
        high[at] = True
        bit = np.arange(width, dtype=np.uint64)
        step = 1 << 16  # a multiple of eight, so that every part fills whole bytes
        low = [np.packbits((rest[k : k + step, None] >> bit & np.uint64(1)).astype(bool), bitorder="little") for k in range(0, rest.size, step)]
        return cls(rest.size, first, width, np.concatenate(low or [np.zeros(0, np.uint8)]), np.packbits(high, bitorder="little"), at[::HINT_EVERY].astype("<u4"))

    def __getitem__(self, k: int) -> int:
        """Select the k-th value: start at the hint before it and count set bits from there."""
        hint, left = divmod(k, HINT_EVERY)
        start = int(self.hints[hint])
        end = int(self.hints[hint + 1]) if hint + 1 < self.hints.size else 8 * self.high.size
        bits = np.unpackbits(self.high[start // 8 : end // 8 + 1], bitorder="little")[start % 8 :]
        high = start + int(np.flatnonzero(bits)[left]) - k
        at = k * self.low_bits
        bits = np.unpackbits(self.low[at // 8 : (at + self.low_bits) // 8 + 1], bitorder="little")[at % 8 :][: self.low_bits]
        return self.first + (high << self.low_bits) + sum(1 << int(b) for b in np.flatnonzero(bits))

    def values(self) -> np.ndarray:
        """All values at once."""
        rest = (np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size] - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)
        step = 1 << 16
        for k in range(0, self.size if self.low_bits else 0, step):
            n = min(step, self.size - k)
            bits = np.unpackbits(self.low[k * self.low_bits // 8 :][: (n * self.low_bits + 7) // 8], count=n * self.low_bits, bitorder="little")
            rest[k : k + n] |= bits.reshape(n, -1).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return (rest + np.array(self.first, np.int64).astype(np.uint64)).astype(np.int64)

    def parts(self) -> tuple[dict[str, int], bytes]:
        sizes = {"size": self.size, "first": self.first, "low_bits": self.low_bits, "low": self.low.size, "high": self.high.size, "hints": self.hints.size}
        return sizes, self.low.tobytes() + self.high.tobytes() + self.hints.tobytes()

    @classmethod
    def from_parts(cls, sizes: dict[str, int], data: bytes) -> SortedCode:
        low, high = np.frombuffer(data, np.uint8, sizes["low"]), np.frombuffer(data, np.uint8, sizes["high"], sizes["low"])
        return cls(sizes["size"], sizes["first"], sizes["low_bits"], low, high, np.frombuffer(data, "<u4", sizes["hints"], sizes["low"] + sizes["high"]))


class TokenFile:
    """One file of tokenised documents; ``len`` is their number, and each can be read alone."""

    def __init__(self, store: pa.fs.FileSystem, path: str):
        self._data = store.open_input_file(path)
        size = self._data.size()
        tail = int.from_bytes(self._data.read_at(4, size - 4), "little")
        about = json.loads(self._data.read_at(tail, size - 4 - tail))
        self._ids, self.without_key = np.dtype(about["ids"]), about["without_key"]
        codes, at = [], about["tokens"] * self._ids.itemsize
        for sizes in (about["keys"], about["ends"]):
            n = sizes["low"] + sizes["high"] + 4 * sizes["hints"]
            codes.append(SortedCode.from_parts(sizes, self._data.read_at(n, at)))
            at += n
        self.keys, self.ends = codes

    def __len__(self) -> int:
        return self.ends.size - 1

    def _read(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._data.read_at((end - start) * self._ids.itemsize, start * self._ids.itemsize), self._ids)

    def key(self, k: int) -> int | None:
        """The key of the k-th document; documents without one stand first."""
        return None if k < self.without_key else self.keys[k - self.without_key]

    def document(self, k: int) -> np.ndarray:
        """Token ids of the k-th document."""
        return self._read(self.ends[k], self.ends[k + 1])

    def documents(self, read_tokens: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, first token's place in the file and token ids of every document, in order."""
        keys, ends = [None] * self.without_key + self.keys.values().tolist(), self.ends.values()
        k = 0
        while k < len(self):
            stop = max(k + 1, int(np.searchsorted(ends, ends[k] + read_tokens, side="right")) - 1)
            ids = self._read(int(ends[k]), int(ends[stop]))
            for j in range(k, stop):
                yield keys[j], int(ends[j]), ids[ends[j] - ends[k] : ends[j + 1] - ends[k]]
            k = stop

    def close(self) -> None:
        self._data.close()


def write_token_file(store: pa.fs.FileSystem, path: str, documents: Iterator[tuple[int | None, bytes]], ids: str = "<u4") -> tuple[int, int]:
    """Write documents, given as key and ids of type ``ids``; return their number and that of all tokens.

    Keys must not decrease, and documents without one come first.
    """
    keys, ends, without_key = [], [0], 0
    with store.open_output_stream(path, compression=None) as out:
        for key, data in documents:
            out.write(data)
            ends.append(ends[-1] + len(data) // np.dtype(ids).itemsize)
            if key is None:
                without_key += 1
            else:
                keys.append(key)
        about = {"ids": ids, "tokens": ends[-1], "without_key": without_key}
        for name, values in (("keys", keys), ("ends", ends)):
            about[name], data = SortedCode.encode(np.array(values, np.int64)).parts()
            out.write(data)
        tail = json.dumps(about).encode()
        out.write(tail + len(tail).to_bytes(4, "little"))
    return len(ends) - 1, ends[-1]


#: How the vocabulary splits lower-cased words into the pieces that it merges.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_SPACED = re.compile(r"[^ \t\n\r]+")
_PLAIN = re.compile(r"(?:(?!<\|)[!-~À-ɏ])+")


class WordIds(dict):
    """Token ids, as bytes, of words in a vocabulary that drops white space and marks word ends.

    Words of Latin letters are merged by a faster encoder with the same ranks, in which a zero
    byte stands for the mark of a word's end; all others go through the library.
    """

    def __init__(self, definition: str, ids: str):
        super().__init__()
        self._library, self._type = Tokenizer.from_str(definition), ids
        model = json.loads(definition)["model"]
        vocabulary, mark = model["vocab"], model["end_of_word_suffix"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("only vocabularies whose merges are numbered in order are supported")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(byte_of[c] for c in token.removesuffix(mark)) + b"\0" * token.endswith(mark): k for token, k in vocabulary.items()}
        self._fast = tiktoken.Encoding("marked-words", pat_str=r"[^\x00\n]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[k for token, k in vocabulary.items() if token.endswith(mark)]] = True

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet; a full table first forgets all other words."""
        if len(self) > CACHED_WORDS:
            present = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(present)
        new = [w for w in words if w not in self]
        plain = [w for w in new if _PLAIN.fullmatch(w)]
        if plain:
            marked = _PIECES.sub("\\g<0>\0", "\n".join(plain).lower())
            ids = np.array(self._fast.encode_ordinary(marked))
            pieces = [w.count("\0") for w in marked.split("\n")]
            stops = (np.flatnonzero(self._ends[ids]) + 1)[np.cumsum(pieces) - 1].tolist()
            data, size = ids.astype(self._type).tobytes(), np.dtype(self._type).itemsize
            self.update((w, data[a * size : b * size]) for w, a, b in zip(plain, [0, *stops], stops))
        for word in set(new).difference(plain):
            self[word] = np.array(self._library.encode(word, add_special_tokens=False).ids, self._type).tobytes()


@lru_cache(maxsize=1)
def _word_ids(definition: str, ids: str) -> WordIds:
    """The words that a worker process knows, kept from task to task."""
    return WordIds(definition, ids)


def _split(text: str) -> list[str]:
    """Words between white space; four control characters count as space for Python only."""
    return _SPACED.findall(text) if _SEPARATORS.search(text) else text.split()


def _write(folder: str, definition, ids: str, end_id: int):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        known, end = _word_ids(definition(), ids), np.array([end_id], ids).tobytes()
        for whole in batches:
            for batch in slices(whole, 1, 2 << 20):
                words = [_split(t or "") for t in batch.column(1).to_pylist()]
                known.learn(set().union(*words))
                for key, own in zip(batch.column(0).to_pylist(), words):
                    yield key, b"".join(map(known.__getitem__, own)) + end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.tokens"

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        documents, tokens = write_token_file(store, path, encoded(all_batches()), ids)
        row = [TaskContext.get().partitionId(), path, documents, tokens]
        yield pa.RecordBatch.from_pylist([dict(zip(["place", "path", "documents", "tokens"], row))])

    return run


def write_token_files(
    docs: DataFrame, folder: str | None = None, tokenizer_path: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise all texts and write them, in ascending order of their ids, under ``folder``.

    A document is its tokens and then ``end_id``; a null or empty text is that one token. Rows
    without an id come first, and rows that repeat an id stand together. Returns one row per
    file: ``place`` (its rank in the order), ``folder, path, documents, tokens``. Only files of
    finished tasks are listed. ``folder`` is a URI that executors can write to, by default a
    new one under the shared folder. ``tokenizer_path`` is a BPE vocabulary with word ends, read
    by the driver; by default word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    ids = "<u2" if max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1) < 2**16 else "<u4"
    folder = folder or new_folder(docs.sparkSession, "token-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = rows.mapInArrow(_write(folder, share(docs.sparkSession, definition), ids, end_id), "place long, path string, documents long, tokens long")
    return written(files.withColumn("folder", F.lit(folder)), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the files of :func:`write_token_files` back: one row per document.

    Returns ``id, start`` (the number of tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["id", "start", "n_tokens", "ids_crc32"], []
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(pa.fs.FileSystem.from_uri(row["folder"])[0], row["path"])
                for key, start, ids in file.documents():
                    held.append((key, row["before"] + start, ids.size, zlib.crc32(ids.astype("<u4"))))
                    if len(held) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], names=names)
                        held = []
                file.close()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], names=names)

    # The list has one short row per file, so that one task can add up its totals.
    before = F.sum("tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    return listed.repartition(max(1, files.count()), "path").mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")

"""Token counts of a SentencePiece BPE vocabulary without tokenising every word again.

No piece of such a vocabulary holds a space after another character, so a text's count is the
sum over its pre-tokens, each a run of spaces and the word behind it. One pass lets every task
report its most frequent pre-tokens; the lengths of the overall leaders go to all workers as a
small table. A second pass looks every pre-token up there, then in the worker's own cache,
and encodes only the rest. Pre-tokens themselves are never shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.mapping import map_texts, share
from reviewlab.llm.words import slices

FREQUENT = 32_768
REPORTED = 4_096
CACHED = 400_000
_PRETOKEN = re.compile(" *[^ ]+| +")


def pretokens(text: str) -> list[str]:
    """Cut a text before every run of spaces; the model's leading space is added first."""
    return _PRETOKEN.findall(" " + text.replace("▁", " ")) if text else []


class PretokenLengths(dict):
    """Number of tokens by pre-token; what is missing is encoded, and kept while there is room."""

    def __init__(self, model: bytes, known: dict[str, int]):
        super().__init__(known)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._room = len(known) + CACHED

    def __missing__(self, pretoken: str) -> int:
        n = len(self._model.encode(pretoken[1:])) if pretoken != " " else 1
        if len(pretoken) <= 64 and len(self) < self._room:
            self[pretoken] = n
        return n


def frequent_pretokens(docs: DataFrame, text_col: str) -> list[str]:
    """The most frequent pre-tokens of all texts, merged from each task's own leaders."""

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for whole in batches:
            for batch in slices(whole, 0):
                for text in batch.column(0).to_pylist():
                    seen.update(pretokens(text or ""))
                if len(seen) > CACHED:
                    seen = Counter(dict(seen.most_common(CACHED // 4)))
        top = [(k, n) for k, n in seen.most_common(REPORTED) if len(k) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["pretoken", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(leaders, "pretoken string, n long")
    top = found.groupBy("pretoken").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pretoken").limit(FREQUENT)
    return [r.pretoken for r in top.collect()]


def count_tokens(docs: DataFrame, model_path: str | None = None, text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Append ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    The counts are those of the library on the whole text, without begin or end tokens. Null
    and empty texts have no bytes and no tokens. ``model_path`` is a SentencePiece BPE model
    read by the driver; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    lengths = PretokenLengths(model, {})
    known = share(docs.sparkSession, {k: lengths[k] for k in frequent_pretokens(docs, text_col)})

    def start():
        lengths = PretokenLengths(model, known())

        def count(texts: pa.Array) -> list[pa.Array]:
            n = pa.array([sum(map(lengths.__getitem__, pretokens(t))) if t else 0 for t in texts.to_pylist()], pa.int64())
            return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), n, pc.greater(n, limit)]

        return count

    return map_texts(docs, text_col, start, "n_bytes long, n_tokens long, over_limit boolean")

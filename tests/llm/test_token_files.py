"""Token files, against the library and plain arrays."""

import os
import random
import zlib

import numpy as np
import pyarrow.fs
import pytest
from tokenizers import Tokenizer

from reviewlab.llm.token_files import SortedCode, TokenFile, WordIds, read_token_files, write_token_file, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size, most", [(0, 1), (1, 0), (1, 2**62), (700, 3), (70_000, 10**6), (3000, 2**61)])
def test_sorted_code_round_trip(size, most):
    r = np.random.default_rng(size)
    values = np.sort(r.integers(0, most + 1, size)) - most // 2
    code = SortedCode.encode(values)
    code = SortedCode.from_parts(*code.parts())
    assert np.array_equal(code.values(), values)
    for k in r.integers(0, size, 50) if size else []:
        assert code[int(k)] == values[k]


def test_boundaries_take_few_bits():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    _, data = SortedCode.encode(ends).parts()
    assert len(data) * 8 / ends.size < np.log2(ends[-1] / ends.size) + 2.5


def test_token_file_round_trip(tmp_path):
    store = pyarrow.fs.LocalFileSystem()
    docs = [(None, [5]), (-7, []), (-7, [1, 2, 3]), (0, [9] * 3000), (2**60, [65535, 4])]
    write_token_file(store, str(tmp_path / "x"), ((k, np.array(ids, "<u2").tobytes()) for k, ids in docs), "<u2")
    file = TokenFile(store, str(tmp_path / "x"))
    assert [(file.key(k), file.document(k).tolist()) for k in range(len(file))] == docs
    assert [(key, ids.tolist()) for key, _, ids in file.documents(read_tokens=2)] == docs


def test_word_ids_equal_the_library():
    with open(PATH, encoding="utf-8") as f:
        known, library = WordIds(f.read(), "<u4"), Tokenizer.from_file(PATH)
    r = random.Random(3)
    letters = "abcxyzABCQ019'''.,;:!-_/()<|>éèÜßİſÅ×ΣΟς日本̣́‍\x00\x1f­👍🏽"
    words = {"".join(r.choice(letters) for _ in range(r.randint(1, 9))) for _ in range(5000)} | {"a<|endoftext|>b", "<|ENDOFTEXT|>", "ǆ", "ŉ"}
    known.learn(words)
    for word in words:
        assert np.frombuffer(known[word], "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_files_hold_all_documents_in_order(spark):
    """The texts are made up for the test."""
    texts = ["It's 2 o'clock", None, "", " \n\t ", "one\x1ftwo three four", "É́ é ΟΔΟΣ", "x<|startoftext|>y", "a" * 100_000, "long text " * 50_000]
    rows = [(7 * k % 31 - 5, t, "x") for k, t in enumerate(texts * 3)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(5)
    got = read_token_files(write_token_files(docs)).collect()
    library = Tokenizer.from_file(PATH)
    want = []
    for key, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((key is not None, key or 0, ids.size, zlib.crc32(ids)))
    assert sorted((r.id is not None, r.id or 0, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    got.sort(key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert [r.id for r in got] == sorted((r.id for r in got), key=lambda k: (k is not None, k or 0))
    assert read_token_files(write_token_files(docs.limit(0))).count() == 0

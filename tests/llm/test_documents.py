"""Operators on document texts, against plain Python over small tables made here."""

import base64
import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlab.llm import language_model, near_duplicates, packing, secret_scan, stages
from reviewlab.llm.decontamination import BenchmarkIndex, drop_benchmark_copies, find_benchmark_copies
from reviewlab.llm.language_id import fit_language_codes, identify_languages
from reviewlab.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, n_tokens string"
WORDS = "river stone window garden market letter winter bridge silver forest candle harbour pencil mirror basket engine".split()


def made_text(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: copies, near copies, repeats, nulls, odd white space and a long text."""
    base = made_text(1, 120)
    rows = [(k, made_text(100 + k, 5 + 9 * k), "en", None) for k in range(12)]
    rows += [(20 + k, base, "en", "x") for k in range(4)]
    rows += [(30, base + " and more", "en", None), (31, base.upper(), None, None), (32, base.replace(" ", "\n\t"), "en", None)]
    rows += [(40, None, "en", None), (41, "", None, None), (42, "  \n ", "en", None), (43, "one", "en", None), (44, "ONE", "en", None)]
    rows += [(45, " lead  and trail ", "en", None), (46, "<|endoftext|> ▁ é 中文 😀", None, None), (None, made_text(5, 30), "en", None)]
    rows += [(47, made_text(6, 4000), "en", None), (47, made_text(6, 4000), "en", None), (48, "12 34 !?", "en", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts_equal_the_library(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = count_tokens(docs.select("doc_id", "text")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n = len(model.encode(r.text or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 4096)
    assert count_tokens(docs.select("doc_id", "text").limit(0)).count() == 0


def shingle_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode())
    words = [w.lower() for w in words]
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def assert_groups_equal_brute_force(docs):
    rows = [(r.id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, words=4).collect()]
    texts = [(r.doc_id, shingle_set(r.text, 4)) for r in docs.collect()]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            x, y = texts[a][1], texts[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    want = []
    for k, (doc_id, own) in enumerate(texts):
        ids = [texts[j][0] for j in range(len(texts)) if group[j] == group[k] and texts[j][0] is not None]
        want.append((doc_id, len(own), min(ids) if ids else None))
    assert Counter(rows) == Counter(want)


def test_near_duplicates_equal_brute_force(docs):
    assert_groups_equal_brute_force(docs)


def test_clusters_of_many_blocks_equal_brute_force(spark, monkeypatch):
    """Texts that drift apart step by step: some steps link, others only come close."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    words, rows, at = made_text(11, 900).split(), [], 0
    for k, step in enumerate([3, 5, 8, 14, 4, 17, 9, 2, 16, 6] * 4):
        at += step
        rows.append((1000 - k, " ".join(words[at : at + 120])))
    assert_groups_equal_brute_force(spark.createDataFrame(rows, "doc_id long, text string"))


def test_one_row_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs, words=4)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[20] == 1 and not {21, 22, 23, 30, 31, 32, 44} & set(ids)
    assert ids[47] == 1 and {40, 41, 42, 43, None} <= set(ids)
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_superminhash_estimates_similarity():
    import numpy as np

    r = np.random.default_rng(3)
    a = r.integers(0, 2**63, 300).astype(np.uint64)
    b = np.concatenate([a[:250], r.integers(0, 2**63, 50).astype(np.uint64)])
    one = near_duplicates.superminhash(np.concatenate([a, b]), np.array([0, 300, 600]), 512)
    assert abs((one[0] == one[1]).mean() - 250 / 350) < 0.08


def test_packing_keeps_every_token_once(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    want = Counter((r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1) for r in docs.collect())
    got = Counter()
    for r in rows:
        got[r.id, r.doc_tokens] += r.length
    assert got == Counter({k: k[1] * n for k, n in want.items()})
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    totals = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        totals.append(at)
    assert max(totals) <= 1024 and sum(t < 1024 for t in totals) <= 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_first_fit_decreasing_uses_the_first_bin_with_room():
    tree = packing.Capacities(4, 10)
    assert [tree.place(n) for n in (7, 6, 4, 3, 2)] == [0, 1, 1, 0, 2]


def test_languages_are_learned_and_unknown_texts_marked(spark):
    speak = {"en": "the house and the garden with this thing", "de": "das haus und der garten mit diesem ding", "fr": "la maison et le jardin avec cette chose"}
    r = random.Random(2)
    mixed = lambda lang: " ".join(r.sample(speak[lang].split(), 6))
    learn = spark.createDataFrame([(mixed(k), k) for k in speak for _ in range(30)] + [(None, "en"), ("house", None)], "text string, lang string")
    model = fit_language_codes(learn)
    asked = [(mixed(k), k) for k in speak for _ in range(10)] + [(None, "und"), ("", "und"), ("12 😀 !", "und")]
    rows = identify_languages(spark.createDataFrame(asked, "text string, want string"), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in rows)
    nothing = fit_language_codes(learn.limit(0))
    assert {r.lang_pred for r in identify_languages(learn, nothing).collect()} == {"und"}


def test_texts_in_unlearned_languages_go(spark):
    speak = {"en": "the house and the garden with this thing", "de": "das haus und der garten mit diesem ding"}
    r = random.Random(4)
    rows = [(" ".join(r.choices(speak[k].split(), k=3000)), k) for k in speak for _ in range(30)] + [("house", None), ("Ada", None)]
    strange = [("быстрая лиса прыгает через ленивую собаку", None), ("γρήγορη αλεπού πηδάει πάνω", None), ("12 !", None), (None, "en")]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows + strange)], "doc_id long, text string, lang string")
    kept = stages.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(x.doc_id for x in kept.collect()) == list(range(len(rows)))
    few = docs.where("length(text) < 100").withColumn("lang", F.lit("en"))
    assert stages.keep_known_languages(spark, few, "").count() == 4  # too little is known to call a text strange


def test_benchmark_copies_verbatim_and_with_other_numbers(spark):
    item = "A farmer sells 12 boxes of apples for 30 dollars each and then buys 12 sheep from Anna at the old market near the river."
    other = item.replace("12", "17").replace("30", "45").replace("Anna", "Boris")
    mixed = item.replace("12 boxes", "17 boxes").replace("30", "45")
    filler = made_text(8, 60)
    rows = [(1, f"{filler}. {item} {filler}"), (2, f"{filler}. {other}"), (3, f"{filler}. {mixed}"), (4, filler), (5, None), (6, ""), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'kept' as found")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.id, r.item_id): r.changed_slots for r in find_benchmark_copies(docs, bench).collect()}
    assert found == {(1, 7): 0, (2, 7): 3, (None, 7): 0}
    kept = drop_benchmark_copies(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert drop_benchmark_copies(docs, bench.limit(0)).count() == len(rows)


def found_in(texts, items):
    """Per text: the items found in it, with the words that are there and the changed slots."""
    index = BenchmarkIndex(list(enumerate(items)), 0.5)
    return [{k: (round(share * len(items[k].split())), changed) for k, share, changed in found} for found in index.find(pa.array(texts))]


def test_benchmark_copies_with_a_word_changed_inserted_or_dropped():
    for n in (8, 9, 16, 22, 38):
        words = [f"{w}{chr(97 + k // 16)}" for k, w in enumerate(WORDS * 3)][:n]
        half = n // 2
        texts = [words[:half] + ["other"] + words[half + 1 :], words[:half] + ["other"] + words[half:], words[:half] + words[half + 1 :], words[: half - 1]]
        found = found_in([f"{made_text(3, 30)} {' '.join(t)} {made_text(4, 30)}" for t in texts], [" ".join(words)])
        assert found == [{0: (n - 1, 0)}, {0: (n, 0)}, {0: (n - 1, 0)}, {}]


def test_benchmark_copies_with_longer_and_shorter_names():
    item = "On the way home Anna sells a goat to Boris while Anna keeps one cow and then Boris pays what Anna asks for."
    longer = item.replace("Anna", "Clara Maria")
    assert found_in([longer, item.replace("Boris", "Boris Lee")], [item]) == [{0: (23, 1)}] * 2
    assert found_in([item], [longer]) == [{0: (26, 1)}]


@pytest.mark.parametrize("item", ["1 1 2 3 5 8 13 21 34 55", "What is 12 + 30 - 7 ?", "The Old Man And The Sea By Night", "WHO WROTE THE BOOK OF SAND", "3 + 4", "Name two rivers"])
def test_benchmark_copies_of_slots_and_few_words(item):
    found = found_in([f"so {item} and", item.replace("2", "9").replace("3 + 4", "3 - 4").replace("two", "some")[:-1], "2 7 9 4 6 1 77 20 31 50 Some Other Words In Title Case"], [item])
    assert found[0] == {0: (len(item.split()), 0)} and found[2] == {}
    if len(item.split()) < 5:
        assert found[1] == {}


def test_short_benchmark_items_differ_in_slots_only():
    items = ["He said it was good", "Anna ate 3 pears at noon"]
    texts = ["he said it was bad and left", "he said it was really good", "Well, he said it was good.", "Then Boris Lee ate 7 pears at noon", "Then Boris ate 7 pears at night"]
    assert [set(found) for found in found_in(texts, items)] == [set(), set(), {0}, {1}, set()]


def test_benchmark_copies_do_not_depend_on_the_text_before():
    items = ["Which river flows past here", "Anna has 5 apples and 3 pears"]
    texts = ["Heading without a stop", items[0], "Heading\n" + items[0], "Exercise\nBoris has 7 apples and 4 pears"]
    want = [{}, {0: (5, 0)}, {0: (5, 0)}, {1: (7, 3)}]
    assert found_in(texts, items) == want
    assert [found_in([t], items)[0] for t in texts] == want


def test_secret_spans():
    """All credentials here are made up for the test."""
    part = lambda data: base64.urlsafe_b64encode(data).rstrip(b"=").decode()
    token = f"{part(json.dumps({'alg': 'HS256'}).encode())}.{part(b'payload-made-up')}.{part(b'signature')}"
    der = bytes([0x30, 12, 2, 1, 0, 2, 1, 5, 4, 4, 9, 9, 9, 9])
    key = f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(der).decode()}\n-----END PRIVATE KEY-----"
    hidden = base64.b64encode(b"login with password=hunter2hunter2 today").decode()
    text = f"é password = 'abc123' token: short AKIA{'Q' * 16} {'0af' * 9} {token} {key} {hidden} {'ab/+' * 12}"
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
    assert found == [("assign", "password = 'abc123"), ("access", "AKIA" + "Q" * 16), ("hex", "0af" * 9), ("jwt", token), ("key", key), ("encoded", hidden)]
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []
    assert secret_scan.redacted("a password=abcdef b") == "a [SECRET] b"


@pytest.mark.parametrize("secret", ["AKIA" + "Q7" * 8, "password=hunter2", "token=abcdef"])
def test_short_encoded_secrets(secret):
    """All credentials here are made up for the test."""
    for hidden in (base64.b64encode(secret.encode()).decode(), base64.urlsafe_b64encode(secret.encode()).decode().rstrip("="), secret.encode().hex()):
        text = f"see {hidden} or internationalisation and aGVsbG8gd29ybGQgYWdhaW4="
        assert secret_scan.redacted(text) == text.replace(hidden, "[SECRET]")
        assert (4, 5, 4 + len(hidden)) in secret_scan.find_secrets(text)


def test_private_keys_as_they_leak():
    """All keys here are made up for the test."""
    der = bytes([0x30, 62, 2, 1, 0, 2, 1, 5, 4, 54, *range(54)])
    encrypted = bytes([0x30, 60, 0x30, 4, 6, 2, 1, 2, 4, 52, *range(52)])

    def lines(data, name, *head):
        code = base64.b64encode(data).decode()
        return [f"-----BEGIN {name}-----", *head, *(code[k : k + 24] for k in range(0, len(code), 24)), f"-----END {name}-----"]

    plain = lines(der, "PRIVATE KEY")
    legacy = lines(bytes(range(64)), "RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "")
    forms = ["\n".join(plain), "\\n".join(plain), "\r\n> ".join(plain), "\\r\\n".join(plain), '",\n  "'.join(plain), "\n".join(legacy), "\n".join(lines(encrypted, "ENCRYPTED PRIVATE KEY"))]
    for key in forms:
        assert secret_scan.redacted(f'{{"private_key": "{key}"}}') == '{"private_key": "[SECRET]"}', key
    for clean in ("\n".join(lines(b"no key at all, but some text here", "PRIVATE KEY")), "-----BEGIN PRIVATE KEY-----" * 2000):
        assert secret_scan.redacted(clean) == clean


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "utf-16-be", "latin-1"])
def test_encoded_secrets_in_any_encoding(encoding):
    """The credential is made up for the test."""
    hidden = base64.b64encode("Schlüssel: password=hunter2hunter2".encode(encoding)).decode()
    for before in ("", "/files/", "x="):
        assert secret_scan.redacted(f"see {before}{hidden}") in (f"see {before}[SECRET]", "see [SECRET]")


def test_plain_secrets_equal_the_patterns():
    """The credentials are made up for the test."""
    r = random.Random(8)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "AKIA", "ABCDEFGH12345678", "0af3" * 6, "0af3" * 5, ".", "\t", "ſecret", "é"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [x for x in secret_scan.find_secrets(text) if x[1] < 3] == sorted(want)


def test_secret_table(spark):
    docs = spark.createDataFrame([(1, "api_key: abcdef9"), (2, None)], "doc_id long, text string")
    one, none = secret_scan.scan_secrets(docs.selectExpr("*", "1 as Spans")).orderBy("doc_id").collect()
    assert (one.n_assign, one.spans, one.base_sha256) == (1, "assign:0:16", hashlib.sha256(b"assign:0:16").hexdigest())
    assert (none.n_assign, none.spans, none.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert [r.text for r in secret_scan.redact_secrets(docs.selectExpr("*", "1 as redacted")).orderBy("doc_id").collect()] == ["[SECRET]", None]


def test_language_model(spark, docs):
    texts = docs.select("doc_id", "text")
    model = language_model.fit_trigram_model(texts)
    counts = Counter()
    split = lambda t: [w.lower() for w in re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode())] + [None]
    for r in texts.collect():
        counts.update(split(r.text))
    total = sum(counts.values())
    for r in language_model.score_texts(texts, model).collect():
        own = split(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0
    unseen = spark.createDataFrame([("unseen words only",)], "text string")
    assert language_model.score_texts(unseen, model).first().n_known == 1
    assert language_model.score_texts(unseen, language_model.fit_trigram_model(texts.limit(0))).first().train_tokens == 0


def test_language_model_probabilities_sum_to_one(spark):
    import pyarrow as pa

    texts = spark.createDataFrame([(made_text(k, 40).translate({ord(c): None for c in "0123456789"}),) for k in range(30)], "text string")
    score = language_model.fit_trigram_model(texts).scorer()
    alone = score(pa.array(["river"]))[3][0]
    given = score(pa.array(["river " + w for w in [*WORDS, "unseen"]]))[3]
    ends = score(pa.array([*WORDS, "unseen"]))[3]
    starts = [10 ** (x - y) for x, y in zip(given, ends)]
    assert alone < 0 and all(0 < s for s in starts)


def test_trigram_scores_equal_plain_python(spark):
    r = random.Random(9)
    texts = [" ".join(r.choice(WORDS[: r.randint(2, 16)]) for _ in range(r.randint(0, 25))) for _ in range(60)]
    texts += ["river stone window"] * 300  # counts of more than one byte
    runs = Counter()
    split = lambda t: [*zip(["<s>", "<s>", *t.split()], ["<s>", *t.split()], [*t.split(), "</s>"])]
    for t in texts:
        runs.update(split(t))
    triples = {k: n for k, n in runs.items() if k[1] != "<s>"}
    pairs = Counter()
    for (_, v, w), n in runs.items():
        pairs[v, w] += n if v == "<s>" else 1
    singles = Counter((w,) for _, w in pairs)

    def p(run):
        if not run:
            return 1 / (len(singles) + 1)
        counts = (singles, pairs, triples)[len(run) - 1]
        off = language_model.discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])
        same = [n for k, n in counts.items() if k[:-1] == run[:-1]]
        if not same:
            return p(run[1:])
        n = counts.get(run, 0)
        return (n - off[min(n, 3)] + sum(off[min(m, 3)] for m in same) * p(run[1:])) / sum(same)

    assert sum(p(("stone", "river", w)) for (w,) in [*singles, ("unseen",)]) == pytest.approx(1)
    score = language_model.fit_trigram_model(spark.createDataFrame([(t,) for t in texts], "text string")).scorer()
    asked = [*texts[:20], "river stone unseen river stone window", "", "unseen"]
    assert score(pa.array(asked))[3].tolist() == pytest.approx([sum(log10(p(run)) for run in split(t)) for t in asked])


def test_pieces_hold_the_ids_of_texts_with_long_white_space(spark):
    texts = {1: "a" + " " * 2_000_000 + "b c", 2: "\n" * 1_500_000, 3: "short one", 4: "x \t" * 50_000, 5: " " * 99_999}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {k: [] for k in texts}
    for r in packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        pieces[r.id].append((r.start, r.length, r.ids_crc32))
    for k, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for start, length, checksum in sorted(pieces[k]):
            assert (start, checksum) == (at, zlib.crc32(ids[start : start + length]))
            at += length
        assert at == ids.size

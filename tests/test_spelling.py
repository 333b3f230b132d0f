import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlab.functions.lexicon import Lookup, word_set
from reviewlab.operators import spelling


def osa_reference(a: str, b: str) -> int:
    """Textbook optimal-string-alignment distance, uncapped."""
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcé", max_size=8), st.text(alphabet="abcé", max_size=8))
def test_capped_osa_matches_textbook(a, b):
    assert spelling.osa_within(a, b) == min(osa_reference(a, b), 3)


def test_suggestions_equal_brute_force(spark):
    # made-up dictionary and words, including swaps, long words and ties on distance
    terms = [("the", 100), ("was", 50), ("confirm", 5), ("pizza", 40), ("pizzas", 40), ("abcdefghij", 3),
             ("abcdefghik", 9), ("ba", 7), ("cafe", 1), ("café", 2), ("nullcount", None)]
    words = ["teh", "wsa", "confit", "pizzza", "piza", "abdcefghij", "xyz", "caffe", "bca", "nullcont", "pizzazz"]
    dictionary = spelling.term_dictionary(spark.createDataFrame(terms, "term string, count long"))
    got = {
        r["word"]: (r["suggestion"], r["distance"], r["term_count"])
        for r in spelling.spelling_suggestions(spark.createDataFrame([(w,) for w in words], "word string"), dictionary).collect()
    }
    expect = {}
    usable = [(t, c) for t, c in terms if c is not None]
    for w in words:
        cands = [(osa_reference(w, t), -c, t, c) for t, c in usable if osa_reference(w, t) <= 2]
        if cands:
            d, _, t, c = min(cands)
            expect[w] = (t, d, c)
    assert got == expect


def test_deletion_keys_cover_all_two_deletions(spark):
    word = "abcdefgh"
    keys = set(spark.createDataFrame([(word,)], "w string").select(spelling.deletion_keys(F.col("w")).alias("k")).first()["k"])
    p = word[:7]
    expect = {p}
    for i in range(len(p)):
        expect.add(p[:i] + p[i + 1 :])
    for i, j in itertools.combinations(range(len(p)), 2):
        expect.add("".join(ch for k, ch in enumerate(p) if k not in (i, j)))
    assert keys == expect


def test_correct_tokens_keeps_protected_and_short(spark):
    sugg = spark.createDataFrame([("teh", "the"), ("confit", "confirm")], "word string, suggestion string")
    usable = spelling.usable_suggestions(sugg, ["confit"])
    df = spark.createDataFrame([(1, "teh wa confit teh"), (2, ""), (3, None)], "id long, t string")
    df = df.withColumn("toks", F.split("t", " "))
    out = {r["id"]: r for r in spelling.correct_tokens(df, "id", "toks", usable).collect()}
    assert out[1]["corrected"] == ["the", "wa", "confit", "the"]
    assert out[1]["corrections"] == ["teh", "teh"]
    assert out[2]["corrected"] == [""] and out[2]["corrections"] is None
    assert out[3]["corrected"] is None and out[3]["corrections"] is None


def test_known_words_are_never_corrected(spark):
    sugg = spark.createDataFrame([("teh", "the"), ("wsa", "was")], "word string, suggestion string")
    df = spark.createDataFrame([(1, "teh wsa x teh"), (2, "ok")], "id long, t string").withColumn("toks", F.split("t", " "))
    out = {r["id"]: (r["corrected"], r["corrections"]) for r in spelling.correct_tokens(df, "id", "toks", sugg, word_set(["wsa"])).collect()}
    assert out == {1: (["the", "wsa", "x", "the"], ["teh", "teh"]), 2: (["ok"], None)}


def test_lookup_in_a_long_lexicon(spark):
    lexicon = Lookup(((f"wörd{k}", k) for k in range(100_000)), "int")
    found = spark.range(99_990, 100_010).select(lexicon.get(F.concat(F.lit("wörd"), F.col("id").cast("string"))).alias("v"), lexicon.has(F.lit(None).cast("string")).alias("none"))
    assert [(r.v, r.none) for r in found.collect()] == [(k if k < 100_000 else None, False) for k in range(99_990, 100_010)]

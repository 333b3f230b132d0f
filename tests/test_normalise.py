from pyspark.sql import functions as F

from reviewlab.functions.lexicon import EmojiLexicon
from reviewlab.operators import normalise as nz
from reviewlab.operators import spelling


def test_phrase_rules_apply_in_order_as_substrings(spark):
    # made-up rules: an overlapping pair and a listed phrase fused with underscores
    rules = (("ever come back", "no_return"), ("never come back", "no_return"), ("food great", "great_food"),
             ("come back", "come_back"))
    df = spark.createDataFrame([("never come back",), ("seafood great",), ("come back later",), ("",)], "t string")
    got = [r["o"] for r in df.select(nz.fuse_phrases(F.col("t"), rules).alias("o")).collect()]
    assert got == ["nno_return", "seagreat_food", "come_back later", ""]


def test_sentiment_rules(spark):
    val = nz.Valence(words=(("good", 1.9), ("bad", -2.5), ("not", -0.1)), boosters=(("very", 0.293),), negations=("not",))
    rows = [(1, "good"), (2, "very good"), (3, "not good"), (4, "good but bad"), (5, "GOOD food"), (6, "good !!"), (10, "good!!"),
            (7, ""), (8, None), (9, "x")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r["id"]: r["sentiment"] for r in nz.with_sentiment(df, "t", val).collect()}

    def norm(s):
        return round(s / (s * s + 15) ** 0.5, 4)

    assert got[1] == norm(1.9)
    assert got[2] == norm(1.9 + 0.293)
    assert abs(got[3] - norm(-0.1 + 1.9 * -0.74)) < 1e-9
    assert abs(got[4] - norm(1.9 * 0.5 - 2.5 * 1.5)) < 1e-9
    assert got[5] == norm(1.9 + 0.733)
    assert got[6] == norm(1.9 + 2 * 0.292)
    assert got[7] == 0.0 and got[8] == 0.0 and got[9] == 0.0
    assert got[10] == 0.0  # "good!!" is one token that is not in the lexicon


def test_texts_are_cleaned_once(spark):
    # made-up lexicons
    lex = nz.TextLexicons(
        emoji=EmojiLexicon(((":)", "smile"), ("🍕", "pizza"))), dictionary=spelling.term_dictionary(spark.createDataFrame([("great", 9)], "term string, count long")),
        blocked=[], protected=[], stop=["the"], lemmas=(("pizzas", "pizza"),), rules=(), valence=nz.Valence((), (), ()),
    )
    df = spark.createDataFrame([(1, "The graet, pizzas 12 :) 🍕"), (2, None)], "review_id long, text string")
    made = nz.normalise_frame(df, lex)
    assert "regexp_replace" not in made._jdf.queryExecution().optimizedPlan().toString()
    assert {r.review_id: (r.cleaned, r.final_text) for r in made.collect()} == {1: ("the graet pizzas smile pizza", "great pizza smile pizza"), 2: (None, None)}


def test_features_split_each_text_once(spark):
    # made-up lexicons
    lex = nz.TextLexicons(
        emoji=EmojiLexicon(()), dictionary=None, blocked=[], protected=[], stop=[], lemmas=(), rules=(), valence=nz.Valence((("great", 2.0),), (), ()),
    )
    made = nz.feature_columns(spark.createDataFrame([(1, "Rated 9", "great pizza"), (2, None, None)], "review_id long, text string, final_text string"), lex)
    assert made._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert {r.review_id: (r.has_rating_number, r.n_tokens, r.sentiment) for r in made.collect()} == {1: (1, 2, 0.4588), 2: (0, 0, 0.0)}

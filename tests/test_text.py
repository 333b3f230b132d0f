from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.functions.lexicon import EmojiLexicon


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_clean_text_deletes_punctuation_and_digits(spark):
    emoji = EmojiLexicon((("👍", "thumbs_up"),))

    def clean(v):
        return _one(spark, tx.clean_text(F.col("t"), emoji.replace), v)

    assert clean("Co-owners did n't charge $ 12.50 !") == "coowners did nt charge !"
    assert clean("Crème BRÛLÉE_x2") == "crème brûlée_x"
    assert clean("ok👍") == "okthumbs_up"
    assert clean("123 ...") == ""
    assert clean("a  b\n\tc") == "a b c"
    assert clean(None) is None


def test_clean_text_is_idempotent(spark):
    emoji = EmojiLexicon((("👍", "thumbs_up"),))
    rows = ["Great  food!! 👍 10/10", "  ", "ÀÉ-ü ß 3rd", "x_y z", "😀 unlisted"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    once = df.select(tx.clean_text(F.col("t"), emoji.replace).alias("t"))
    twice = once.select(F.col("t").alias("a"), tx.clean_text(F.col("t"), emoji.replace).alias("b"))
    for r in twice.collect():
        assert r["a"] == r["b"]


def test_light_clean_keeps_case_and_punctuation(spark):
    emoji = EmojiLexicon((("👍", "thumbs_up"),))

    def light(v):
        return _one(spark, tx.light_clean_text(F.col("t"), emoji.replace), v)

    assert light("So GOOD 👍") == "So GOOD :thumbs_up:"
    assert light("  \n ") == ""
    assert light("a;  b\r\nc") == "a; b c"


def test_demojize_is_a_longest_match_scan(spark):
    # made-up lexicon with overlapping sequences
    emoji = EmojiLexicon((("ab", "x"), ("bcd", "y"), ("a", "z")))

    def rep(v):
        return _one(spark, emoji.replace(F.col("t")), v)

    assert rep("abcd") == ":x:cd"
    assert rep("a bcd") == ":z: :y:"
    assert rep("qq") == "qq"


def test_rating_number_flags(spark):

    def flag(v):
        return _one(spark, tx.has_rating_number(F.col("t")), v)

    for text in ["I give it a 9", "rated 4.5", "5 stars", "rate10", "RATED 7 out of 10"]:
        assert flag(text) is True, text
    for text in ["rated 11", "a solid 10", "separate 5", " 5 stars", "no numbers"]:
        assert flag(text) is False, text
    assert flag(None) is None
    assert _one(spark, tx.has_number(F.col("t")), "٣ stars") is True


def test_trailing_semicolons(spark):

    def strip(v):
        return _one(spark, tx.strip_trailing_semicolons(F.col("t")), v)

    assert strip("good ;;") == "good "
    assert strip("a;b;") == "a;b"
    assert strip("x;\n") == "x;\n"
    assert strip("") == ""
    assert strip(None) is None


def test_token_helpers(spark):
    assert _one(spark, tx.n_white_tokens(F.col("t")), "") == 0
    assert _one(spark, tx.n_white_tokens(F.col("t")), "  a  b ") == 2
    assert _one(spark, tx.word_runs(F.col("t"), 2), "A b-CD é9 _") == ["cd", "é9"]

"""Statistics, queues and encodings against results worked out by hand on made-up rows."""

import pytest

from reviewlab.operators import annotations as ann
from reviewlab.operators import corpus
from reviewlab.operators import features as fx


def rows(df, *cols):
    return {tuple(r[c] for c in cols or df.columns) for r in df.collect()}


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame([(1, 0, "bb cc bb"), (2, 1, "good food good"), (3, 1, None)], "review_id long, target int, text string")


def test_word_rankings(words):
    top = corpus.top_words_by_class(words)
    assert rows(top) == {(0, 1, "bb", 2), (0, 2, "cc", 1), (1, 1, "good", 2), (1, 2, "food", 1)}
    assert rows(corpus.top_words_by_class(words, n=1)) == {(0, 1, "bb", 2), (1, 1, "good", 2)}
    assert rows(corpus.side_by_side(top)) == {(1, "bb", 2, "good", 2), (2, "cc", 1, "food", 1)}
    share = {(r.target, r.token): r.share_pct for r in corpus.word_share(words, "before").collect()}
    assert share[0, "bb"] == pytest.approx(200 / 3) and share[1, "food"] == pytest.approx(100 / 3)


def test_bigrams_per_class_and_overall(words):
    found = rows(corpus.top_bigrams(words, n=2))
    assert found == {(0, 1, "bb cc", 1), (0, 2, "cc bb", 1), (1, 1, "food good", 1), (1, 2, "good food", 1), (None, 1, "bb cc", 1), (None, 2, "cc bb", 1)}


def test_phrases(spark):
    texts = spark.createDataFrame([("never come back soon",), ("never come back",), ("come home now",), (None,)], "text string")
    contexts = corpus.phrase_contexts(texts, "come back")
    assert rows(contexts) == {(1, "never come back", 2), (2, "come back soon", 1)}
    assert rows(corpus.phrase_search(contexts, "back")) == {(1, "come back soon"), (2, "never come back")}
    judged = spark.createDataFrame([("aa bb", 1), ("cc dd", 1), ("ee ff", 0)], "bigram string, keep int")
    assert rows(corpus.curate_phrases(judged, ["cc dd"], ["aa bb", "xx yy"])) == {("aa bb", "judged"), ("xx yy", "added")}


def test_quartiles_and_whiskers(spark):
    values = spark.createDataFrame([(0, x) for x in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "target int, x double")
    summary = corpus.class_feature_summary(values, ("x",)).first()
    assert (summary["count"], summary["mean"], summary["min"], summary["max"]) == (5, 22.0, 1.0, 100.0)
    assert (summary["q25"], summary["median"], summary["q75"]) == (2.0, 3.0, 4.0)
    box = corpus.box_statistics(values, ("x",)).first()
    assert (box["iqr"], box["lower_whisker"], box["upper_whisker"], box["low_outliers"], box["high_outliers"]) == (2.0, 1.0, 4.0, 0, 1)


def test_labelling_progress_by_round(spark):
    reply = '{"choices":[{"message":{"content":"%s"}}]}'
    calls = [(1, 1, "alpha", 1, 200, reply % "1"), (2, 2, "alpha", 1, 500, None), (3, 2, "alpha", 2, 200, reply % "0")]
    calls += [(4, 9, "alpha", 2, 200, reply % "1"), (5, 1, "beta", 1, 200, reply % "Positive")]  # a deleted review, a junk reply
    log = spark.createDataFrame(calls, "call_id long, review_id long, annotator string, round int, status int, response string")
    log = log.selectExpr("*", "1 as attempt", "timestamp'2026-07-01' as requested_at", "cast(null as string) as error")
    train = spark.createDataFrame([(1,), (2,), (3,)], "review_id long")
    found = rows(ann.labelling_progress(train, log))
    assert found == {("alpha", 1, 1, 2), ("alpha", 2, 2, 1), ("beta", 1, 0, 3), ("beta", 2, 0, 3)}


def test_disagreements_queue_in_batches_of_ten(spark):
    both = spark.createDataFrame([(k, 1, -1 if k % 2 else 1) for k in range(1, 45)], "review_id long, rating_alpha int, rating_beta int")
    queue = ann.disagreement_queue(ann.agreement_and_consensus(both), both.selectExpr("review_id", "'t' as text"))
    assert rows(queue, "review_id", "queue_position", "review_batch") == {(2 * k + 1, k + 1, k // 10) for k in range(22)}


def test_rating_counts(spark):
    matrix = spark.createDataFrame([(1, 1), (1, 1), (1, None), (None, None)], "rating_alpha int, rating_beta int")
    assert rows(ann.rating_combinations(matrix)) == {(1, 1, 1, 2), (2, 1, None, 1), (3, None, None, 1)}
    labels = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), ("b", 1), ("c", None), (None, 1)], "text string, target int")
    assert rows(ann.label_distribution(labels)) == {(1, 4, 0.8), (0, 1, 0.2)}
    assert rows(ann.duplicate_texts(labels)) == {("a", 2, 2, True), ("b", 2, 1, False)}


def test_token_vectors_and_ids(spark):
    vectors = spark.createDataFrame([("good", [3.0, 5.0]), ("food", [1.0, 3.0])], "token string, vector array<float>")
    texts = spark.createDataFrame([(1, "good food zzz"), (2, "zzz"), (3, None)], "review_id long, text string")
    means = {r.review_id: (r.vector, r.tokens_used) for r in fx.TokenVectors(vectors).with_mean_vectors(texts, "text").collect()}
    assert means[1] == ([2.0, 4.0], 2) and means[2] == (None, 0)
    ids = {r.review_id: (r.input_ids, r.attention_mask) for r in fx.token_id_encoding(texts, vectors, "text", length=6).collect()}
    assert ids == {1: ([2, 6, 5, 1, 3, 0], [1, 1, 1, 1, 1, 0]), 2: ([2, 1, 3, 0, 0, 0], [1, 1, 1, 0, 0, 0]), 3: ([2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0])}

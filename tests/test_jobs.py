"""Whole jobs over a folder of a few made-up rows, with results worked out by hand."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from reviewlab.operators import corpus
from reviewlab.operators.true_labels import estimate_true_labels
from reviewlab.plans import jobs, stages, training
from reviewlab.plans.context import ReviewJob
from reviewlab.sources.tables import SCHEMAS

DAY = datetime(2025, 1, 1)
TABLES = {
    "reviews": [
        (1, "The fod was great;", "train"), (2, "Titu tables, come back 9!", "train"), (3, None, "valid"), (4, " 123 ", "valid"), (5, "fod fod", "valid"),
    ],
    "annotation_log": [(1, 2, "alpha", 1, 1, DAY, 200, '{"choices":[{"message":{"content":" 1 yes"}}]}', None)],
    "adjudications": [],
    "term_counts": [("food", 9), ("great", 8), ("tables", 7), ("come", 6), ("back", 5), ("was", 4), ("the", 3)],
    "word_lists": [("stop", "the"), ("stop", "be"), ("protected", "titu"), ("blocked", "wa")],
    "phrase_rules": [(1, 1, "come back", None), (2, 4, "food great", None)],
    "lemmas": [("tables", "table"), ("was", "be")],
    "valence": [("great", 3.0, "word"), ("fod", -1.0, "word"), ("not", None, "negation")],
    "emoji_names": [("👍", "thumbs_up")],
    "token_vectors": [("fod", [1.0, 0.0]), ("great", [0.0, 1.0])],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        if name == "reviews":
            rows = [(k, text, dataset, 1, DAY, DAY, "f") for k, text, dataset in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def _by_id(df, *columns):
    return {r["review_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_text_chain(spark, folder):
    assert _by_id(jobs.lemmatise_tokens(spark, folder), "lemmatised") == {1: "the food be great", 2: "titu table come back !", 3: None, 4: "", 5: "food food"}
    assert _by_id(jobs.remove_stop_words(spark, folder), "final_text") == {1: "food great", 2: "titu table come back !", 3: None, 4: "", 5: "food food"}
    assert [tuple(r) for r in jobs.correction_tally(spark, folder).collect()] == [("fod", "food", 3)]
    missing = jobs.missing_text_report(spark, folder)
    assert _by_id(missing, "dataset", "reason") == {3: ("valid", "null"), 4: ("valid", "empty_after_cleaning")}


def test_structured_features(spark, folder):
    got = _by_id(jobs.structured_features(spark, folder), "processed_text", "has_number", "has_rating_number", "text_length", "n_tokens", "sentiment")
    assert got[1] == ("food_great", 0, 0, 10, 1, 0.0)
    assert got[2] == ("titu table come_back !", 1, 0, 22, 4, 0.0)
    assert got[3] == ("", 0, 0, 0, 0, 0.0)
    light = _by_id(jobs.structured_features(spark, folder, light=True), "processed_text", "sentiment")
    assert light[5] == ("fod fod", round(-2 / 19**0.5, 4))


def test_ratings_resume_or_start(spark, folder):
    job = ReviewJob(spark, folder)
    assert _by_id(job.matrix(("alpha", "beta")), "rating_alpha", "rating_beta") == {1: (None, None), 2: (1, None)}
    empty = jobs.ann.annotation_matrix(job.current_train, job.log.limit(0), ("alpha",))
    assert _by_id(empty, "rating_alpha") == {1: None, 2: None}


def test_second_correction_pass_keeps_what_the_judge_keeps(spark, folder):
    job = ReviewJob(spark, folder)

    def judge(rows):
        return ["10" if "great" in text else "no" for text in rows["corrected_text"]]

    verdicts = stages.judge_corrections(job, judge).collect()
    changed = sorted((r.review_id, r.position, r.original_word, r.keep_original) for r in verdicts)
    assert [x for x in changed if x[2] == "fod"] == [(1, 0, "fod", 1), (5, 0, "fod", 0), (5, 1, "fod", 0)]
    words = {r.word: r.reviews for r in stages.derive_protected_words(job, judge).collect()}
    assert words == {"fod": 1}
    again = _by_id(job.store.read("corrected_with_derived_protection"), "corrected_text")
    assert (again[1], again[5]) == ("the fod was great", "fod fod")


def test_phrase_candidates_and_their_judge(spark):
    frequent = spark.createDataFrame([("a b", 9), ("b c", 5)], "bigram string, occurrences long")
    pmi = spark.createDataFrame([("b c", 5, 2.5), ("c d", 2, 7.0)], "bigram string, frequency long, pmi_score double")
    found = corpus.mine_phrase_candidates(frequent, pmi)
    assert sorted(map(tuple, found.collect())) == [("a b", 9, None, None), ("b c", 5, 5, 2.5), ("c d", None, 2, 7.0)]
    judged = corpus.judge_phrase_candidates(found, lambda rows: ["yes 1" if f > 2 else None for f in rows["frequency"]])
    assert sorted((r.bigram, r.frequency, r.keep) for r in judged.collect()) == [("a b", 9, 1), ("b c", 5, 1), ("c d", 2, 0)]


def test_batch_scoring_takes_the_larger_logit(spark, folder):
    def load():
        def predict(ids, mask):
            return np.stack([np.full(len(ids), 3.0), mask.sum(axis=1)], axis=1)

        return predict

    got = _by_id(stages.neural_batch_scoring(ReviewJob(spark, folder), load, batch_size=2), "logit_1", "prediction")
    assert got == {1: (6.0, 1.0), 2: (7.0, 1.0), 3: (2.0, 0.0), 4: (3.0, 0.0), 5: (4.0, 1.0)}


def test_lexicon_rule(spark, folder):
    assert _by_id(training.lexicon_rule_predictions(spark, folder), "prediction") == {1: 0.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 0.0}


def test_out_of_fold_predictions_never_see_their_row(spark, data_dir):
    job = ReviewJob(spark, f"{data_dir}/sf0.001")
    rows = training.oof_predictions(job, ("dummy",))["dummy"].collect()
    assert sorted(r.review_id for r in rows) == sorted(r.review_id for r in job.fit_labels.collect())
    for fold in range(5):
        others = Counter(r.target for r in rows if r.fold != fold)
        assert {r.prediction for r in rows if r.fold == fold} == {float(min(others, key=lambda t: (-others[t], t)))}


def test_reliable_annotators_weigh_more(spark):
    ratings = [(k, a, 1 if k % 2 else -1) for k in range(40) for a in ("a", "b")] + [(k, "c", [-1, 0, 1][k % 3]) for k in range(40)]
    ratings += [(50, "a", 1), (50, "c", -1), (51, "c", 7)]
    table = spark.createDataFrame(ratings, "review_id long, annotator string, rating int")
    got = {r.review_id: r for r in estimate_true_labels(table, rounds=5).collect()}
    assert all(got[k].label == (1 if k % 2 else -1) for k in range(40)) and got[50].label == 1 and 51 not in got

    # the same rounds, review by review
    own = defaultdict(dict)
    for k, a, rating in ratings[:-1]:
        own[k][a] = rating
    p = {k: {c: list(r.values()).count(c) / len(r) for c in (-1, 0, 1)} for k, r in own.items()}
    for _ in range(5):
        prior = {c: sum(x[c] for x in p.values()) / len(p) for c in (-1, 0, 1)}
        rate = defaultdict(float)
        for k, r in own.items():
            for a, given in r.items():
                for c in (-1, 0, 1):
                    rate[a, c, given] += p[k][c]
        whole = {(a, c): sum(rate[a, c, x] for x in (-1, 0, 1)) for a in "abc" for c in (-1, 0, 1)}
        new = {k: {c: prior[c] * np.prod([rate[a, c, x] / whole[a, c] if whole[a, c] else 0 for a, x in r.items()]) for c in (-1, 0, 1)} for k, r in own.items()}
        p = {k: {c: v / sum(x.values()) for c, v in x.items()} for k, x in new.items()}
    for k, x in p.items():
        assert (got[k].p_negative, got[k].p_neutral, got[k].p_positive) == pytest.approx((x[-1], x[0], x[1]))

"""Jobs that write and read each other's tables. Annotators and judges are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlab.operators.annotations import current_ratings
from reviewlab.plans import stages, training
from reviewlab.plans.context import ReviewJob


@pytest.fixture
def new_job(spark, data_dir, tmp_path, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr("reviewlab.sources.store.shared_root", lambda _: str(tmp_path))
    return lambda: ReviewJob(spark, folder)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def annotate():
    return lambda cells: [str(k % 3 - 1) for k in cells["review_id"]]


def test_jobs_give_the_same_rows_in_any_order(spark, new_job, annotate, monkeypatch):
    kinds = ("dummy", "bert_ls", "bert_clf_loaded")
    monkeypatch.setattr(training, "MODEL_KINDS", kinds)
    annotators = {"alpha": annotate, "beta": annotate}
    folder = new_job().tables_dir
    labelled = _rows(stages.label_reviews(new_job(), annotators))
    scored = _rows(training.score_reviews(spark, folder))
    for known in (annotators, dict.fromkeys(annotators)):  # the second time, no call is left to make
        report = stages.run_all_stages(spark, folder, known).collect()
        assert [r.status for r in report] == ["done"] * 7
    assert _rows(stages.label_reviews(new_job(), dict.fromkeys(annotators))) == labelled
    assert _rows(training.score_reviews(spark, folder)) == scored
    sets = new_job().store.versions("model_sets").published()
    assert len(sets) == 1  # scoring again found the set fitted on its own labels


def test_stages_stop_at_the_first_failure(spark, new_job):
    def fail(cells):
        raise ValueError("no connection")

    report = stages.run_all_stages(spark, new_job().tables_dir, {"alpha": fail, "beta": fail}).orderBy("position").collect()
    assert [(r.status, r.rows_written is None) for r in report] == [("done", False), ("failed", True)] + [("skipped", True)] * 5


@pytest.mark.parametrize("reply", ["1", "0"])
def test_lexicons_are_derived_stored_and_used(spark, new_job, reply):
    job = new_job()

    def judge(rows):
        return [reply] * len(rows)

    found = stages.rebuild_lexicons(job, judge, judge)
    rows = _rows(found)
    words = {r.word for r in job.store.read("derived_protected_words").collect()}
    rules = [(r.phrase, r.replacement) for r in job.store.read("derived_phrase_rules").orderBy("priority").collect()]
    given = [r.phrase for r in job.t.phrase_rules.where("pass_no < 4").orderBy("priority").collect()]
    assert [p for p, _ in rules[: len(given)]] == given
    own = rules[len(given) :]
    assert own == sorted((p, p.replace(" ", "_")) for p, _ in own)
    assert bool(words) == (reply == "1")
    changes = stages.corrections_without_protection(job).join(job.labels, "review_id", "left_semi").select(F.explode("corrections").alias("word"))
    if reply == "1":  # all changed words are kept, so that none is changed any more
        assert {r.word for r in changes.collect()} <= words
        again = job.with_protected(sorted(words)).normalised_current().select(F.explode("corrections"))
        assert again.count() == 0
    for r in found.where("final_text is not null").collect():
        text = r.final_text
        for phrase, replacement in rules:
            text = text.replace(phrase, replacement)
        assert r.final_text_enriched == text
    assert _rows(stages.rebuild_lexicons(new_job(), judge, judge)) == rows


def test_stored_ratings_are_never_asked_for(spark, new_job, annotate):
    job = new_job()

    def ask(cells):
        assert not set(zip(cells["review_id"], cells["annotator"])) & stored
        return annotate(cells)

    stored = {(r.review_id, r.annotator) for r in current_ratings(job.log).collect()}
    sources = stages.label_reviews(job, {"alpha": ask, "beta": ask}).groupBy("source").count().collect()
    assert {r.source for r in sources} == {"stored", "new"}

import os
from types import SimpleNamespace

import numpy as np
from pyspark.ml.linalg import Vectors
from reviewlab.operators.features import NUMERIC
from reviewlab.operators.models import ReviewClassifier
from reviewlab.operators.neural import fit_network, gradient, split_weights
from reviewlab.plans import training


def _inputs(spark):
    # made-up, separable reviews: positives mention "great", negatives "awful"
    rows = []
    for i in range(60):
        pos = i % 3 != 0
        text = ("great tasty food" if pos else "awful cold food") + (" again" if i % 2 else "")
        vec = [1.0 if pos else -1.0] + [0.0] * 3
        nums = (float(i % 2), 0.0, float(len(text)), float(len(text.split())), 0.5 if pos else -0.5)
        rows.append((i, 1 if pos else 0, text, *nums, *nums, vec))
    schema = (
        "review_id long, target int, processed_text string, "
        + ", ".join(f"{c} double" for c in NUMERIC)
        + ", "
        + ", ".join(f"light_{c} double" for c in NUMERIC)
        + ", vector array<float>"
    )
    return spark.createDataFrame(rows, schema)


def test_term_weights_are_at_the_optimum_although_lengths_follow_from_terms(spark):
    # made-up reviews of random words, whose lengths are sums of their term counts; many rows make the penalty weak
    r = np.random.default_rng(3)
    rows = []
    for i in range(300):
        words = [f"w{k}" for k in (r.zipf(1.5, r.integers(3, 12)) % 40)]
        rows.append((i, int("w1" in words) ^ int(r.random() < 0.2), " ".join(words), 0.0, 0.0, float(3 * len(words)), float(len(words)), r.normal()))
    data = spark.createDataFrame(rows, "review_id long, target int, processed_text string, " + ", ".join(f"{c} double" for c in NUMERIC)).crossJoin(spark.range(100))
    model = ReviewClassifier.fit("bow_lr", data)
    found = model.pipeline.transform(model._prepare(data)).select("features", "target", "probability").collect()
    x, y = np.array([f.features.toArray() for f in found]), np.array([f.target for f in found])
    error = np.array([f.probability[1] for f in found]) - y
    error *= np.where(y == 1, 1 / y.mean(), 1 / (1 - y.mean())) / 2
    assert np.abs(error @ x + model.pipeline.stages[-1].coefficients.toArray()).max() < 1e-4
    assert abs(error.sum()) < 1e-4


def test_majority_ties_go_to_the_smaller_label(spark):
    data = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0)], "review_id long, target int")
    assert ReviewClassifier.fit("dummy", data).meta["majority"] == 0.0


def test_network_learns_in_mini_batches_whatever_the_partitioning(spark):
    # made-up, separable vectors; the rate is high so that a few passes are enough
    r = np.random.default_rng(5)
    rows = [(k, Vectors.dense([3.0 * (k % 3 > 0) - 1.5 + r.normal(0, 0.2), r.normal()]), float(k % 3 > 0)) for k in range(600)]
    data = spark.createDataFrame(rows, ["review_id", "features", "label"])
    start = r.normal(0, 0.1, 2 * 4 + 4 + 4 * 2 + 2)
    found = [fit_network(data.repartition(n), start, dim=2, hidden=4, passes=5, batch=8, rate=0.05, bucket_rows=150) for n in (1, 7)]
    assert (found[0].weights.toArray() == found[1].weights.toArray()).all()
    assert found[0].transform(data).where("prediction != label").count() == 0


def test_gradient_matches_finite_differences():
    r = np.random.default_rng(2)
    w, x, y = r.normal(size=3 * 4 + 4 + 4 * 2 + 2), r.normal(size=(5, 3)), np.array([0, 1, 1, 0, 1])

    def loss(w):
        a, b, c, d = split_weights(w, 3, 4)
        out = 1 / (1 + np.exp(-(x @ a + b))) @ c + d
        return np.mean(np.log(np.exp(out).sum(axis=1)) - out[np.arange(5), y])

    steps = np.eye(w.size) * 1e-6
    assert np.allclose(gradient(w, x, y, 4), [(loss(w + s) - loss(w - s)) / 2e-6 for s in steps], atol=1e-6)


def test_latent_components_are_added_without_a_shuffle(spark):
    data = _inputs(spark)
    scored = ReviewClassifier.fit("lsa_lr", data).transform(data)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 60


def test_scoring_adds_each_prediction_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(training, "MODEL_KINDS", ("dummy",))
    inputs = spark.createDataFrame([(1, "train", 0), (2, "valid", None)], "review_id long, dataset string, target int")
    job = SimpleNamespace(_model_inputs={training.BOTH: inputs})
    scored = training.scored_reviews(job, {"dummy": ReviewClassifier("dummy", {"majority": 1.0})})
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, scored.collect())) == [(1, "train", 0, 1.0), (2, "valid", None, 1.0)]


def test_roundtrip_computes_shared_stages_once(spark, monkeypatch):
    seen = []

    def fit(kind, rows, shared=None):
        seen.append(shared)
        return ReviewClassifier("dummy", {"majority": 1.0})

    for name in ("fit_rows", "model_inputs"):
        monkeypatch.setattr(training, name, lambda job: spark.range(3).withColumnRenamed("id", "review_id"))
    monkeypatch.setattr(training, "save_model", lambda job, model: "folder")
    monkeypatch.setattr(ReviewClassifier, "fit", fit)
    monkeypatch.setattr(ReviewClassifier, "load", lambda folder: ReviewClassifier("dummy", {"majority": 1.0}))
    found = training.model_store_roundtrip(spark, "tables").collect()
    assert [tuple(r) for r in found] == [(kind, 3, 0) for kind in training.MODEL_KINDS]
    assert seen[0] is not None and all(shared is seen[0] for shared in seen)

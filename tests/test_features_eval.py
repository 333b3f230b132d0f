import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reviewlab.operators import corpus
from reviewlab.operators import features as fx
from reviewlab.operators.ranking import global_positions, group_positions


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = fx.scaler_stats(df, ("x",))
    got = [r[0] for r in df.select(*fx.scale_columns(df, stats)).collect()]
    assert np.allclose(got, [-1.224745, 0.0, 1.224745], atol=1e-6)


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa", "cc", "cc"])], "review_id long, terms array<string>")
    vocab = fx.fit_vocabulary(docs)
    w = {(r["review_id"], r["term"]): r["weight"] for r in fx.tfidf_weights(fx.term_counts(docs, vocab)).collect()}
    assert np.isclose(w[(1, "aa")], 0.579739, atol=1e-6) and np.isclose(w[(1, "bb")], 0.814802, atol=1e-6)
    assert np.isclose(w[(2, "aa")], 0.335176, atol=1e-6) and np.isclose(w[(2, "cc")], 0.942156, atol=1e-6)
    assert (1, "cc") not in w
    assert [r["term"] for r in vocab.orderBy("term_index").collect()] == ["aa", "bb", "cc"]


def test_pmi_within_and_across_documents(spark):
    df = spark.createDataFrame([(1, 0, "a b a"), (2, 0, "b c")], "review_id long, target int, text string")
    assert corpus.pmi_bigrams(df, 20, 2).count() == 0
    across = corpus.pmi_bigrams(df, 20, 2, cross_documents=True).where(F.col("target").isNull()).collect()
    assert [(r["bigram"], r["frequency"]) for r in across] == [("a b", 2)]
    assert np.isclose(across[0]["pmi_score"], 1.321928, atol=1e-6)


def test_positions_match_a_sort(spark):
    rows = [(i, (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g int").repartition(7)
    got = {r["id"]: r["p"] for r in global_positions(df, [F.col("g"), F.col("id")], "p").collect()}
    expect = {rid: pos for pos, (rid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert got == expect
    grouped = {r["id"]: r["p"] for r in group_positions(df, ["g"], [F.col("id")], "p").collect()}
    for g in range(13):
        ids = sorted(r[0] for r in rows if r[1] == g)
        assert [grouped[i] for i in ids] == list(range(1, len(ids) + 1))


def test_table_profile_types(spark):
    df = spark.createDataFrame([(1, "a", None, [1.0])], "id long, t string, n int, v array<float>")
    prof = [(r["column_name"], r["data_type"], r["non_null"], r["rows"]) for r in corpus.table_profile(df).orderBy("position").collect()]
    assert prof == [("id", "long", 1, 1), ("t", "string", 1, 1), ("n", "int", 0, 1), ("v", "array<float>", 1, 1)]


def test_singular_directions_match_numpy(spark):
    """Full rank, and a matrix of rank 2 whose other directions are noise."""
    r = np.random.default_rng(1)
    for rank in (5, 2):
        x = r.random((12, rank)) @ r.random((rank, 5))
        rows = spark.createDataFrame([(Vectors.dense(row),) for row in x], ["v"])
        got = fx.fit_lsa(rows, "v", 5)
        want = np.linalg.svd(x)[2][:rank].T
        assert got.shape == (5, rank)
        assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
        assert all(column[np.abs(column).argmax()] > 0 for column in got.T)


def test_projection_sums_weighted_loadings(spark):
    loads = np.array([[1.0, -2.0], [0.5, 4.0]])
    weights = spark.createDataFrame([(1, 0, 0.6), (1, 1, 0.8), (2, 1, 1.0)], "review_id long, term_index int, weight double")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "review_id long")
    got = {r.review_id: r.lsa for r in fx.lsa_arrays(weights, fx.components_table(spark, loads), ids, 2).collect()}
    assert np.allclose(got[1], [1.0, 2.0]) and np.allclose(got[2], [0.5, 4.0]) and got[3] == [0.0, 0.0]


def test_projection_sums_weighted_loadings_and_gives_zeros_without_terms(spark):
    # made-up weights; more rows than are summed at a time, with empty ones between them
    loads = np.array([[1.0, 2.0], [0.5, -1.0], [3.0, 0.0]])
    rows = [(k, [] if k % 3 == 0 else [0, 2] if k % 3 == 1 else [1], [] if k % 3 == 0 else [0.5, float(k)] if k % 3 == 1 else [2.0]) for k in range(1203)]
    df = spark.createDataFrame(rows, "review_id long, i array<int>, w array<double>").coalesce(1)
    shared = fx.shared_loadings(fx.components_table(spark, loads))
    found = df.select("review_id", fx.project(F.col("i"), F.col("w"), shared).alias("lsa")).collect()
    for r, (_, i, w) in zip(sorted(found), rows):
        assert np.allclose(r.lsa, np.array(w) @ loads[i] if i else [0.0, 0.0])

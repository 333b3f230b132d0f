from pyspark.sql import functions as F

from reviewlab.operators import annotations as ann


def test_reply_parsing(spark):
    # made-up reply bodies, including a truncated one and an error body
    bodies = {
        1: '{"choices":[{"message":{"content":"-1"}}]}',
        2: '{"choices":[{"message":{"content":"1 positive"}}]}',
        3: '{"choices":[{"message":{"content":"7"}}]}',
        4: '{"choices":[{"message":{"content":"1."}}]}',
        5: '{"choices":[{"message":{"content":"yes"}}]}',
        6: '{"choices":[{"message":{"content":""}}]}',
        7: '{"choices":[{"message":{"content":" -1\\n"}}]}',
        8: '{"choices":[{"message":{"content":"1"}}],"usage":',
        9: '{"error":{"code":429}}',
    }
    df = spark.createDataFrame([(k, v, 200) for k, v in bodies.items()] + [(10, None, None)], "id long, body string, status int")
    out = df.select("id", ann.reply_rating(ann.reply_content(F.col("body"), F.col("status"))).alias("r"))
    got = {r["id"]: r["r"] for r in out.collect()}
    assert got == {1: -1, 2: 1, 3: 7, 4: None, 5: None, 6: None, 7: -1, 8: None, 9: None, 10: None}
    verdicts = spark.createDataFrame([("1",), ("10",), ("yes",), (None,)], "r string").select(ann.reply_verdict(F.col("r")).alias("v"))
    assert [r["v"] for r in verdicts.collect()] == [1, 1, 0, 0]


def test_agreement_consensus_and_reconcile(spark):
    rows = [(1, 1, 1), (2, -1, -1), (3, 0, 0), (4, 1, -1), (5, 1, None), (6, None, 1), (7, None, None), (8, 7, 7), (9, 1, 0)]
    matrix = spark.createDataFrame(rows, "review_id long, rating_alpha int, rating_beta int")
    agreement = ann.agreement_and_consensus(matrix)
    got = {r["review_id"]: (r["agreement_score"], r["consensus"]) for r in agreement.collect()}
    assert got == {1: (1, 1), 2: (1, -1), 3: (1, 0), 4: (2, None), 5: (1, 1), 6: (1, None), 7: (0, None), 8: (1, 7), 9: (2, None)}
    adj = spark.createDataFrame(
        [(4, -1, "r", "2026-07-05 00:00:00"), (4, None, "r", "2026-07-09 00:00:00"), (9, 1, "r", "2026-07-04 00:00:00"),
         (9, 0, "r", "2026-07-06 00:00:00"), (1, -1, "r", "2026-07-06 00:00:00")],
        "review_id long, label int, reviewer string, decided_at string",
    ).withColumn("decided_at", F.to_timestamp("decided_at"))
    texts = matrix.select("review_id", F.lit("t").alias("text"))
    labels = {r["review_id"]: r["target"] for r in ann.reconcile_labels(agreement, adj, texts).collect()}
    # 3 is neutral and 9's latest decision is neutral: both dropped; null labels stay
    assert labels == {1: 1, 2: 0, 4: 0, 5: 1, 6: None, 7: None, 8: 7}


def test_current_ratings_latest_call_wins_and_copies_do_not_count(spark):
    body = '{{"choices":[{{"message":{{"content":"{}"}}}}]}}'
    log = spark.createDataFrame(
        [
            (1, 10, "alpha", 1, 1, "2026-01-01 00:00:00", 200, body.format("1"), None),
            (1, 10, "alpha", 1, 1, "2026-01-01 00:00:00", 200, body.format("1"), None),
            (2, 10, "alpha", 2, 1, "2026-01-02 00:00:00", 200, body.format("-1"), None),
            (3, 10, "alpha", 3, 1, "2026-01-03 00:00:00", 500, None, "HTTPError: 500"),
            (4, 11, "beta", 1, 1, "2026-01-01 00:00:00", None, None, "Timeout"),
        ],
        "call_id long, review_id long, annotator string, round int, attempt int, requested_at string, status int, response string, error string",
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    cur = {(r["review_id"], r["annotator"]): (r["rating"], r["calls"]) for r in ann.current_ratings(log).collect()}
    assert cur == {(10, "alpha"): (-1, 3)}
    train = spark.createDataFrame([(10, "a"), (11, "b"), (12, None)], "review_id long, text string")
    pend = {(r["review_id"], r["annotator"]): (r["attempts"], r["last_error"]) for r in ann.pending_annotations(train, log).collect()}
    assert pend == {(10, "beta"): (0, None), (11, "alpha"): (0, None), (11, "beta"): (1, "Timeout"), (12, "alpha"): (0, None), (12, "beta"): (0, None)}


def test_kappa_against_hand_computation(spark):
    rows = [(1, 1, 1, None), (2, 1, -1, None), (3, -1, -1, 1), (4, 0, -1, 1)]
    m = spark.createDataFrame(rows, "review_id long, rating_alpha int, rating_beta int, rating_gamma int")
    got = {(r["annotator_a"], r["annotator_b"]): r for r in ann.annotator_agreement(m).collect()}
    ab = got[("alpha", "beta")]
    po = 2 / 4
    pe = (2 / 4) * (1 / 4) + (1 / 4) * (3 / 4)  # values 1 and -1 (0 only on alpha's side)
    assert ab["both"] == 4 and ab["equal"] == 2 and abs(ab["kappa"] - (po - pe) / (1 - pe)) < 1e-12
    bg = got[("beta", "gamma")]
    assert bg["both"] == 2 and bg["equal"] == 0 and bg["kappa"] == 0.0  # pe = 0: beta says -1, gamma 1

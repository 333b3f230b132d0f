"""Monitoring reports against hand-worked results; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from reviewlab.sources.tables import SCHEMAS
from reviewlab.streaming.intake_metrics import stream_intake_metrics


def _log(spark, calls):
    at = dt.datetime(2026, 1, 1, 12)
    rows = [(k, review, who, 1, 1, at + dt.timedelta(days=day), status, body, None) for k, review, who, day, status, body in calls]
    return spark.createDataFrame(rows, SCHEMAS["annotation_log"])


def _reply(content, usage):
    return f'{{"choices":[{{"message":{{"content":"{content}"}}}}],"usage":{usage}}}'


def test_intake_metrics_survive_order_and_restart(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    row = lambda review, hours, file: (review, "t", "train", 1, at, at + dt.timedelta(hours=hours), file)
    feed, folder = str(tmp_path / "feed"), str(tmp_path / "state")
    put = lambda rows: spark.createDataFrame(rows, SCHEMAS["reviews"]).coalesce(1).write.mode("append").parquet(feed)
    put([row(1, 5, "f2"), row(2, 1, "f1"), row(2, 1, "f1")])
    one = {r.batch_file: tuple(r)[1:] for r in stream_intake_metrics(spark, feed, folder).collect()}
    assert one == {"f2": (1, 1, 0, 0), "f1": (2, 1, 0, 1)}
    put([row(1, 2, "f1"), row(1, 5, "f2"), row(3, 9, "f3")])
    two = {r.batch_file: tuple(r)[1:] for r in stream_intake_metrics(spark, feed, folder).collect()}
    assert two == {"f2": (2, 0, 1, 1), "f1": (3, 2, 0, 1), "f3": (1, 1, 0, 0)}
    reports = spark.read.parquet(folder + "/reports").orderBy(F.col("batch")).collect()
    assert [tuple(r)[1:] for r in reports] == [(3, 2, 0, 1), (3, 2, 0, 1)]

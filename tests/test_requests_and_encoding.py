"""Raw files, prompts and supplied encoders. Texts are made up for the test."""

import csv

import pytest
from pyspark.sql import functions as F

from reviewlab.operators.encoding import encode_texts
from reviewlab.operators.requests import fill_template, phrase_requests
from reviewlab.sources.tables import load_raw_reviews


def test_raw_files_with_either_header(spark, tmp_path):
    texts = ['a|b "c";;', " x \n\n y\\;", "", ";", "NA", "null", '"', "é\r\nz", "\\\"|", "plain"]
    for name, header in (("train", "input;"), ("valid", "input")):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, delimiter="|", lineterminator="\n")
            out.writerow(["", header])
            out.writerows(enumerate(texts))
    got = load_raw_reviews(spark, {name: str(tmp_path / name) for name in ("train", "valid")}).collect()
    want = {(name, k): t.rstrip(";") if t else None for name in ("train", "valid") for k, t in enumerate(texts)}
    assert {(r.dataset, r.review_id): r.text for r in got} == want and len(got) == len(want)


def test_values_are_inserted_verbatim(spark):
    df = spark.createDataFrame([("{b} $1 \\", "{a}")], "a string, b string")
    prompt = fill_template("{a}-{b}-{a} {c} {}", {"a": F.col("a"), "b": F.col("b")})
    assert df.select(prompt.alias("p")).first().p == "{b} $1 \\-{a}-{b} $1 \\ {c} {}"
    assert df.select(fill_template("no values", {"a": F.col("a")}).alias("p")).first().p == "no values"


def test_phrase_prompts(spark):
    rows = [("come back", 12, None, 7.5), ("x y", None, 3, 1234.565), ("never {pmi}", 2, 2, None)]
    table = spark.createDataFrame(rows, "bigram string, frequency_x long, frequency_y long, pmi_score double")
    got = {r.request_id: r.prompt for r in phrase_requests(table, "{bigram}|{frequency}|{pmi}").collect()}
    assert got == {"phrase:come back": "come back|12|7.50", "phrase:x y": "x y|3|1234.57", "phrase:never {pmi}": "never {pmi}|2|unknown"}


@pytest.mark.parametrize("batch_size", [1, 3, 1000])
def test_vectors_do_not_depend_on_batches(spark, tmp_path, batch_size):
    def load():
        def encode(texts):
            assert len(texts) <= batch_size and len(set(texts)) == len(texts)
            return [[len(t), t.count("a"), 0.5] for t in texts]

        return encode

    texts = ["a" * (k % 7) + "b" * (k % 5) for k in range(100)] + [None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    got = {r.id: r.vector for r in encode_texts(df, load, batch_size=batch_size).collect()}
    assert got == {k: [len(t or ""), (t or "").count("a"), 0.5] for k, t in enumerate(texts)}

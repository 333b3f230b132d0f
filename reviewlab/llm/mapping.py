"""Run a function over the texts of a table in Arrow batches, keeping all columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlab.llm.words import slices


def map_texts(docs: DataFrame, text_col: str, start: Callable[[], Callable[[pa.Array], list[pa.Array]]], fields: str) -> DataFrame:
    """Append columns computed from ``text_col``.

    ``start`` is called once per task and returns the function that maps a batch's texts to
    one array per field. Batches hold about 1 MB of text, however long the table's rows are.
    A computed column takes the place of one that the table has under the same name.
    """
    made = {f.name.lower() for f in StructType.fromDDL(fields)}
    if text_col.lower() in made:
        raise ValueError(f"the text column can't be called {text_col!r}, as a computed one is")
    docs = docs.drop(*(c for c in docs.columns if c.lower() in made))
    at = docs.columns.index(text_col)
    schema = StructType(docs.schema.fields + StructType.fromDDL(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for whole in batches:
            for batch in slices(whole, at):
                yield pa.RecordBatch.from_arrays([*batch.columns, *apply(batch.column(at))], names=schema.names)

    return docs.mapInArrow(run, schema)


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a value of bounded size; tasks call the result once to get their copy."""
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(data.value)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it (names compare without case)."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name

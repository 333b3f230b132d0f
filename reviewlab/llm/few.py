"""Joins of a large table with the few of its rows that matter, without shuffling the rest."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.mapping import share

WORDS = 1 << 20


def bitmap(rows: DataFrame, h: Column) -> np.ndarray:
    """One of 2**26 bits set for each 64-bit hash ``h``; :func:`in_bitmap` looks them up."""
    bits = rows.select(h.alias("h")).select(F.expr(f"h & {WORDS - 1}").alias("word"), F.expr("shiftleft(1L, int(shiftright(h, 20) & 63))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(WORDS, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table


def in_bitmap(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set; never wrong when it says no."""
    return (table[h & (WORDS - 1)] >> ((h >> 20) & 63)) & 1 == 1


def may_hold(ids: DataFrame, column: str) -> Callable[[str], Column]:
    """A test for membership in ``ids``: never wrong when it says no.

    The test is a bitmap of fixed size, 8 MB, so it can be broadcast whatever the number of
    ids. It saves less as ids get many (a tenth of other values pass at 7 million), and an exact join must
    follow it.
    """
    table = bitmap(ids, F.xxhash64(column))
    shared = share(ids.sparkSession, table)

    @F.pandas_udf("boolean")
    def test(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared()
        for h in parts:
            yield pd.Series(in_bitmap(table, h.to_numpy(np.int64)))

    def apply(key: str) -> Column:
        return test(F.xxhash64(key))

    return apply

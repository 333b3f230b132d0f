"""Turn texts into vectors with a supplied encoder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Takes a list of texts and returns one vector per text, in order.
Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


def encode_texts(df: DataFrame, load_encoder: Callable[[], Encoder], text_col: str = "text", batch_size: int = 32) -> DataFrame:
    """Add ``vector`` (array<float>) for each text; null is read as an empty text.

    ``load_encoder`` is called once per task, as a model is costly to load. Texts of similar
    length go to the encoder together, so that little of a batch is padding, and each different
    text of an Arrow batch goes only once.
    """

    @F.pandas_udf("array<float>")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder()
        for texts in parts:
            different = sorted(set(texts), key=lambda t: (len(t), t))
            found = {}
            for k in range(0, len(different), batch_size):
                batch = different[k : k + batch_size]
                vectors = list(encoder(batch))
                if len(vectors) != len(batch):
                    raise ValueError(f"the encoder returned {len(vectors)} vectors for {len(batch)} texts")
                found.update(zip(batch, vectors))
            yield texts.map(found)

    return df.withColumn("vector", encode(F.coalesce(F.col(text_col), F.lit(""))))

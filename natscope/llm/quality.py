"""Document quality by a convolutional network over overlapping chunks of bytes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natscope.llm.byte_network import ByteNetwork, softmax, windows
from natscope.llm.samples import labelled_windows, text_key

CHUNK, OVERLAP = 512, 64
TRAINING_ROWS, CHUNKS_EACH = 6_000, 3
ACCEPT = 0.3


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Learn from at most ``most`` texts of ``docs`` whose ``doc_id`` has a ``label``: 1 for good texts and 0 for bad ones."""
    known = docs.where("text IS NOT NULL").select("doc_id", text_key()).join(labels.select("doc_id", "label"), "doc_id")
    texts, found = labelled_windows(docs, known, most, CHUNKS_EACH, CHUNK, OVERLAP)
    return ByteNetwork(2).train(texts, np.array([int(float(x) > 0) for x in found])) if found else None


def score(network: ByteNetwork | None, text: str | Column) -> Column:
    """The probability, from 0 to 1, that a whole text is a good one.

    Each filter's maximum is taken over every chunk, and the chunks' class scores
    are averaged into one probability. A null text counts as an empty one, which
    gets what the network gives for an empty chunk; without a network all get 0.5.
    """
    def run(texts: pd.Series) -> pd.Series:
        if network is None:
            return pd.Series(0.5, texts.index)
        return pd.Series([float(softmax(network.logits(windows((t or "").encode("utf-8", "replace"), CHUNK, OVERLAP))
                                        .mean(0, keepdims=True))[0, 1]) for t in texts], dtype=float)

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "double")(text)


def scored(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; repeated and null ids are kept, other columns ignored."""
    return docs.select(F.col(id_col).alias("doc_id"), score(network, F.col(text_col)).alias("score"))

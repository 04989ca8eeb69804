"""Bounded samples of labelled texts for training classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natscope.llm.byte_network import windows


def text_key(text_col: str = "text") -> Column:
    """Equal for equal texts."""
    return F.xxhash64(text_col).alias("key")


def labelled_windows(texts: DataFrame, labels: DataFrame, most: int, each: int, size: int,
                     overlap: int = 0) -> tuple[np.ndarray, list]:
    """Up to ``each`` windows from each of at most ``most`` texts, spread over the whole text, and their labels.

    ``texts`` has a column ``text``, and ``labels`` the ``key`` of texts with a
    ``label``. Equal texts of one label count once. They are chosen by hash, so the
    sample is the same in every run over the same tables. The choice looks at keys
    alone, and only the chosen texts are moved.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, label in zip(frame.text, frame.label):
                found = windows(text.encode("utf-8", "replace"), size, overlap)
                for i in np.unique(np.linspace(0, len(found) - 1, each).astype(int)):
                    out.append((found[i].tobytes(), label))
            yield pd.DataFrame(out, columns=["window", "label"])

    labels = labels.where("label IS NOT NULL").select("key", F.col("label").cast("string").alias("label")).distinct()
    chosen = F.broadcast(labels.orderBy("key", "label").limit(most))  # two short columns, ``most`` rows at most
    chosen = (texts.where("text IS NOT NULL").select(text_key(), "text").join(chosen, "key")
              .groupBy("key", "label").agg(F.min("text").alias("text")))
    found = sorted(chosen.mapInPandas(cut, "window binary, label string").collect())
    texts = np.frombuffer(b"".join(bytes(r.window) for r in found), np.uint8).reshape(-1, size)
    return texts, [r.label for r in found]

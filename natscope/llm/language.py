"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natscope.llm.byte_network import ByteNetwork, softmax, windows
from natscope.llm.samples import labelled_windows, text_key

WINDOW = 256
TRAINING_ROWS, WINDOWS_EACH = 4_000, 4
UNKNOWN = "und"


def train(rows: DataFrame, most: int = TRAINING_ROWS) -> tuple[list[str], ByteNetwork | None]:
    """Learn from at most ``most`` rows of ``(text, label)``; rows without a letter teach nothing."""
    rows = rows.where(F.col("text").rlike(r"\p{L}"))
    texts, labels = labelled_windows(rows, rows.select(text_key(), "label"), most, WINDOWS_EACH, WINDOW)
    names = sorted(set(labels))
    if not names:
        return names, None
    return names, ByteNetwork(len(names)).train(texts, np.array([names.index(x) for x in labels]))


def identify(docs: DataFrame, model: tuple[list[str], ByteNetwork | None], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the language of each whole text, and its mean probability over the text's windows.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if there was nothing to learn from. Ties go to the first name. Repeated
    and null ids are kept; other columns are ignored.
    """
    names, network = model

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = pd.DataFrame({"doc_id": frame.doc_id, "lang_pred": UNKNOWN, "score": 0.0})
            known = np.array([network is not None and bool(t) and any(map(str.isalpha, t)) for t in frame.text], bool)
            if known.any():
                chance = network.chances([t.encode("utf-8", "replace") for t in frame.text[known]], WINDOW)
                out.loc[known, "lang_pred"] = [names[i] for i in chance.argmax(1)]
                out.loc[known, "score"] = np.minimum(1.0, chance.max(1))
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"doc_id {kind}, lang_pred string, score double")

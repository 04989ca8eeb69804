"""Exact top-k search by inner product over vector-approximation blocks.

Vectors are turned into integers. Each component is also kept as a coarse cell of
one byte. A search first scans the cells, which bound every score from above, and
then reads exact vectors in the order of that bound, until the k-th best score so
far is better than any bound left. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natscope.llm.vectors import BLOCK, blocks, fit_width, matrix, search_blocks, usable

STEPS = 256  # integer units in 1.0
CELLS = 16  # cells that span a block's components, in each dimension
EXACT = 2.0**53  # sums of products below this are exact in doubles
LARGEST = 2.0**100  # of a component in integer units: a score with larger ones fits no long
LONG = (1 << 63) - 1
BLOCK_ROWS, READ = 16_384, 64


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of every component, as doubles."""
    return np.clip(np.floor(np.clip(vectors, -LARGEST, LARGEST) * STEPS), -LARGEST, LARGEST)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, in Python's whole numbers where doubles might round them."""
    largest = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query))
    if largest < EXACT:
        return vectors @ query
    whole = np.frompyfunc(int, 1, 1)
    return whole(vectors) @ whole(query)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> list[int]:
    """Places of the highest scores, ties to the smaller id."""
    if scores.dtype == object:
        return sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k]
    return np.lexsort((ids, -scores))[:k]


def _approximate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            _, vectors = matrix(row)
            exact = whole_numbers(vectors)
            low = exact.min(0)
            step = np.ceil((exact.max(0) - low + 1) / CELLS)
            cells = ((exact - low) // step).astype(np.uint8)
            yield pd.DataFrame({"ids": [row.ids], "width": [row.width], "vectors": [exact.tobytes()],
                                "cells": [cells.tobytes()], "low": [low.tobytes()], "step": [step.tobytes()]})


def _search(k: int):
    def search(shard, queries: np.ndarray, vectors: np.ndarray):
        ids, width = np.frombuffer(shard.ids, np.int64), shard.width
        exact = np.frombuffer(shard.vectors).reshape(-1, width)
        cells = np.frombuffer(shard.cells, np.uint8).reshape(-1, width)
        low, step = np.frombuffer(shard.low), np.frombuffer(shard.step)
        asked = fit_width(whole_numbers(vectors), width)
        out = []
        for at in range(0, len(asked), 64):
            q, name = asked[at : at + 64], queries[at : at + 64]
            # A component of cell c is at least low + c * step and less than one step more.
            bound = (q * step) @ cells.T.astype(float) + (q @ low + np.maximum(q, 0) @ (step - 1))[:, None]
            # Doubles may round it down by far less than this.
            bound += (np.abs(q) @ (np.abs(low) + CELLS * step) * 1e-12)[:, None]
            order = np.argsort(-bound, axis=1)
            for i in range(len(q)):
                best_id, best = np.empty(0, np.int64), np.empty(0)
                for start in range(0, len(ids), READ):
                    part = order[i, start : start + READ]
                    if len(best) == k and bound[i, part[0]] < best[-1]:
                        break
                    part = part[ids[part] != name[i]]
                    best_id = np.concatenate([best_id, ids[part]])
                    best = np.concatenate([best, _products(exact[part], q[i])])
                    top = _best(best_id, best, k)
                    best_id, best = best_id[top], best[top]
                out.append((np.full(len(best), name[i]), best_id, np.array([max(~LONG, min(LONG, int(x))) for x in best], np.int64)))
        return tuple(np.concatenate(c) for c in zip(*out))

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the highest inner products.

    Components count as ``floor(256 * x)``, so scores are integers, exact wherever they
    fit a long; others count as the nearest long. A query never
    finds its own id; ties go to the smaller id; with fewer candidates, all are
    returned. Rows without an id, or with a null or empty vector or one holding a
    null or non-finite number, take no part; a repeated id counts once, with the
    least of its vectors; vectors of fewer dimensions end in zeros.
    """
    shards = blocks(usable(vectors, id_col, vector_col), BLOCK_ROWS).mapInPandas(
        _approximate, BLOCK + ", cells binary, low binary, step binary")
    return search_blocks(shards, usable(queries, id_col, vector_col), _search(k), k, "long")

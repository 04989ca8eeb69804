"""Vectors compressed to one byte for each part, with codebooks learned by a walk through tries.

Components become whole numbers and vectors are cut into consecutive parts. Each
part position has a codebook. To assign parts to their nearest entries, the distinct
parts are taken as a trie of their components: the distances from a common beginning
to all entries are summed once and carried down, and the leaves pick the least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natscope.llm.tables import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
UNITS = 1024  # whole numbers in 1.0
LEAVES = 512  # a subtree of up to so many is walked level by level, all its nodes of a level at once
_LARGE = 1 << 24  # squares of larger numbers are summed without a bound on their size
_LONG = (1 << 63) - 1


def _distances(parts: np.ndarray, entries: np.ndarray, depth: int, above: np.ndarray) -> np.ndarray:
    """Distances of sorted parts to all entries; ``above`` holds those of the ``depth`` components they share."""
    branch = np.zeros(len(parts), np.int64)  # of the level above, for each part
    starts = np.zeros(len(parts), bool)
    starts[0] = True
    above = above[None]
    for d in range(depth, parts.shape[1]):
        starts[1:] |= parts[1:, d] != parts[:-1, d]
        first = np.flatnonzero(starts)
        above = above[branch[first]] + (parts[first, d, None] - entries[:, d]) ** 2
        branch = np.cumsum(starts) - 1
    return above[branch]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the lower index.

    ``parts`` are distinct and in lexicographic order, and so the leaves of their trie from left to right.
    """
    if any((x > _LARGE).any() or (x < -_LARGE).any() for x in (parts, entries)):
        parts, entries = parts.astype(object), entries.astype(object)
    chosen, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), parts.dtype)
    subtrees = [(0, len(parts), 0, np.zeros(len(entries), parts.dtype))] if len(parts) else []
    while subtrees:
        low, high, depth, above = subtrees.pop()
        inside = parts[low:high]
        if high - low <= LEAVES or depth == parts.shape[1]:
            found = _distances(inside, entries, depth, above)
            chosen[low:high] = found.argmin(1)
            distance[low:high] = found.min(1)
            continue
        cuts = [0, *np.flatnonzero(inside[1:, depth] != inside[:-1, depth]) + 1, high - low]
        subtrees += [(low + a, low + b, depth + 1, above + (inside[a, depth] - entries[:, depth]) ** 2)
                     for a, b in reversed(list(zip(cuts, cuts[1:])))]
    return chosen, distance


def _part_sums(codebooks: np.ndarray):
    """For each entry, how many parts are nearest to it and their sum, from the distinct parts of a task."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros(codebooks.shape[:2], object), np.zeros(codebooks.shape, object)
        for frame in frames:
            for position, rows in frame.groupby("position"):
                parts, weight = np.array(rows.part.tolist(), np.int64), rows.weight.to_numpy(object)
                chosen, _ = nearest_entries(parts, codebooks[position])
                order = np.argsort(chosen, kind="stable")
                used, first = np.unique(chosen[order], return_index=True)
                count[position, used] += np.add.reduceat(weight[order], first)
                total[position, used] += np.add.reduceat((parts * weight[:, None])[order], first)
        position, entry = np.nonzero(count)
        yield pd.DataFrame({"position": position, "entry": entry, "weight": count[position, entry].astype(np.int64),
                            "total": [[Decimal(int(x)) for x in row] for row in total[position, entry]]})

    return run


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``(units array<long>, row struct)`` of the rows whose vector has finite components only."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where((F.size(vector) > 0) & finite)
            .select(F.transform(vector, lambda x: F.floor(x * UNITS)).alias("units"), F.struct("*").alias("row")))


def _cut(width: int):
    """Columns with the parts of ``units``, each of ``width`` numbers."""
    padded = F.concat("units", F.array_repeat(F.lit(0).cast("long"), F.lit(PARTS * width) - F.size("units")))
    return [F.slice(padded, p * width + 1, width) for p in range(PARTS)]


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks as an array of ``(part, entry, component)``; with no usable row, an array without entries.

    They start as the parts of the rows with the smallest ids (nulls last, then by
    vector) and are moved :data:`ROUNDS` times to the mean of their parts, rounded
    down. Only the codebooks themselves come to the driver.
    """
    rows = _usable(vectors, vector_col)
    width = -(-(rows.agg(F.max(F.size("units"))).first()[0] or 0) // PARTS)
    if not width:
        return np.zeros((PARTS, 0, 0), np.int64)
    cut = rows.select(F.col(f"row.{id_col}").alias("id"), F.array(*_cut(width)).alias("parts"))
    first = cut.orderBy(F.col("id").asc_nulls_last(), "parts").limit(ENTRIES).collect()
    codebooks = np.array([r.parts for r in first], np.int64).transpose(1, 0, 2)
    # Equal parts are counted before the shuffle, however many rows share one.
    distinct = stored(cut.select(F.posexplode("parts").alias("position", "part"))
                      .groupBy("position", "part").agg(F.count(F.lit(1)).alias("weight"))
                      .sortWithinPartitions("position", "part"), "vector-parts")
    for _ in range(ROUNDS):
        sums = distinct.mapInPandas(_part_sums(codebooks), "position int, entry int, weight long, total array<decimal(38,0)>")
        sums = sums.groupBy("position", "entry").agg(
            F.sum("weight").alias("weight"), F.array(*(F.sum(F.col("total")[d]) for d in range(width))).alias("total"))
        codebooks = codebooks.copy()
        for r in sums.collect():  # a row for each entry
            codebooks[r.position, r.entry] = [int(x) // r.weight for x in r.total]
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``row, code, error`` for every row whose vector has finite components only.

    ``row`` holds all columns of the input, so none can clash. ``code`` is one byte
    for each part, and ``error`` the squared distance to what the code stands for, at
    most the largest long. Null and empty vectors, and those with a null or
    non-finite component, are left out; vectors of fewer dimensions end in zeros.
    """
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes, error = np.zeros((len(frame), PARTS), np.uint8), np.zeros(len(frame), object)
            for p in range(PARTS):
                parts, which = np.unique(np.array(frame[f"part{p}"].tolist(), np.int64), axis=0, return_inverse=True)
                chosen, distance = nearest_entries(parts, codebooks[p])
                codes[:, p], error = chosen[which], error + distance[which]
            yield pd.DataFrame({"code": [c.tobytes() for c in codes], "error": [min(e, _LONG) for e in error]}).join(
                frame[["row"]].reset_index(drop=True))

    rows = _usable(vectors, vector_col)
    kind = rows.schema["row"].dataType.simpleString()
    parts = [c.alias(f"part{p}") for p, c in enumerate(_cut(codebooks.shape[2]))]
    return rows.select("row", *parts).mapInPandas(assign, f"code binary, error long, row {kind}").select("row", "code", "error")

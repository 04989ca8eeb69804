"""Vectors in blocks: many rows of a table as one row that holds a numpy matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.llm.tables import stored

BLOCK = "ids binary, width int, vectors binary"


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id long, vector array<double>)`` of rows with an id and a vector of finite numbers only.

    A repeated id counts once, with the least of its vectors. Other columns are dropped.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite)
            .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector).alias("vector")))


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` vectors, dealt evenly, with the columns of :data:`BLOCK`."""

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if held:
            frame = pd.concat(held).sort_values("id")
            width = int(frame.vector.str.len().max())
            vectors = np.zeros((len(frame), width))
            for i, v in enumerate(frame.vector):  # a shorter vector ends in zeros
                vectors[i, : len(v)] = v
            yield pd.DataFrame({"ids": [frame.id.to_numpy(np.int64).tobytes()], "width": [width], "vectors": [vectors.tobytes()]})

    return rows.repartition(max(1, -(-rows.count() // size))).mapInPandas(gather, BLOCK)


def matrix(row) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of a block."""
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors).reshape(-1, row.width)


def fit_width(vectors: np.ndarray, width: int) -> np.ndarray:
    """``vectors`` cut or filled with zeros to ``width``: what an inner product with that many needs."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def search_blocks(shards: DataFrame, queries: DataFrame, search: Callable, k: int, score_type: str,
                  query_rows: int = 2048) -> DataFrame:
    """The ``k`` best of all shards for each query: ``query_id, rank, vec_id, score``.

    ``shards`` are rows that ``search(shard, ids, vectors)`` can look into; it returns
    arrays of query ids, found ids and scores. Queries travel in blocks, and each
    pair of a shard and a block is one unit of work. Ties go to the smaller id.
    """
    shards = stored(shards.withColumn("shard", F.spark_partition_id()), "shards")
    last = shards.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    asked = blocks(queries, query_rows).select(*(F.col(c).alias("query_" + c) for c in ("ids", "width", "vectors")))
    # The hint keeps Spark from sending the copies of the queries through the driver: it expects one copy, not one per shard.
    pairs = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last)))).hint("merge").join(shards, "shard")

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = np.frombuffer(row.query_ids, np.int64)
                vectors = np.frombuffer(row.query_vectors).reshape(-1, row.query_width)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), search(row, ids, vectors))))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(look, f"query_id long, vec_id long, score {score_type}")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_rows(queries: np.ndarray, found: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Flatten ``(query, candidate)`` tables, best first with ties to the smaller id, to ``k`` a query; id -1 is no candidate."""
    order = np.lexsort((found, -scores, found < 0))[:, :k]
    found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
    real = found >= 0
    return np.repeat(queries, real.sum(1)), found[real], scores[real]

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge in ``(a, b)``; root: the least node it can reach.

    Alternates the large-star and small-star steps: each node hands its
    neighbours to the least node it knows, first the larger ones, then the
    smaller ones. The number of rounds grows with the logarithm of the longest
    path. No edge list is ever gathered in the driver.
    """
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    stars = stored(edges.where("a <> b").select(hi, lo).distinct(), "edges")
    seen = _fingerprint(stars)
    while True:
        around = Window.partitionBy("node")
        both = stars.selectExpr("hi AS node", "lo AS other").unionAll(stars.selectExpr("lo AS node", "hi AS other"))
        large = (both.withColumn("least", F.least("node", F.min("other").over(around)))
                 .where("other > node").selectExpr("other AS node", "least AS other").distinct())
        small = large.withColumn("least", F.min("other").over(around))
        linked = F.explode(F.array(F.struct(F.col("node").alias("hi"), F.col("least").alias("lo")),
                                   F.struct(F.col("other").alias("hi"), F.col("least").alias("lo"))))
        stars = stored(small.select(linked.alias("e")).select("e.*").where("hi <> lo").distinct(), "edges")
        before, seen = seen, _fingerprint(stars)
        if before == seen:
            break
    return stars.selectExpr("hi AS node", "lo AS root").unionAll(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

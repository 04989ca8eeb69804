"""Busiest destinations and subscribers per public address for any span of hours, from saved summaries.

Each hour of flows is summed up once: a frequent-items sketch of its public
destinations, and for each public address a HyperLogLog sketch of its subscribers.
Sketches of any hours can be merged, so a report on a span reads a few small rows for
each hour and no flow. Late flows are summed up in a batch of their own, which counts
for the same hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.functions.ipv4 import decode_ipv4
from natscope.operators.enrich import is_non_public

# A sketch of 10,000 tracked addresses takes at most about 250 KB, and its counts are off by at most
# 0.022% of all flows: 2.2% of a destination with one flow in a hundred.
TRACKED = 10_000
# Destinations with at least this share of the flows are listed. Halfway between 0.9% and 1%, so
# that the error of a count neither hides one of 1% nor lists one of 0.9%.
LISTED_SHARE = 0.0095
# 2^14 registers of a byte: 16 KB at most, with a standard error of 0.8%.
REGISTERS_LOG2 = 14


def save_summaries(flows: DataFrame, root: str, batch: str) -> None:
    """Sum up ``flows`` by the hour of ``ts`` under ``root``; saving a batch again replaces it."""
    hour = F.date_trunc("hour", "ts").alias("hour")
    public = F.when(~is_non_public(F.col("dst_ip")), F.col("dst_ip"))
    destinations = flows.select(hour, public.alias("ip")).where("ip IS NOT NULL").groupBy("hour").agg(
        F.count(F.lit(1)).alias("flows"), F.expr(f"approx_top_k_accumulate(ip, {TRACKED})").alias("busiest"))
    subscribers = flows.where("nat_ip_pub IS NOT NULL").groupBy(hour, F.col("nat_ip_pub").alias("ip")).agg(
        F.hll_sketch_agg("src_ip_priv", REGISTERS_LOG2).alias("subscribers"))
    for name, summary in (("destinations", destinations), ("subscribers", subscribers)):
        summary.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/batch={batch}")


def span_report(spark: SparkSession, root: str, start: dt.datetime | None = None,
                end: dt.datetime | None = None) -> DataFrame:
    """``section, ip, estimate`` for the flows from ``start`` up to, not including, ``end``.

    Section ``destinations`` lists the public destinations with about 1% of the flows or
    more, and their flows. Section ``subscribers`` has every public address and the
    number of subscribers behind it. Estimates are within 5%. Both times must be full hours.
    """
    for time in filter(None, (start, end)):
        if time.minute or time.second or time.microsecond:
            raise ValueError(f"{time} is not a full hour")

    def saved(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{root.rstrip('/')}/{name}")
        rows = rows if start is None else rows.where(F.col("hour") >= F.lit(start))
        return rows if end is None else rows.where(F.col("hour") < F.lit(end))

    most = int(1 / LISTED_SHARE) + 10  # more can't have that share
    merged = saved("destinations").groupBy(F.lit("destinations").alias("section")).agg(  # no row for an empty span
        F.sum("flows").alias("flows"), F.expr(f"approx_top_k_combine(busiest, {TRACKED})").alias("busiest"))
    destinations = merged.select("section", "flows", F.expr(f"inline(approx_top_k_estimate(busiest, {most}))")).where(
        F.col("count") >= F.col("flows") * LISTED_SHARE)
    subscribers = saved("subscribers").groupBy("ip").agg(F.hll_sketch_estimate(F.hll_union_agg("subscribers")).alias("count"))
    return destinations.select("section", decode_ipv4(F.col("item")).alias("ip"),
                               F.col("count").cast("double").alias("estimate")).unionAll(
        subscribers.select(F.lit("subscribers"), decode_ipv4(F.col("ip")), F.col("count").cast("double")))

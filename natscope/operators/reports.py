"""Daily traffic reports over the flow store.

Each single-day report prunes the store to one ``log_date`` partition, counts
with a partial (map-side) hash aggregate and keeps the top rows with
``orderBy().limit()``. :func:`daily_report` produces all five sections for a
range of days from one scan: every row is expanded into its five section keys,
counted once, and ranked with ``row_number`` per (day, section), which Spark
turns into a per-partition top-k before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natscope.functions.ipv4 import decode_ipv4
from natscope.functions.timeutil import local_hour
from natscope.operators.enrich import (
    DEFAULT_LABELS,
    AsnLabels,
    asn_lookup,
    is_non_public,
    public_destinations,
    validated_catalogue,
)

TOP_K = 10


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def _one_day(flows: DataFrame, d) -> DataFrame:
    return flows.where(F.col("log_date") == F.lit(_as_date(d)))


def _ranked_top(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Top ``k`` rows by count, ties broken by the key ascending, with ``rank``."""
    order = [F.col("count").desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_protocols(flows: DataFrame, d, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent protocols of day ``d`` (names as stored, case kept)."""
    counts = _one_day(flows, d).groupBy(F.col("protocol").alias("name")).count()
    return _ranked_top(counts, "name", k).select("rank", "name", "count")


def top_interfaces(flows: DataFrame, d, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent inbound interfaces of day ``d``."""
    counts = _one_day(flows, d).groupBy(F.col("interface_in").alias("name")).count()
    return _ranked_top(counts, "name", k).select("rank", "name", "count")


def top_nat_ips(flows: DataFrame, d, k: int = TOP_K) -> DataFrame:
    """The ``k`` public NAT addresses used most on day ``d``; ties by address number."""
    day = _one_day(flows, d).where(F.col("nat_ip_pub").isNotNull())
    counts = day.groupBy(F.col("nat_ip_pub").alias("ip_num")).count()
    return _ranked_top(counts, "ip_num", k).select(
        "rank", decode_ipv4(F.col("ip_num")).alias("ip"), "count"
    )


def hourly_timeline(flows: DataFrame, d, tz: str = "UTC") -> DataFrame:
    """Flows of day ``d`` per hour of ``ts`` in ``tz``, labelled ``HH:00``, ascending.

    Hours without rows are absent. Rows filed under ``d`` but stamped on the
    previous day fall in their own (late) hour.
    """
    counts = _one_day(flows, d).groupBy(local_hour(F.col("ts"), tz).alias("h")).count()
    return counts.orderBy("h").select(
        F.format_string("%02d:00", F.col("h")).alias("hour"), "count"
    )


def top_destinations(flows: DataFrame, asn_ranges: DataFrame, d, k: int = TOP_K,
                     labels: AsnLabels = DEFAULT_LABELS) -> DataFrame:
    """The ``k`` busiest public destinations of day ``d``, enriched after the cut.

    Enrichment joins only the ``k`` chosen addresses, so it never changes which
    addresses are chosen and costs nothing at scale.
    """
    counts = public_destinations(_one_day(flows, d)).groupBy(F.col("dst_ip").alias("ip_num")).count()
    top = _ranked_top(counts, "ip_num", k)
    enriched = asn_lookup(top, validated_catalogue(asn_ranges), "ip_num", labels)
    return enriched.select(
        "rank", decode_ipv4(F.col("ip_num")).alias("ip"), "count", "asn", "org", "country"
    ).orderBy("rank")


SECTIONS = ("protocols", "interfaces", "timeline", "nat_ips", "destinations")


def daily_report(flows: DataFrame, asn_ranges: DataFrame, start_date, end_date,
                 tz: str = "UTC", k: int = TOP_K, labels: AsnLabels = DEFAULT_LABELS) -> DataFrame:
    """All five report sections for every stored day in ``[start_date, end_date]``.

    One row per section entry: (log_date, section, rank, key, count, asn, org,
    country); the timeline is ordered by hour and not cut; the enrichment
    columns are filled for destinations only.
    """
    days = flows.where(F.col("log_date").between(F.lit(_as_date(start_date)), F.lit(_as_date(end_date))))
    null_num = F.lit(None).cast("long")
    null_str = F.lit(None).cast("string")

    def entry(section: str, num: Column, text: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), num.alias("knum"), text.alias("kstr"))

    entries = F.array(
        entry("protocols", null_num, F.col("protocol")),
        entry("interfaces", null_num, F.col("interface_in")),
        entry("timeline", local_hour(F.col("ts"), tz).cast("long"), null_str),
        F.when(F.col("nat_ip_pub").isNotNull(), entry("nat_ips", F.col("nat_ip_pub"), null_str)),
        F.when(~is_non_public(F.col("dst_ip")), entry("destinations", F.col("dst_ip"), null_str)),
    )
    expanded = days.select(
        "log_date", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")
    ).select("log_date", "e.section", "e.knum", "e.kstr")
    counts = expanded.groupBy("log_date", "section", "knum", "kstr").count()

    # One ranking for all sections: hours in order, the others by count. No section
    # needs more than its 24 hours or k rows, so Spark cuts before it shuffles.
    is_timeline, is_destination = F.col("section") == "timeline", F.col("section") == "destinations"
    order = [F.when(~is_timeline, F.col("count")).desc(), F.col("knum").asc_nulls_last(), F.col("kstr").asc_nulls_last()]
    ranked = (
        counts.withColumn("rank", F.row_number().over(Window.partitionBy("log_date", "section").orderBy(*order)))
        .where(F.col("rank") <= max(k, 24))
        .where(is_timeline | (F.col("rank") <= k))
        .withColumn("destination", F.when(is_destination, F.col("knum")))
    )
    key = (
        F.when(is_timeline, F.format_string("%02d:00", F.col("knum")))
        .when(F.col("knum").isNotNull(), decode_ipv4(F.col("knum")))
        .otherwise(F.col("kstr"))
    )
    # Only these few rows are looked up in the catalogue.
    looked_up = asn_lookup(ranked, validated_catalogue(asn_ranges), "destination", labels)
    return looked_up.select(
        "log_date", "section", F.col("rank").cast("int").alias("rank"), key.alias("key"), "count",
        *[F.when(is_destination, F.col(c)).alias(c) for c in ("asn", "org", "country")],
    )

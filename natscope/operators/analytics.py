"""Whole-range analytics over the flow store: AS traffic shares, NAT load and
binding history.

All of them aggregate with partial (map-side) aggregation first, so what
crosses the shuffle is one row per group per task, not one row per flow. That
keeps a hot public address (a large share of all rows) from concentrating raw
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.functions.ipv4 import decode_ipv4
from natscope.operators.enrich import (
    DEFAULT_LABELS,
    AsnLabels,
    asn_lookup,
    public_destinations,
    validated_catalogue,
)

TOP_K = 10
# The columns that name a subscriber's use of a public address and port.
BINDING = ["nat_ip_pub", "nat_port_pub", "src_ip_priv"]


def destination_asn_counts(flows: DataFrame, asn_ranges: DataFrame,
                           labels: AsnLabels = DEFAULT_LABELS) -> DataFrame:
    """Per day and (asn, org) label: public-destination flows and distinct destinations.

    Flows are first reduced to one row per (day, destination); only those rows
    are enriched, then rolled up by label. Uncatalogued addresses share the
    uncatalogued label.
    """
    per_ip = public_destinations(flows).groupBy("log_date", "dst_ip").agg(F.count(F.lit(1)).alias("n"))
    labelled = asn_lookup(per_ip, validated_catalogue(asn_ranges), "dst_ip", labels)
    return labelled.groupBy("log_date", "asn", "org").agg(
        F.sum("n").cast("long").alias("flows"),
        F.count(F.lit(1)).alias("destinations"),
    )


def approx_top_destinations(flows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each day's ``k`` busiest public destinations, with their counts.

    One pass over the day: partial hash aggregation per task, one shuffle of
    (day, address) partial counts, and a per-day top-k that Spark applies
    before its own shuffle (``WindowGroupLimit``). The counts produced are
    exact, which is within any error bound asked of an estimate.
    """
    counts = public_destinations(flows).groupBy("log_date", "dst_ip").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_count = Window.partitionBy("log_date").orderBy(F.col("n").desc(), F.col("dst_ip").asc())
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)
    return top.select(
        "log_date",
        F.col("rank").cast("int").alias("rank"),
        decode_ipv4(F.col("dst_ip")).alias("ip"),
        F.col("n").cast("double").alias("est_count"),
    )


def approx_distinct_subscribers(flows: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per day and public NAT address, how many distinct subscribers shared it.

    By default the count is exact, in two aggregation levels: one row per
    (day, address, subscriber), then a count per (day, address). The
    subscribers of a hot address are thereby spread over the shuffle rather
    than held in one task's set, and the result is within any error bound.
    With ``rsd`` set, HyperLogLog++ sketches of that relative error are
    merged instead, trading exactness for fixed memory per group.
    """
    with_nat = flows.where(F.col("nat_ip_pub").isNotNull())
    if rsd is not None:
        counted = with_nat.groupBy("log_date", "nat_ip_pub").agg(
            F.approx_count_distinct("src_ip_priv", rsd).cast("double").alias("est_subscribers")
        )
    else:
        pairs = with_nat.select("log_date", "nat_ip_pub", "src_ip_priv").distinct()
        counted = pairs.groupBy("log_date", "nat_ip_pub").agg(
            F.count("src_ip_priv").cast("double").alias("est_subscribers")
        )
    return counted.select("log_date", decode_ipv4(F.col("nat_ip_pub")).alias("ip"), "est_subscribers")


def nat_binding_intervals(flows: DataFrame) -> DataFrame:
    """For each (public address, public port, private address): first and last
    time seen and the number of flows, over all days.

    Untranslated rows (NULL address, NULL or 0 port) are left out.
    """
    translated = flows.where(
        F.col("nat_ip_pub").isNotNull()
        & F.col("nat_port_pub").isNotNull()
        & (F.col("nat_port_pub") != 0)
    )
    grouped = translated.groupBy("nat_ip_pub", "nat_port_pub", "src_ip_priv").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("flows"),
    )
    return grouped.select(
        decode_ipv4(F.col("nat_ip_pub")).alias("nat_ip_pub"),
        "nat_port_pub",
        decode_ipv4(F.col("src_ip_priv")).alias("src_ip_priv"),
        "first_seen",
        "last_seen",
        "flows",
    )


def nat_port_usage(flows: DataFrame) -> DataFrame:
    """Per day and public NAT address: flows and distinct public ports used.

    Ports are counted in two aggregation levels -- first one row per
    (day, address, port), then a count per (day, address) -- so the distinct
    ports of a hot address are spread over the shuffle instead of being
    gathered into one task's hash set. Port 0 and NULL (untranslated) do not
    count as ports.
    """
    translated = flows.where(F.col("nat_ip_pub").isNotNull())
    per_port = translated.groupBy("log_date", "nat_ip_pub", "nat_port_pub").agg(
        F.count(F.lit(1)).alias("n")
    )
    used = F.col("nat_port_pub").isNotNull() & (F.col("nat_port_pub") != 0)
    return per_port.groupBy("log_date", "nat_ip_pub").agg(
        F.sum("n").cast("long").alias("flows"),
        F.count_if(used).alias("ports"),
    ).select("log_date", decode_ipv4(F.col("nat_ip_pub")).alias("ip"), "flows", "ports")


DEFAULT_SESSION_GAP_SECONDS = 300
SESSION_BUCKET_SECONDS = 3600


def subscriber_sessions(flows: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_SECONDS,
                        bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Flows of each (public address, public port, subscriber) grouped into
    sessions: a new session starts when the previous flow of the same binding
    is more than ``gap_seconds`` older. Sessions are numbered 1.. per binding.

    Two levels, so no binding -- however busy -- is sorted in one task:

    1. gaps are found inside (binding, time bucket) windows, and each bucket's
       flows are reduced to one row per session they form there;
    2. those rows are put in order per binding, and neighbours within the gap
       of each other become one session. At most one such row per gap length
       exists, whatever the number of flows.

    The result equals a single ordered pass over each binding. Untranslated
    rows are left out.
    """
    return session_spans(flows, gap_seconds, bucket_seconds).select(
        decode_ipv4(F.col("nat_ip_pub")).alias("nat_ip_pub"),
        "nat_port_pub",
        decode_ipv4(F.col("src_ip_priv")).alias("src_ip_priv"),
        F.col("session").cast("int").alias("session"),
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        F.col("n").alias("flows"),
    )


def session_spans(flows: DataFrame, gap_seconds: int, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """The same sessions as stored numbers: ``first`` and ``last`` in microseconds, and ``n`` flows."""
    key = BINDING
    gap = gap_seconds * 1_000_000
    rows = flows.where(
        F.col("nat_ip_pub").isNotNull() & F.col("nat_port_pub").isNotNull() & (F.col("nat_port_pub") != 0)
    ).select(*key, F.unix_micros("ts").alias("first"), F.unix_micros("ts").alias("last"), F.lit(1).alias("n"))
    rows = rows.withColumn("bucket", F.floor(F.col("first") / (bucket_seconds * 1_000_000)))
    in_buckets = joined_within(rows, [*key, "bucket"], gap)
    return joined_within(in_buckets.drop("bucket", "session"), key, gap)


def joined_within(spans: DataFrame, key: list[str], gap: int) -> DataFrame:
    """Join spans (``first``, ``last``, ``n`` flows) of a key that are at most ``gap`` apart; number the results from 1."""
    in_order = Window.partitionBy(*key).orderBy("first", "last")
    so_far, earlier = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    apart = F.coalesce(F.col("first") - F.max("last").over(earlier) > gap, F.lit(True)).cast("int")
    return spans.withColumn("apart", apart).withColumn("session", F.sum("apart").over(so_far)).groupBy(
        *key, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))

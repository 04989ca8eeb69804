"""Gaps and anomalies: where logs are missing, and hours with unusual traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.functions.text import WHITESPACE_CLASS as WS
from natscope.functions.timeutil import MICROS_PER_HOUR, hour_start, local_hour, with_resolved_time
from natscope.operators.parsing import TIME_PATTERN, fence, raw_log_scan

DEFAULT_MIN_GAP_SECONDS = 3600
DEFAULT_THRESHOLD = 3.5
# Brings the median distance from the median to the scale of a standard deviation.
MAD_SCALE = 0.6745

_TIME_AND_ROUTER = rf"{TIME_PATTERN}(?:{WS}+([^{WS[1:-1]}]+))?"


def router_log_gaps(raw: DataFrame, min_gap_seconds: int = DEFAULT_MIN_GAP_SECONDS, tz: str = "UTC") -> DataFrame:
    """``router, gap_start, gap_end, seconds``: silences longer than ``min_gap_seconds``.

    The period runs from the first to the last landing of any line, and silence at
    either end of it counts. A line's router is the word after its first syslog
    time. Lines without a valid time or a router are ignored, whatever else
    they hold counts; times outside the period (skewed clocks) only show that the
    router exists.

    No silence fits into a time slot as long as the shortest one, so each router
    is first reduced to the first and last time of every slot. What is then
    ordered in one task grows with the period, not with the router's lines.
    """
    bounds = raw.agg(F.unix_micros(F.min("landed_at")), F.unix_micros(F.max("landed_at"))).first()
    start, end = (F.lit(x).cast("long") for x in bounds)
    shortest = min_gap_seconds * 1_000_000
    lines = fence(raw_log_scan(raw), [
        F.regexp_extract("value", _TIME_AND_ROUTER, 1).alias("time"),
        F.regexp_extract("value", _TIME_AND_ROUTER, 2).alias("router"), "landed_at"]).where("router <> ''")
    timed = with_resolved_time(lines, "time", "landed_at", "ts", tz).where(F.col("ts").isNotNull())
    at = F.unix_micros("ts")
    # The period's start is an instant of every router, so it can stand for times outside.
    instants = timed.select("router", F.when(at.between(start, end), at).otherwise(start).alias("at"))
    slots = instants.groupBy("router", F.floor((F.col("at") - start) / shortest).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))

    in_order = Window.partitionBy("router").orderBy("slot")
    silences = (
        slots.withColumn("before", F.coalesce(F.lag("last").over(in_order), start))
        .withColumn("after", F.coalesce(F.lead("first").over(in_order), end))
        .select("router", F.explode(F.array(
            F.struct(F.col("before").alias("since"), F.col("first").alias("until")),
            F.struct(F.col("last").alias("since"), F.col("after").alias("until")))).alias("gap"))
        .distinct()  # the silence between two slots was seen from both
    )
    return silences.where(F.col("gap.until") - F.col("gap.since") > shortest).select(
        "router",
        F.timestamp_micros("gap.since").alias("gap_start"),
        F.timestamp_micros("gap.until").alias("gap_end"),
        F.floor((F.col("gap.until") - F.col("gap.since")) / 1_000_000).alias("seconds"),
    )


def traffic_anomalies(flows: DataFrame, threshold: float = DEFAULT_THRESHOLD, tz: str = "UTC") -> DataFrame:
    """Every clock hour from the first flow to the last, compared with the same hour of other days.

    ``expected`` is the median of the flows in hours with that hour of day, and
    ``spread`` the median distance from it. An hour is ``high`` or ``low`` if its
    ``score``, the scaled distance in spreads, passes ``threshold``; where
    the hours don't spread at all, any difference counts. Medians are not moved by
    the outages and floods that this looks for.

    After the first aggregation there is one row per hour, however many flows.
    """
    counted = flows.where(F.col("ts").isNotNull()).groupBy(
        F.unix_micros(hour_start(F.col("ts"), tz)).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    every = counted.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).where("lo IS NOT NULL").select(
        F.explode(F.sequence("lo", "hi", F.lit(MICROS_PER_HOUR).cast("long"))).alias("hour"))
    hours = every.join(counted, "hour", "left").select(
        F.timestamp_micros("hour").alias("hour_start"), F.coalesce("n", F.lit(0)).cast("long").alias("flows"))

    alike = Window.partitionBy("hour_of_day")
    compared = (
        hours.withColumn("hour_of_day", local_hour(F.col("hour_start"), tz))
        .withColumn("expected", F.median("flows").over(alike))
        .withColumn("spread", F.median(F.abs(F.col("flows") - F.col("expected"))).over(alike))
    )
    apart = F.col("flows") - F.col("expected")
    scored = compared.withColumn("score", F.lit(MAD_SCALE) * apart / F.nullif("spread", F.lit(0.0)))
    high = F.coalesce(F.col("score") > threshold, apart > 0)
    low = F.coalesce(F.col("score") < -threshold, apart < 0)
    verdict = F.when(high, "high").when(low, "low").otherwise("normal")
    return scored.select("hour_start", "flows", "expected", "spread", "score", verdict.alias("verdict"))

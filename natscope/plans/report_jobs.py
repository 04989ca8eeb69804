"""Packaged report jobs: daily charts, enrichment, dashboard and status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natscope.functions.timeutil import local_date
from natscope.operators import analytics, enrich, monitoring, reports, span_summaries
from natscope.operators.search import day_window, instant_literal
from natscope.plans.defaults import (
    AS_OF,
    RANGE_END,
    RANGE_START,
    REPORT_DAY,
    TZ,
    Tables,
    summary_days,
)
from natscope.plans.ingest import ingest_stats as ingest_stats_op
from natscope.session import work_dir
from natscope.sources.store import FlowStore

COUNTER_COLUMNS = ("lines_processed", "lines_inserted", "lines_filtered", "lines_failed")


def top_protocols(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The ten most frequent protocols of one stored day."""
    return reports.top_protocols(Tables(spark, tables_dir).flow_records, day)


def top_interfaces(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The ten most frequent inbound interfaces of one stored day."""
    return reports.top_interfaces(Tables(spark, tables_dir).flow_records, day)


def top_nat_ips(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The ten public NAT addresses used most on one stored day."""
    return reports.top_nat_ips(Tables(spark, tables_dir).flow_records, day)


def hourly_timeline(spark: SparkSession, tables_dir: str, day=REPORT_DAY, tz: str = TZ) -> DataFrame:
    """Flows of one stored day per hour, labelled HH:00."""
    return reports.hourly_timeline(Tables(spark, tables_dir).flow_records, day, tz)


def top_destinations(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The ten busiest public destinations of one day, with AS labels."""
    t = Tables(spark, tables_dir)
    return reports.top_destinations(t.flow_records, t.asn_ranges, day)


def daily_report(spark: SparkSession, tables_dir: str, start_date=RANGE_START,
                 end_date=RANGE_END, tz: str = TZ) -> DataFrame:
    """All five report sections for every stored day of a range, in one job."""
    t = Tables(spark, tables_dir)
    return reports.daily_report(t.flow_records, t.asn_ranges, start_date, end_date, tz)


def public_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows whose destination is not private, loopback or zero."""
    return enrich.public_destinations(Tables(spark, tables_dir).flow_records)


def asn_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AS number, organisation, country and source of every destination address."""
    t = Tables(spark, tables_dir)
    return enrich.asn_enrich(t.flow_records, t.asn_ranges)


def destination_asn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and AS label: public-destination flows and distinct destinations."""
    t = Tables(spark, tables_dir)
    return analytics.destination_asn_counts(t.flow_records, t.asn_ranges)


def approx_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten busiest public destinations."""
    return analytics.approx_top_destinations(Tables(spark, tables_dir).flow_records)


def approx_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and public NAT address: distinct subscribers sharing it."""
    return analytics.approx_distinct_subscribers(Tables(spark, tables_dir).flow_records)


def span_report(spark: SparkSession, tables_dir: str, start: dt.datetime | None = None,
                end: dt.datetime | None = None) -> DataFrame:
    """Busiest destinations and subscribers per public address of a span of hours, from hourly summaries saved first."""
    root = work_dir(spark, "summaries")
    span_summaries.save_summaries(Tables(spark, tables_dir).flow_records, root, "all")
    return span_summaries.span_report(spark, root, start, end)


def nat_binding_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each public address and port: which subscribers used it, first and last seen."""
    return analytics.nat_binding_intervals(Tables(spark, tables_dir).flow_records)


def nat_port_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and public NAT address: flows and distinct public ports used."""
    return analytics.nat_port_usage(Tables(spark, tables_dir).flow_records)


def subscriber_sessions(spark: SparkSession, tables_dir: str,
                        gap_seconds: int = analytics.DEFAULT_SESSION_GAP_SECONDS) -> DataFrame:
    """Flows of each public address, port and subscriber grouped into sessions."""
    return analytics.subscriber_sessions(Tables(spark, tables_dir).flow_records, gap_seconds)


def traffic_anomalies(spark: SparkSession, tables_dir: str, threshold: float = monitoring.DEFAULT_THRESHOLD,
                      tz: str = TZ) -> DataFrame:
    """Hours with unusually many or few flows for their time of day."""
    return monitoring.traffic_anomalies(Tables(spark, tables_dir).flow_records, threshold, tz)


# ------------------------------------------------------------ summaries

def available_dates(flows: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct stored days, newest first, ranked; optionally only the first ``limit``."""
    days = flows.select("log_date").distinct()
    order = F.col("log_date").desc()
    if limit is not None:
        days = days.orderBy(order).limit(limit)
    # One row per stored day (a few hundred per year) reaches this window.
    return days.withColumn("rank", F.row_number().over(Window.orderBy(order)))


def available_dates_job(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Stored days, newest first, ranked."""
    return available_dates(Tables(spark, tables_dir).flow_records, limit)


def counters_for_days(raw: DataFrame, days, tz: str = TZ) -> DataFrame:
    """Exact ingest counters of the given landing days, computed from raw lines.

    Only lines that landed on those days are classified: a ``landed_at`` range
    (pushed into the scan) selects them before the costly parse. A production
    dashboard reads the counters the ingest saved instead.
    """
    days = sorted(set(days))
    if not days:
        return ingest_stats_op(raw.where(F.lit(False)), tz=tz)
    first, last = day_window(days[0], tz)[0], day_window(days[-1], tz)[1]
    near = raw.where(F.col("landed_at").between(instant_literal(first),
                                                instant_literal(last + dt.timedelta(seconds=1))))
    wanted = near.where(local_date(F.col("landed_at"), tz).isin([F.lit(d) for d in days]))
    return ingest_stats_op(wanted, tz=tz)


def daily_summary(store: FlowStore, counters: DataFrame, days) -> DataFrame:
    """One row per requested day: exists, stored rows, stored MiB and ingest counters.

    A day's size is that of its own files. ``counters`` holds per-day ingest counters
    (``ingest_date`` and the four line counts): the ingest's saved counter totals, or
    :func:`counters_for_days` over raw lines.
    """
    days = sorted(set(days))
    wanted = store.spark.createDataFrame([(d,) for d in days], "day DATE")
    counts = (store.read().where(F.col("log_date").isin([F.lit(d) for d in days])).groupBy("log_date")
              .agg(F.count(F.lit(1)).alias("total_logs")))
    joined = (
        wanted.join(counts, wanted.day == counts.log_date, "left").drop("log_date")
        .join(store.day_sizes(days).withColumnRenamed("log_date", "size_day"), F.col("day") == F.col("size_day"), "left")
        .join(counters, F.col("day") == F.col("ingest_date"), "left")
    )
    exists, zero = F.col("total_logs").isNotNull(), F.lit(0).cast("long")
    size = F.when(exists, F.bround(F.col("bytes") / (1024 * 1024), 2))
    return joined.select(
        "day", exists.alias("exists"), F.coalesce(F.col("total_logs"), zero).alias("total_logs"),
        F.coalesce(size, F.lit(0.0)).cast("double").alias("size_mb"),
        *(F.coalesce(F.col(c), zero).alias(c) for c in COUNTER_COLUMNS))


def _stored_flows(spark: SparkSession, flows: DataFrame) -> FlowStore:
    """The flows in a day-partitioned store, whose files tell each day's size."""
    store = FlowStore(spark, work_dir(spark, "summary"))
    store.write_batch(flows, batch_id=0, writer_id="load")
    return store


def daily_summary_job(spark: SparkSession, tables_dir: str, days=None, tz: str = TZ) -> DataFrame:
    """Summary of each requested day: data present, rows, MiB and ingest counters."""
    t = Tables(spark, tables_dir)
    days = days or summary_days()
    return daily_summary(_stored_flows(spark, t.flow_records), counters_for_days(t.raw_lines, days, tz), days)


def ingest_status(spark: SparkSession, flows: DataFrame, raw: DataFrame, as_of=AS_OF,
                  tz: str = TZ, counters: DataFrame | None = None) -> DataFrame:
    """One status row: raw backlog, stored days, rows filed on ``as_of`` and
    whether ingest recorded an accepted line that day (from ``counters`` when
    given, else from the raw lines that landed on ``as_of``)."""
    from natscope.operators.parsing import raw_log_scan

    lines = raw_log_scan(raw).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("raw_bytes"),
    )
    store = flows.agg(
        F.count_distinct("log_date").alias("store_days"),
        F.count_if(F.col("log_date") == F.lit(as_of)).alias("today_rows"),
    )
    stats = counters if counters is not None else counters_for_days(raw, [as_of], tz)
    active = stats.where(
        (F.col("ingest_date") == F.lit(as_of)) & F.col("last_log_seen").isNotNull()
    ).agg((F.count(F.lit(1)) > 0).alias("active"))
    return lines.crossJoin(store).crossJoin(active).select(
        "raw_lines", "raw_bytes", "store_days", "today_rows",
        F.when(F.col("active"), "active").otherwise("waiting").alias("status"),
    )


def ingest_status_job(spark: SparkSession, tables_dir: str, as_of=AS_OF, tz: str = TZ) -> DataFrame:
    """One ingest status row for a day: backlog, stored days, rows today, active or waiting."""
    t = Tables(spark, tables_dir)
    return ingest_status(spark, t.flow_records, t.raw_lines, as_of, tz)


def dashboard_overview(spark: SparkSession, tables_dir: str, as_of=AS_OF, tz: str = TZ) -> DataFrame:
    """The seven newest stored days with their summaries and the ingest status."""
    t = Tables(spark, tables_dir)
    newest = available_dates(t.flow_records, 7)
    days = [r.log_date for r in newest.select("log_date").collect()]
    counters = counters_for_days(t.raw_lines, days + [as_of], tz)
    summary = daily_summary(_stored_flows(spark, t.flow_records), counters, days)
    status = ingest_status(spark, t.flow_records, t.raw_lines, as_of, tz, counters).select("status")
    return (
        newest.join(summary, newest.log_date == summary.day)
        .crossJoin(status)
        .select(
            F.col("rank").cast("int").alias("rank"), "day", "total_logs", "size_mb",
            "lines_processed", "lines_inserted", "lines_filtered", "lines_failed", "status",
        )
    )


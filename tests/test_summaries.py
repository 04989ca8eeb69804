"""Daily summary, ingest status and dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from natscope.plans import ingest_jobs, report_jobs
from natscope.plans.defaults import Tables
from tests.conftest import data_root


def folder():
    return str(data_root() / "sf0.01")


def test_daily_summary_rows(spark):
    missing = dt.date(2025, 11, 1)
    days = [missing, dt.date(2026, 1, 5), dt.date(2026, 1, 6)]
    out = {r.day: r for r in report_jobs.daily_summary_job(spark, folder(), days).collect()}
    assert set(out) == set(days)
    m = out[missing]
    assert not m.exists and m.total_logs == 0 and m.size_mb == 0.0 and m.lines_processed == 0
    flows = Tables(spark, folder()).flow_records
    stats = {r.ingest_date: r for r in ingest_jobs.ingest_stats(spark, folder()).collect()}
    for d in days[1:]:
        r = out[d]
        assert r.exists and r.total_logs == flows.where(F.col("log_date") == F.lit(d)).count()
        assert r.size_mb > 0
        s = stats[d]
        assert (r.lines_processed, r.lines_inserted, r.lines_filtered, r.lines_failed) == (
            s.lines_processed, s.lines_inserted, s.lines_filtered, s.lines_failed)
        assert r.lines_processed == r.lines_inserted + r.lines_filtered + r.lines_failed


def test_ingest_status_and_dashboard(spark):
    status = report_jobs.ingest_status_job(spark, folder(), as_of=dt.date(2026, 1, 10)).first()
    assert status.status == "active" and status.store_days > 0 and status.raw_lines > 0
    assert report_jobs.ingest_status_job(spark, folder(), as_of=dt.date(2027, 1, 1)).first().status == "waiting"
    dash = report_jobs.dashboard_overview(spark, folder()).orderBy("rank").collect()
    assert [r.rank for r in dash] == list(range(1, 8))
    days = [r.day for r in dash]
    assert days == sorted(days, reverse=True)
    newest = Tables(spark, folder()).flow_records.agg(F.max("log_date")).first()[0]
    assert days[0] == newest


def test_quarantine_report_adds_up_to_failed_lines(spark):
    report = ingest_jobs.quarantine_report(spark, folder()).collect()
    stats = ingest_jobs.ingest_stats(spark, folder()).collect()
    assert sum(r.lines for r in report) == sum(s.lines_failed for s in stats)
    assert {r.reason for r in report} <= {"no match", "bad time", "blank name", "bad address", "bad port"}

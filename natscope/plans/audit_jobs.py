"""Packaged audit jobs and the audited CSV export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from natscope.operators import audit
from natscope.operators.search import FlowFilters, day_window
from natscope.operators.search import forensic_search as forensic_search_op
from natscope.plans.defaults import REPORT_DAY, SEARCH_PUBLIC_IP, TZ, Tables
from natscope.session import work_dir
from natscope.schemas import AUDIT_COLUMNS
from natscope.sources.sinks import AuditTable, export_csv as export_csv_op
from natscope.sources.store import stable_copy


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows for display: category, shortened details, placeholders."""
    return audit.audit_report(Tables(spark, tables_dir).audit_log)


def audit_recent(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The newest audit rows, ranked."""
    return audit.audit_recent(Tables(spark, tables_dir).audit_log, n)


def audit_search_details(spark: SparkSession, tables_dir: str, tz: str = TZ) -> DataFrame:
    """The audit text of every search request."""
    return audit.audit_search_details(Tables(spark, tables_dir).search_requests, tz)


def audit_append(spark: SparkSession, tables_dir: str, now=None, enabled: bool = True,
                 audit_root: str | None = None, tz: str = TZ) -> DataFrame:
    """Audit every valid, attributed search request into an audit table and
    return the rows appended by this run."""
    now = now or dt.datetime.now(dt.timezone.utc)
    rows = audit.search_audit_rows(Tables(spark, tables_dir).search_requests, now, tz, enabled)
    rows = stable_copy(rows)
    AuditTable(spark, audit_root or work_dir(spark, "audit")).append(rows)
    return rows.select(*AUDIT_COLUMNS)


def export_csv(spark: SparkSession, tables_dir: str, public_ip=SEARCH_PUBLIC_IP, day=REPORT_DAY,
               user_id: int = 1, username: str = "analyst", now=None,
               target_root: str | None = None, tz: str = TZ) -> DataFrame:
    """Export a forensic search result to CSV (audited) and return the file read back."""
    start, end = day_window(day, tz)
    result = forensic_search_op(Tables(spark, tables_dir).flow_records, start, end,
                                FlowFilters.parse(public_ip=public_ip), tz=tz)
    root = target_root or work_dir(spark, "export")
    audit_table = AuditTable(spark, f"{root}/audit")
    written = export_csv_op(spark, result, f"{root}/exports", audit_table, user_id, username,
                            now or dt.datetime.now(dt.timezone.utc))
    if written is None:
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in result.columns))
    return written.frame

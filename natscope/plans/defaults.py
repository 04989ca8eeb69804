"""Default parameters of the packaged jobs and a lazy reader of a table folder.

The packaged jobs run each operator over a whole table folder with the
parameters below; every one of them can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from natscope.sources.tables import read_table

TZ = "UTC"
# The day the single-day reports and searches look at.
REPORT_DAY = dt.date(2026, 1, 5)
# A week-long range for range reports and multi-day searches.
RANGE_START = dt.date(2026, 1, 1)
RANGE_END = dt.date(2026, 1, 7)
# The public address the packaged searches ask about.
SEARCH_PUBLIC_IP = "203.0.113.7"
# "Today" for status and retention reports.
AS_OF = dt.date(2026, 1, 15)
RETENTION_DAYS = 365
# Days requested from the daily summary, wider than the stored span so that
# missing days show up as such.
SUMMARY_FIRST_DAY = dt.date(2025, 12, 14)
SUMMARY_LAST_DAY = dt.date(2026, 1, 21)


def summary_days() -> list[dt.date]:
    n = (SUMMARY_LAST_DAY - SUMMARY_FIRST_DAY).days
    return [SUMMARY_FIRST_DAY + dt.timedelta(days=i) for i in range(n + 1)]


class Tables:
    """Tables of one folder, read on first use with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

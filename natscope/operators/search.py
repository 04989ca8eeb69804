"""Forensic search over stored flows: who was behind a public address and port.

A search is a time window plus up to six optional equality filters. Filters
are validated and turned into constants on the driver, so the predicate that
reaches the Parquet scan is ``ts BETWEEN lit AND lit AND nat_ip_pub = lit ...``
and Spark can skip row groups by their statistics. Results are ordered newest
first with a total tie-break on the stored columns and cut with
``orderBy().limit()``, which Spark runs as a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natscope.functions.ipv4 import decode_ipv4, ipv4_literal
from natscope.functions.timeutil import local_text
from natscope.schemas import FLOW_TIE_COLUMNS

DEFAULT_LIMIT = 1000
WEB_FORM_LIMIT = 10000
DEFAULT_PER_PAGE = 100


class SearchError(ValueError):
    """An invalid search request: reversed window or malformed filter."""


# ---------------------------------------------------------------- parameters

def to_instant(value, tz: str = "UTC") -> dt.datetime:
    """A driver-side parameter as an aware UTC datetime.

    Accepts an aware datetime, a naive datetime or ISO text (read as wall time
    in ``tz``), or a date (its midnight in ``tz``).
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip())
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(tz))
    return value.astimezone(dt.timezone.utc)


def instant_literal(value: dt.datetime) -> Column:
    """A timestamp literal from an aware datetime, independent of any time zone setting."""
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def day_window(day, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """``day 00:00:00`` to ``day 23:59:59`` in ``tz``, both inclusive."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = to_instant(dt.datetime(day.year, day.month, day.day), tz)
    end = to_instant(dt.datetime(day.year, day.month, day.day, 23, 59, 59), tz)
    return start, end


def _clean_text(value) -> str | None:
    if value is None:
        return None
    text = str(value).strip()
    return text or None


def _address(label: str, value) -> int | None:
    text = _clean_text(value)
    if text is None:
        return None
    number = ipv4_literal(text)
    if number is None:
        raise SearchError(f"malformed {label} address: {value!r}")
    return number


def _port(label: str, value) -> int | None:
    if value is None:
        return None
    if isinstance(value, int):
        return value
    text = _clean_text(value)
    if text is None:
        return None
    if not text.isascii() or not text.isdigit():
        raise SearchError(f"non-numeric {label} port: {value!r}")
    return int(text)


@dataclass(frozen=True)
class FlowFilters:
    """Validated equality filters; ``None`` means "no filter"."""

    private_ip: int | None = None
    private_port: int | None = None
    public_ip: int | None = None
    public_port: int | None = None
    dest_ip: int | None = None
    dest_port: int | None = None

    @classmethod
    def parse(cls, private_ip=None, private_port=None, public_ip=None, public_port=None,
              dest_ip=None, dest_port=None) -> "FlowFilters":
        """Trim the analyst's texts; blank means none; malformed raises SearchError."""
        return cls(
            _address("private", private_ip),
            _port("private", private_port),
            _address("public", public_ip),
            _port("public", public_port),
            _address("destination", dest_ip),
            _port("destination", dest_port),
        )

    def predicate(self) -> Column:
        cond = F.lit(True)
        for value, column in (
            (self.private_ip, "src_ip_priv"),
            (self.private_port, "src_port_priv"),
            (self.public_ip, "nat_ip_pub"),
            (self.public_port, "nat_port_pub"),
            (self.dest_ip, "dst_ip"),
            (self.dest_port, "dst_port"),
        ):
            if value is not None:
                cond = cond & (F.col(column) == F.lit(value))
        return cond


# ------------------------------------------------------------------ operators

def newest_first() -> list[Column]:
    """Search order: ts descending, then every other stored column ascending, NULLs last."""
    return [F.col("ts").desc()] + [F.col(c).asc_nulls_last() for c in FLOW_TIE_COLUMNS]


def search_time_range(flows: DataFrame, start, end, tz: str = "UTC",
                      max_filing_lag_days: int | None = None) -> DataFrame:
    """Rows with ``start <= ts <= end``, whatever day they were filed under.

    ``max_filing_lag_days`` states how many days after its event date a row may
    have been filed (0 for a store filed by event date). When given, the
    matching ``log_date`` range is added so whole day partitions are pruned;
    without it only the ``ts`` filter applies, which Parquet statistics still
    use to skip row groups.
    """
    start_i, end_i = to_instant(start, tz), to_instant(end, tz)
    if start_i > end_i:
        raise SearchError(f"search window starts after it ends: {start} > {end}")
    cond = F.col("ts").between(instant_literal(start_i), instant_literal(end_i))
    if max_filing_lag_days is not None:
        first = start_i.astimezone(ZoneInfo(tz)).date()
        last = end_i.astimezone(ZoneInfo(tz)).date() + dt.timedelta(days=max_filing_lag_days)
        cond = cond & F.col("log_date").between(F.lit(first), F.lit(last))
    return flows.where(cond)


def match_flows(flows: DataFrame, start, end, filters: FlowFilters | None = None,
                tz: str = "UTC", max_filing_lag_days: int | None = None) -> DataFrame:
    """All stored rows in the window that satisfy the filters, repeats kept."""
    in_window = search_time_range(flows, start, end, tz, max_filing_lag_days)
    return in_window.where((filters or FlowFilters()).predicate())


def format_results(flows: DataFrame, tz: str = "UTC") -> DataFrame:
    """The eleven display columns of the search screen.

    Address 0 is hidden (NULL) for source and destination; a missing or zero
    NAT address or port shows as ``N/A``, as does a missing state.
    """
    return flows.select(*format_results_columns(tz))


def forensic_search(flows: DataFrame, start, end, filters: FlowFilters | None = None,
                    limit: int = DEFAULT_LIMIT, tz: str = "UTC",
                    max_filing_lag_days: int | None = None) -> DataFrame:
    """The newest ``limit`` matching rows, formatted for display."""
    matches = match_flows(flows, start, end, filters, tz, max_filing_lag_days)
    return format_results(matches.orderBy(*newest_first()).limit(limit), tz)


def search_newest(flows: DataFrame, n: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``n`` rows newest first, all stored columns, with ``rank`` 1..n."""
    top = flows.orderBy(*newest_first()).limit(n)
    # At most n rows reach this window, so a single ordered partition is fine.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))


def _minutes_of_page(matches: DataFrame, offset: int, per_page: int) -> tuple[DataFrame, int]:
    """The matches of the minutes that hold a page, and how many newer ones that leaves out."""
    minutes = matches.groupBy(F.expr("unix_micros(ts) div 60000000").alias("minute")).count()
    # One row per minute of the search window reaches this window function.
    newer = F.sum("count").over(Window.orderBy(F.col("minute").desc())) - F.col("count")
    on_page = (F.col("newer") < offset + per_page) & (F.col("newer") + F.col("count") > offset)
    found = minutes.withColumn("newer", newer).where(on_page).agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.min("newer").alias("newer")).first()
    if found.first is None:
        return matches.where(F.lit(False)), offset
    first, end = (F.timestamp_micros(F.lit(m * 60_000_000)) for m in (found.first, found.last + 1))
    return matches.where((F.col("ts") >= first) & (F.col("ts") < end)), found.newer


def search_page(flows: DataFrame, start, end, filters: FlowFilters | None = None,
                page: int = 1, per_page: int = DEFAULT_PER_PAGE, tz: str = "UTC",
                max_filing_lag_days: int | None = None) -> DataFrame:
    """One 1-based page of the full ordered result, with each row's ``position``.

    Every page is reachable; a page past the end is empty. For later pages the
    matches are counted by minute first, so that only the minutes around the page
    are sorted and not all matches before it.
    """
    if page < 1:
        raise SearchError(f"page must be 1 or more, got {page}")
    if per_page < 1:
        raise SearchError(f"per_page must be 1 or more, got {per_page}")
    offset = (page - 1) * per_page
    matches = match_flows(flows, start, end, filters, tz, max_filing_lag_days)
    skipped = 0
    if page > 1:
        matches, skipped = _minutes_of_page(matches, offset, per_page)
    rows = matches.orderBy(*newest_first()).offset(offset - skipped).limit(per_page)
    # At most per_page rows reach this window.
    positioned = rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*newest_first())).cast("long") + offset
    )
    return positioned.select(*format_results_columns(tz), "position")


def format_results_columns(tz: str = "UTC") -> list[Column]:
    """The display projection as a list of columns, for use inside larger selects."""
    ip = F.col
    return [
        local_text(F.col("ts"), tz).alias("timestamp"),
        F.col("interface_in"),
        F.col("interface_out"),
        F.coalesce(F.col("state"), F.lit("N/A")).alias("state"),
        F.col("protocol"),
        F.when(ip("src_ip_priv") != 0, decode_ipv4(ip("src_ip_priv"))).alias("src_ip_priv"),
        F.col("src_port_priv"),
        F.when(ip("dst_ip") != 0, decode_ipv4(ip("dst_ip"))).alias("dst_ip"),
        F.col("dst_port"),
        F.when(F.coalesce(ip("nat_ip_pub"), F.lit(0)) != 0, decode_ipv4(ip("nat_ip_pub")))
        .otherwise(F.lit("N/A"))
        .alias("nat_ip_pub"),
        F.when(F.coalesce(ip("nat_port_pub"), F.lit(0)) != 0, ip("nat_port_pub").cast("string"))
        .otherwise(F.lit("N/A"))
        .alias("nat_port_pub"),
    ]


def search_total(flows: DataFrame, start, end, filters: FlowFilters | None = None,
                 per_page: int = DEFAULT_PER_PAGE, tz: str = "UTC",
                 max_filing_lag_days: int | None = None) -> DataFrame:
    """One row: every match before any limit, and ``ceil(total / per_page)`` pages."""
    matches = match_flows(flows, start, end, filters, tz, max_filing_lag_days)
    total = F.count(F.lit(1))
    return matches.agg(
        total.alias("total_count"),
        F.ceil(total / F.lit(per_page)).cast("int").alias("total_pages"),
    )

"""Laws between operators: decode undoes encode; the multi-day report equals
the single-day reports; ingest counters add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from natscope.operators import dimensions, reports
from natscope.sources.tables import read_table
from tests.conftest import data_root, rows_of


def tables(spark, name, scale="odd"):
    return read_table(spark, str(data_root() / scale), name)


def test_decode_undoes_encode(spark):
    flows = tables(spark, "flow_records")
    dims = dimensions.build_dimensions(flows, tables(spark, "dim_values"))
    decoded = dimensions.decode_flows(dimensions.encode_flows(flows, dims), dims)
    assert rows_of(decoded.collect()) == rows_of(flows.collect())
    again = dimensions.build_dimensions(flows, dims)
    assert rows_of(again.collect()) == rows_of(dims.collect())


def test_daily_report_day_equals_single_day_reports(spark):
    flows = tables(spark, "flow_records", "sf0.01")
    asn = tables(spark, "asn_ranges", "sf0.01")
    day = dt.date(2026, 1, 3)
    multi = reports.daily_report(flows, asn, dt.date(2026, 1, 2), dt.date(2026, 1, 4)).where(
        F.col("log_date") == F.lit(day)
    )

    def section(name):
        return sorted((r.rank, r.key, r["count"], r.asn, r.org, r.country)
                      for r in multi.where(F.col("section") == name).collect())

    assert section("protocols") == sorted((r.rank, r.name, r["count"], None, None, None)
                                          for r in reports.top_protocols(flows, day).collect())
    assert section("interfaces") == sorted((r.rank, r.name, r["count"], None, None, None)
                                           for r in reports.top_interfaces(flows, day).collect())
    assert section("nat_ips") == sorted((r.rank, r.ip, r["count"], None, None, None)
                                        for r in reports.top_nat_ips(flows, day).collect())
    timeline = [(r.hour, r["count"]) for r in reports.hourly_timeline(flows, day).collect()]
    assert [(k, c) for _, k, c, *_ in section("timeline")] == timeline
    assert section("destinations") == sorted((r.rank, r.ip, r["count"], r.asn, r.org, r.country)
                                             for r in reports.top_destinations(flows, asn, day).collect())

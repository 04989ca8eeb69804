"""Forensic search, paging, totals and bulk search laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from natscope.operators import search
from natscope.operators.search import FlowFilters, SearchError
from natscope.sources.tables import read_table
from tests.conftest import data_root, rows_of


@pytest.fixture(scope="module")
def flows(spark):
    return read_table(spark, str(data_root() / "sf0.01"), "flow_records").cache()


WEEK = (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 7, 23, 59, 59))


def test_reversed_window_and_bad_filters_raise(flows):
    with pytest.raises(SearchError):
        search.forensic_search(flows, WEEK[1], WEEK[0])
    for bad in ("203.0.113.256", "203.0.113", "203.0.113.07", "abc"):
        with pytest.raises(SearchError):
            FlowFilters.parse(public_ip=bad)
    with pytest.raises(SearchError):
        FlowFilters.parse(public_port="80a")
    with pytest.raises(SearchError):
        search.search_page(flows, *WEEK, page=0)


def test_blank_filters_mean_none():
    assert FlowFilters.parse("  ", "", " 203.0.113.7 ", " 80 ", None, None) == FlowFilters(
        None, None, 3405803783, 80, None, None
    )


def test_window_bounds_are_inclusive(spark, flows):
    t = flows.agg(F.min("ts")).first()[0]
    hits = search.search_time_range(flows, t, t).count()
    assert hits == flows.where(F.col("ts") == F.lit(t)).count() > 0


def test_pages_concatenate_to_the_whole_result(flows):
    filters = FlowFilters.parse(public_ip="203.0.113.7")
    total = search.search_total(flows, *WEEK, filters, per_page=100).first()
    pages = []
    for p in range(1, total.total_pages + 2):
        pages.extend(search.search_page(flows, *WEEK, filters, page=p).collect())
    assert len(pages) == total.total_count
    assert [r.position for r in pages] == list(range(1, total.total_count + 1))
    whole = search.forensic_search(flows, *WEEK, filters, limit=total.total_count).collect()
    assert [tuple(r)[:11] for r in pages] == [tuple(r) for r in whole]


def test_limit_keeps_the_newest(flows):
    top = search.forensic_search(flows, *WEEK, limit=10).collect()
    assert len(top) == 10
    stamps = [r.timestamp for r in top]
    assert stamps == sorted(stamps, reverse=True)


def test_public_port_zero_finds_untranslated_rows(flows):
    rows = search.match_flows(flows, *WEEK, FlowFilters(public_port=0)).collect()
    assert rows and all(r.nat_port_pub == 0 for r in rows)


def test_multi_day_search_keeps_repeats(spark):
    flows = read_table(spark, str(data_root() / "odd"), "flow_records")
    start, end = dt.datetime(2025, 12, 17), dt.datetime(2026, 1, 16)
    got = search.match_flows(flows, start, end).collect()
    expected = flows.where(F.col("ts").between(F.lit(start), F.lit(end))).collect()
    assert rows_of(got) == rows_of(expected)

"""Reports over a few made-up flows, with results worked out by hand: ties, nulls and a row filed a day late."""

from __future__ import annotations

import datetime as dt

import pytest

from natscope.operators import dimensions, enrich, reports, search
from natscope.schemas import FLOW_SCHEMA

DAY = dt.date(2026, 1, 5)
GOOGLE, CLOUD, PRIVATE, SHARED = 0x08080808, 0x01010101, 0x0A000001, 0x64400001


def row(hour, name_in, protocol, dst, pool, state="new", day=5, filed=DAY):
    ts = dt.datetime(2026, 1, day, hour, 30, tzinfo=dt.timezone.utc)
    return ts, name_in, "wan", state, protocol, 1, 1000, dst, 443, pool, 2000, filed


@pytest.fixture(scope="module")
def flows(spark):
    return spark.createDataFrame([
        row(0, "lan", "tcp", GOOGLE, 7), row(0, "lan", "tcp", GOOGLE, 7), row(9, "lan", "TCP", CLOUD, 5), row(9, "guest", "udp", CLOUD, 5),
        row(23, "guest", "udp", PRIVATE, None, None, day=4), row(10, "Lan", "gre", SHARED, 9), row(11, "lan", "tcp", GOOGLE, 7, filed=dt.date(2026, 1, 6))], FLOW_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_names_of_equal_count_come_in_order(flows):
    assert rows(reports.top_protocols(flows, DAY)) == [(1, "tcp", 2), (2, "udp", 2), (3, "TCP", 1), (4, "gre", 1)]
    assert rows(reports.top_protocols(flows, DAY, k=1)) == [(1, "tcp", 2)]
    assert rows(reports.top_interfaces(flows, DAY)) == [(1, "lan", 3), (2, "guest", 2), (3, "Lan", 1)]
    assert rows(reports.top_protocols(flows, "2026-01-07")) == []


def test_addresses_of_equal_count_come_by_number(flows):
    assert rows(reports.top_nat_ips(flows, DAY)) == [(1, "0.0.0.5", 2), (2, "0.0.0.7", 2), (3, "0.0.0.9", 1)]


def test_hours_are_those_of_the_flows(flows):
    assert rows(reports.hourly_timeline(flows, DAY)) == [("00:00", 2), ("09:00", 2), ("10:00", 1), ("23:00", 1)]


def test_destinations_and_their_owners(spark, flows):
    networks = spark.createDataFrame([("8.8.8.0/24", 15169, "Search", None), ("1.1.0.0/16", 0, None, "AU")], "network string, asn long, org string, country string")
    expected = [("1.1.1.1", 2, "N/A", "N/A", "AU"), ("8.8.8.8", 2, "AS15169", "Search", "N/A"), ("100.64.0.1", 1, "N/A", "IP não catalogado", "N/A")]
    assert rows(reports.top_destinations(flows, networks, DAY)) == [(i, *r) for i, r in enumerate(expected, 1)]
    report = {tuple(r) for r in reports.daily_report(flows, networks, DAY, DAY).where("section = 'destinations'").collect()}
    assert report == {(DAY, "destinations", i, *r[:2], *r[2:]) for i, r in enumerate(expected, 1)}
    assert enrich.public_destinations(flows).count() == 6
    assert {(r.ip, r.asn, r.source) for r in enrich.asn_enrich(flows, networks).collect()} == {
        ("8.8.8.8", "AS15169", "maxmind"), ("1.1.1.1", "N/A", "maxmind"), ("100.64.0.1", "N/A", "maxmind"), ("10.0.0.1", "Privado", "local")}


def test_newest_flows_first(flows):
    assert [r.ts.astimezone(dt.timezone.utc).hour for r in search.search_newest(flows, 3).select("ts").collect()] == [11, 10, 9]


def test_new_names_get_the_next_ids(spark, flows):
    known = spark.createDataFrame([("interface", 4, "lan"), ("interface", 9, "unused"), ("protocol", 1, "tcp"), ("state", 2, "new")], "kind string, id int, name string")
    found = {(r.kind, r.name): r.id for r in dimensions.build_dimensions(flows, known).collect()}
    assert {k: found[k] for k in (("interface", "lan"), ("interface", "unused"), ("protocol", "tcp"), ("state", "new"))} == {
        ("interface", "lan"): 4, ("interface", "unused"): 9, ("protocol", "tcp"): 1, ("state", "new"): 2}
    assert sorted(i for (kind, _), i in found.items() if kind == "interface") == [4, 9, 10, 11, 12]
    assert sorted(i for (kind, _), i in found.items() if kind == "protocol") == [1, 2, 3, 4]

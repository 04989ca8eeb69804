"""Retention that spares evidence, repair of a store, and the time margin of court orders."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from natscope.plans.upkeep import expire_unless_held
from natscope.schemas import FLOW_SCHEMA
from natscope.sources.store import FlowStore

UTC = dt.timezone.utc
POOL = 3405803783  # 203.0.113.7
REQUEST = ("request_id long, start_ts timestamp, end_ts timestamp, private_ip string, public_ip string, dest_ip string, "
           "private_port int, public_port int, dest_port int")


def flow(day, second, subscriber, port=2000, state="new", pool=POOL):
    """A made-up flow of January 2026, ``second`` seconds after noon."""
    ts = dt.datetime(2026, 1, day, 12, tzinfo=UTC) + dt.timedelta(seconds=second)
    return ts, "lan", "wan", state, "tcp", subscriber, 1000, 134744072, 443, pool, port, ts.date()


def order(number, day, first, last, ip="203.0.113.7", port=2000):
    noon = dt.datetime(2026, 1, day, 12, tzinfo=UTC)
    return number, noon + dt.timedelta(seconds=first), noon + dt.timedelta(seconds=last), None, ip, None, None, port, None


def test_expired_flows_stay_while_an_order_asks_for_them(spark, tmp_path):
    asked, twice, other, late = flow(5, 0, 1), flow(5, 1, 2, state=None), flow(5, 2, 3, port=9), flow(8, 0, 1, port=9)
    store = FlowStore(spark, str(tmp_path))
    store.write_batch(spark.createDataFrame([asked, twice, twice, other, flow(4, 0, 7), late], FLOW_SCHEMA), 0)
    requests = spark.createDataFrame([order(1, 5, 0, 60), order(2, 5, 1, 1), order(3, 5, 0, 60, ip="203.0.113"), order(4, 5, 0, 60, "", None)], REQUEST)
    stored = lambda: Counter(tuple(r) for r in store.read().collect())
    local = lambda rows: Counter(tuple(v.astimezone().replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows)
    before = stored()
    for days, apply, held, left in ((0, True, [], None), (2, False, [asked, twice, twice], None),
                                    (2, True, [asked, twice, twice], [asked, twice, twice, late]), (2, True, [asked, twice, twice], [asked, twice, twice, late])):
        found = expire_unless_held(store, requests, dt.date(2026, 1, 9), days, apply)
        assert Counter(tuple(r) for r in found.collect()) == local(held)
        assert stored() == (before if left is None else local(left))

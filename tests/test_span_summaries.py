"""Reports on any span of hours from saved summaries."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from natscope.operators.span_summaries import save_summaries, span_report
from natscope.sources.tables import read_table
from tests.conftest import data_root

UTC = dt.timezone.utc


@pytest.mark.parametrize("start, end", [(None, None), (dt.datetime(2026, 1, 2, 7, tzinfo=UTC), dt.datetime(2026, 1, 9, 20, tzinfo=UTC)),
                                        (dt.datetime(2026, 1, 5, 11, tzinfo=UTC), dt.datetime(2026, 1, 5, 12, tzinfo=UTC))])
def test_estimates_are_within_five_percent(spark, saved, start, end):
    flows, root = saved
    inside = [f for f in flows if (not start or f.ts.astimezone(UTC) >= start) and (not end or f.ts.astimezone(UTC) < end)]
    private = lambda ip: ip >> 24 in (0, 10, 127) or ip >> 20 == 0xAC1 or ip >> 16 == 0xC0A8
    busy = Counter(f.dst_ip for f in inside if not private(f.dst_ip))
    behind = defaultdict(set)
    for f in inside:
        if f.nat_ip_pub is not None:
            behind[f.nat_ip_pub].add(f.src_ip_priv)
    number = lambda ip: int.from_bytes(map(int, ip.split(".")))
    found = {(r.section, number(r.ip)): r.estimate for r in span_report(spark, root, start, end).collect()}
    exact = {("destinations", ip): n for ip, n in busy.items()} | {("subscribers", ip): len(s) for ip, s in behind.items()}
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in found)
    total = busy.total()
    must = {k for k, n in exact.items() if k[0] == "subscribers" or n >= 0.01 * total}
    may = {k for k, n in exact.items() if k[0] == "subscribers" or n >= 0.009 * total}
    assert must <= set(found) <= may


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Flows, and summaries that were saved in two batches, one of them twice."""
    flows, root = read_table(spark, str(data_root() / "sf0.01"), "flow_records"), str(tmp_path_factory.mktemp("summaries"))
    for part, batch in ((0, "a"), (1, "b"), (0, "a")):
        save_summaries(flows.where(f"src_port_priv % 2 = {part}"), root, batch)
    return flows.select("ts", "dst_ip", "nat_ip_pub", "src_ip_priv").collect(), root


def test_empty_spans_and_broken_hours(spark, saved):
    late = dt.datetime(2030, 1, 1, tzinfo=UTC)
    assert span_report(spark, saved[1], start=late).count() == 0
    with pytest.raises(ValueError, match="full hour"):
        span_report(spark, saved[1], end=late.replace(minute=1))


def test_many_equally_rare_destinations(spark, tmp_path):
    """Far more addresses than a sketch tracks, and two busy ones among them."""
    flows = spark.range(400_000).selectExpr(
        "timestamp_seconds(1767571200 + id % 7200) AS ts", "16777216 + CASE WHEN id % 50 = 0 THEN 1 WHEN id % 90 = 7 THEN 2 ELSE id + 9 END AS dst_ip",
        "3405803783L AS nat_ip_pub", "id % 50000 AS src_ip_priv")
    save_summaries(flows, str(tmp_path), "only")
    found = {r.ip: r.estimate for r in span_report(spark, str(tmp_path)).collect()}
    assert set(found) == {"1.0.0.1", "1.0.0.2", "203.0.113.7"}
    assert found["1.0.0.1"] == pytest.approx(8_000, rel=0.05) and found["203.0.113.7"] == pytest.approx(50_000, rel=0.05)

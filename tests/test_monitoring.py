"""Log gaps and traffic anomalies over small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

from natscope.operators.monitoring import router_log_gaps, traffic_anomalies

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 5, tzinfo=UTC)
RAW = "value STRING, landing_file STRING, landed_at TIMESTAMP"


def _line(minutes: float, text: str):
    return text, "f", START + dt.timedelta(minutes=minutes)


def _minutes(gaps):
    return sorted((r.router, (r.gap_start.astimezone(UTC) - START).total_seconds() / 60, r.seconds) for r in gaps.collect())


def test_gaps_inside_and_at_both_ends_of_the_period(spark):
    raw = spark.createDataFrame([
        _line(0, "no time at all"),
        _line(70, "Jan 5 01:01:00 gw-a link up"),
        _line(70, "Jan 5 01:01:00 gw-a link up"),
        _line(130, "<134>Jan  5 02:01:00\tgw-a link down"),  # an hour later: not longer than the least gap
        _line(240, "Jun 5 02:00:00 gw-b its clock is half a year ahead"),
        _line(240, "Jan 5 02:00:00"),  # no router
        _line(240, "Jan 32 02:00:00 gw-c no such day"),
    ], RAW)
    assert _minutes(router_log_gaps(raw)) == [("gw-a", 0, 61 * 60), ("gw-a", 121, 119 * 60), ("gw-b", 0, 240 * 60)]


def test_no_lines_no_gaps(spark):
    assert router_log_gaps(spark.createDataFrame([], RAW)).collect() == []


def test_an_outage_and_a_flood_stand_out(spark):
    usual = {day: 10 + day % 3 for day in range(9)} | {4: 0, 6: 90}
    flows = spark.createDataFrame(
        [(START + dt.timedelta(days=day, minutes=i % 60),) for day, n in usual.items() for i in range(n)], "ts TIMESTAMP")
    rows = {r.hour_start.astimezone(UTC): r for r in traffic_anomalies(flows).collect()}
    assert len(rows) == 8 * 24 + 1  # hours without flows have rows too
    verdicts = {(hour - START).days: r.verdict for hour, r in rows.items() if hour.hour == 0}
    assert verdicts == {day: {4: "low", 6: "high"}.get(day, "normal") for day in range(9)}
    quiet = rows[START + dt.timedelta(hours=5)]
    assert (quiet.flows, quiet.spread, quiet.score, quiet.verdict) == (0, 0.0, None, "normal")


def test_no_flows_no_hours(spark):
    assert traffic_anomalies(spark.createDataFrame([], "ts TIMESTAMP")).collect() == []

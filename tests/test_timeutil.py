"""Time-zone helpers agree with Python's zoneinfo, whatever the session zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from natscope.functions.timeutil import hour_start, local_date, local_hour, local_text, wall_to_instant

TZ = "Europe/Berlin"
UTC = dt.timezone.utc


def instants():
    base = dt.datetime(2025, 3, 29, 22, 0, tzinfo=UTC)
    out = [base + dt.timedelta(minutes=37 * i) for i in range(60)]
    base = dt.datetime(2025, 10, 25, 22, 0, tzinfo=UTC)
    out += [base + dt.timedelta(minutes=37 * i) for i in range(60)]
    return out


def test_local_fields_match_zoneinfo(spark):
    zone = ZoneInfo(TZ)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(t,) for t in instants()], "ts TIMESTAMP")
        got = df.select(
            "ts", local_date(F.col("ts"), TZ).alias("d"), local_hour(F.col("ts"), TZ).alias("h"),
            hour_start(F.col("ts"), TZ).alias("hs"), local_text(F.col("ts"), TZ).alias("txt"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for r in got:
        t = dt.datetime.fromtimestamp(r.ts.timestamp(), UTC)
        wall = t.astimezone(zone)
        assert r.d == wall.date()
        assert r.h == wall.hour
        assert r.txt == wall.strftime("%Y-%m-%d %H:%M:%S")
        start = dt.datetime.fromtimestamp(r.hs.timestamp(), UTC)
        assert start <= t < start + dt.timedelta(hours=1)
        assert start.astimezone(zone).minute == 0 and start.astimezone(zone).second == 0


def test_wall_clock_in_repeated_and_skipped_hours(spark):
    cases = [
        (dt.date(2025, 10, 26), 2 * 3600 + 30 * 60),  # repeated 02:30: earlier instant
        (dt.date(2025, 3, 30), 2 * 3600 + 30 * 60),   # skipped 02:30: moves forward
        (dt.date(2025, 7, 1), 12 * 3600),
    ]
    df = spark.createDataFrame(cases, "d DATE, s INT")
    got = [dt.datetime.fromtimestamp(r.t.timestamp(), UTC)
           for r in df.select(wall_to_instant(F.col("d"), F.col("s"), TZ).alias("t")).collect()]
    assert got[0] == dt.datetime(2025, 10, 26, 0, 30, tzinfo=UTC)
    assert got[1] == dt.datetime(2025, 3, 30, 1, 30, tzinfo=UTC)
    assert got[2] == dt.datetime(2025, 7, 1, 10, 0, tzinfo=UTC)

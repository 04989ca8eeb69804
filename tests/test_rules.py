"""Syslog routing rules, audit text and audit report rules.

Messages, hosts and users below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from natscope.operators import syslog

TS = dt.datetime(2026, 1, 5, 7, 8, 9)


def route(spark, sender, host, program, severity, msg):
    df = spark.createDataFrame([(TS, sender, host, program, severity, msg)],
                               "ts TIMESTAMP, sender_ip STRING, hostname STRING, program STRING, severity INT, msg STRING")
    out = syslog.syslog_routing(df).collect()
    return out[0] if out else None


@pytest.mark.parametrize(
    "sender, host, program, severity, msg, tag, line",
    [
        ("10.255.0.1", "x", "firewall", 6, "m", "MIKROTIK", "Jan 5 07:08:09 10.255.0.1 [MIKROTIK] m"),
        ("10.9.9.9", "rbx-1", "p", 6, "m", "MIKROTIK", "Jan 5 07:08:09 10.9.9.9 [MIKROTIK] m"),
        ("10.9.9.9", "RB4011", "p", 6, "m", None, None),
        ("10.9.9.9", "fw-edge", "p", 7, "m", "NETWORK", "Jan 5 07:08:09 10.9.9.9 [NETWORK] m"),
        ("10.9.9.9", "srv", "kernel", 6, "[UFW BLOCK] IN=eth0", "FIREWALL", "Jan 5 07:08:09 srv [FIREWALL] [UFW BLOCK] IN=eth0"),
        ("10.9.9.9", "srv", "kernel", 6, "IN=eth0 OUT=", "FIREWALL", None),
        ("10.9.9.9", "srv", "kernel", 6, "DROP packet", "KERNEL", "Jan 5 07:08:09 srv [KERNEL] DROP packet"),
        ("10.9.9.9", "srv", "sshd", 6, "Accepted key", "AUTH", "Jan 5 07:08:09 srv [AUTH] sshd: Accepted key"),
        ("10.9.9.9", "srv", "sshd", 6, "ACCEPT all", "FIREWALL", None),
        ("10.9.9.9", "srv", "sshd", 6, "session opened", "AUTH", "Jan 5 07:08:09 srv [AUTH] sshd: session opened"),
        ("10.9.9.9", "srv", "gunicorn3", 6, "GET /", "UNTAGGED", "Jan 5 07:08:09 srv gunicorn3: GET /"),
        ("10.9.9.9", "srv", "cron", 4, "disk low", "UNTAGGED", "Jan 5 07:08:09 srv cron: disk low"),
        ("10.9.9.9", "srv", "cron", 5, "job ran", None, None),
    ],
)
def test_routing(spark, sender, host, program, severity, msg, tag, line):
    out = route(spark, sender, host, program, severity, msg)
    if tag is None:
        assert out is None
        return
    assert out is not None
    assert out.tag == (None if tag == "UNTAGGED" else tag)
    if line is not None:
        assert out.line == line


def test_raw_search_treats_only_line_feed_as_line_end(spark):
    # Lines made up for the test, one with an inner carriage return.
    df = spark.createDataFrame([("a\rb x", "f", TS), ("ab", "f", TS), ("zz", "f", TS)],
                               "value STRING, landing_file STRING, landed_at TIMESTAMP")
    assert [r.value for r in syslog.raw_log_search(df, "a.b").collect()] == ["a\rb x"]
    assert sorted(r.value for r in syslog.raw_log_search(df, "^a").collect()) == ["a\rb x", "ab"]
    assert syslog.raw_log_search(df, "z$").count() == 1

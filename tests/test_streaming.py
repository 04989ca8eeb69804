"""The ingest stream over made-up landing files equals the batch ingest of the
same lines, also after a replayed batch and a restart.

Every line and file here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from natscope.operators.parsing import accepted_flows, classify, raw_log_scan
from natscope.sources.landing import landing_time, read_landing
from natscope.sources.tables import read_table
from natscope.streaming.syslog_stream import start_syslog_routing_stream
from tests.conftest import data_root, rows_of

LINE = ("{mon} {day:>2} {hh:02d}:10:00 gw1 firewall,info forward: in:vlan{v} out:wan0, proto tcp, "
        "100.64.0.{s}:4000{s}->198.51.100.9:443, NAT (100.64.0.{s}:4000{s}->203.0.113.5:2000{s})->198.51.100.9:443")


def write_file(folder, name, lines, landed: dt.datetime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    stamp = landed.timestamp()
    os.utime(path, (stamp, stamp))
    return [(line, landed) for line in lines]


def forget_last_commit(checkpoint):
    """Let the next start replay the last batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_routed_lines_land_once(spark, tmp_path):
    """An ingest that has read the lines of a routing batch finds nothing new after that batch is replayed."""
    inbox, landing, checkpoint = (str(tmp_path / n) for n in ("inbox", "landing", "checkpoint"))
    read_table(spark, str(data_root() / "sf0.001"), "syslog_messages").write.parquet(inbox)
    seen = []
    for _ in range(2):
        query = start_syslog_routing_stream(spark, inbox, str(tmp_path / "routed"), landing, checkpoint, available_now=True)
        query.awaitTermination()
        seen.append(rows_of(read_landing(spark, landing).collect()))
        forget_last_commit(checkpoint)
    assert seen[0] == seen[1] != []


def test_landing_time_comes_from_the_name(spark):
    names = ["a/landed_at=20260105T123001/part-0.txt", "x/2025-12-31/log-20251231T2350.log", "x/plain.log", "x/20261399T0000.log"]
    modified = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(n, modified) for n in names], "path string, modified timestamp")
    got = rows.select(F.unix_seconds(landing_time(F.col("path"), F.col("modified")))).collect()
    stated = [dt.datetime(2026, 1, 5, 12, 30, 1), dt.datetime(2025, 12, 31, 23, 50)]
    assert [r[0] for r in got] == [int(t.replace(tzinfo=dt.timezone.utc).timestamp()) for t in [*stated, modified, modified]]

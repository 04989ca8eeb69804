"""Flow store: idempotent batches, day rewrites, retention and CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import io
import glob

import pytest
from pyspark.sql import functions as F
from natscope.sources.store import FlowStore, QuarantineStore, apply_retention
from natscope.sources.tables import read_table
from natscope.operators.search import format_results
from tests.conftest import data_root, rows_of


def flows_of(spark, scale="odd"):
    return read_table(spark, str(data_root() / scale), "flow_records")


def test_replayed_batch_replaces_and_new_batch_appends(spark, tmp_path):
    flows = flows_of(spark)
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w1")
    store.write_batch(flows, 0, "w1")
    assert rows_of(store.read().collect()) == rows_of(flows.collect())
    store.write_batch(flows.limit(0), 0, "w2")
    store.write_batch(flows.where(F.col("log_date") == F.lit(dt.date(2026, 1, 5))), 1, "w1")
    expected = flows.collect() + flows.where(F.col("log_date") == F.lit(dt.date(2026, 1, 5))).collect()
    assert rows_of(store.read().collect()) == rows_of(expected)


def test_range_scan_prunes_partitions(spark, tmp_path):
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows_of(spark), 0, "w")
    plan = store.read_range("2026-01-03", "2026-01-04")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert store.read_range("2026-01-04", "2026-01-03").count() == 0


def test_compaction_keeps_rows_and_other_days(spark, tmp_path):
    flows = flows_of(spark)
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")
    store.write_batch(flows.where(F.col("log_date") == F.lit(dt.date(2026, 1, 5))), 1, "w")
    before = rows_of(store.read().collect())
    store.compact_day("2026-01-05")
    assert rows_of(store.read().collect()) == before
    assert store.batch_counts()[dt.date(2026, 1, 5)] == 1
    assert len(store.unused_folders()) == 2
    assert store.compact_day("2030-01-01") is False


def test_refile_moves_rows_to_their_event_day(spark, tmp_path):
    flows = flows_of(spark)
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")
    store.refile_by_event_date("UTC")
    got = store.read()
    assert got.where(F.col("log_date") != F.to_date("ts")).count() == 0
    expected = flows.withColumn("log_date", F.to_date("ts"))
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_retention_dry_run_and_apply(spark, tmp_path):
    flows = flows_of(spark)
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")
    days = sorted(r.log_date for r in flows.select("log_date").distinct().collect())
    as_of = days[-1] + dt.timedelta(days=1)
    keep = 10
    plan = apply_retention(store, as_of, keep, apply=False).collect()
    cutoff = as_of - dt.timedelta(days=keep)
    assert sorted(r.log_date for r in plan) == [d for d in days if d < cutoff]
    assert store.read().count() == flows.count()
    assert apply_retention(store, as_of, 0).count() == 0
    apply_retention(store, as_of, keep, apply=True)
    assert store.read().where(F.col("log_date") < F.lit(cutoff)).count() == 0
    assert store.read().count() == flows.where(F.col("log_date") >= F.lit(cutoff)).count()


def test_format_results_sentinels(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 5, 10, 0, 0), "i", "o", None, "tcp", 0, 1, 0, 2, None, None, dt.date(2026, 1, 5)),
         (dt.datetime(2026, 1, 5, 10, 0, 0), "i", "o", "x", "tcp", 1, 1, 1, 2, 0, 0, dt.date(2026, 1, 5))],
        "ts TIMESTAMP, interface_in STRING, interface_out STRING, state STRING, protocol STRING, "
        "src_ip_priv BIGINT, src_port_priv INT, dst_ip BIGINT, dst_port INT, nat_ip_pub BIGINT, "
        "nat_port_pub INT, log_date DATE",
    )
    a, b = format_results(df).collect()
    assert (a.state, a.src_ip_priv, a.dst_ip, a.nat_ip_pub, a.nat_port_pub) == ("N/A", None, None, "N/A", "N/A")
    assert (b.src_ip_priv, b.nat_ip_pub, b.nat_port_pub) == ("0.0.0.1", "N/A", "N/A")


def test_store_search_prunes_days_and_matches_the_table(spark, tmp_path):
    from natscope.operators.search import FlowFilters, forensic_search

    flows = flows_of(spark, "sf0.01")
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")
    store.refile_by_event_date("UTC")
    start, end = dt.datetime(2026, 1, 3, 6), dt.datetime(2026, 1, 4, 18)
    filters = FlowFilters.parse(public_ip="203.0.113.7")
    got = store.search(start, end, filters)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_date" in plan
    assert rows_of(got.collect()) == rows_of(forensic_search(flows, start, end, filters).collect())


def test_compact_closed_days(spark, tmp_path):
    flows = flows_of(spark)
    store = FlowStore(spark, str(tmp_path / "store"))
    for b, (lo, hi) in enumerate([(0, 8), (8, 16), (16, 24)]):
        store.write_batch(flows.where((F.hour("ts") >= lo) & (F.hour("ts") < hi)), b, "s")
    before = rows_of(store.read().collect())
    counts = store.batch_counts()
    cut = dt.date(2026, 1, 10)
    done = store.compact_closed_days(cut, min_batches=2)
    assert done == sorted(d for d, n in counts.items() if d < cut and n >= 2) and done
    after = store.batch_counts()
    assert all(after[d] == 1 for d in done)
    assert all(after[d] == counts[d] for d in counts if d not in done)
    assert rows_of(store.read().collect()) == before


def test_replays_after_rewrites_change_nothing(spark, tmp_path):
    flows = flows_of(spark)
    day, other = dt.date(2026, 1, 5), dt.date(2026, 1, 4)
    part = flows.where(F.col("log_date").isin(F.lit(day), F.lit(other)))
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")
    store.write_batch(part, 1, "w")
    before = rows_of(store.read().collect())
    store.compact_day(day)
    store.write_batch(part, 1, "w")
    assert rows_of(store.read().collect()) == before
    store.compact_closed_days("2026-02-01")
    store.refile_by_event_date()
    refiled = store.read().count()
    store.write_batch(part, 1, "w")
    assert store.read().count() == refiled == len(before)
    # A rebuilt day stands for the batches it held, also after a compaction.
    rebuilt = flows.where(F.col("log_date") == F.lit(day)).limit(3)
    store.replace_days(rebuilt, [day])
    store.compact_day(day)
    store.write_batch(part, 1, "w")
    assert store.read_range(day, day).count() == 3
    store.expire_days([other])
    store.write_batch(part, 1, "w")
    assert store.read_range(other, other).count() == 0


def test_a_replay_with_fewer_days_leaves_no_old_rows(spark, tmp_path):
    flows = flows_of(spark)
    one_day = flows.where(F.col("log_date") == F.lit(dt.date(2026, 1, 5)))
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")
    store.compact_day("2026-01-04")
    store.write_batch(one_day, 0, "w")
    assert rows_of(store.read().collect()) == rows_of(one_day.collect())


def test_a_failed_switch_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch):
    flows = flows_of(spark)
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")

    def crash(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_publish", crash)
        for change in (lambda: store.compact_day("2026-01-05"), lambda: store.write_batch(flows, 1, "w")):
            with pytest.raises(OSError):
                change()
    assert rows_of(store.read().collect()) == rows_of(flows.collect())
    store.write_batch(flows, 1, "w")
    assert store.read().count() == 2 * flows.count()


def test_a_faster_writer_is_not_overwritten(spark, tmp_path):
    store = FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows_of(spark), 0, "w")
    number, live = store._live()
    assert store._publish(number, set()) is False
    assert store._live() == (number, live)
    with pytest.raises(RuntimeError):
        store._switch({"by=w-0/run=gone/log_date=2026-01-05"}, set())


def test_written_times_have_statistics(spark, tmp_path):
    import pyarrow.parquet as pq

    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    try:
        FlowStore(spark, str(tmp_path / "store")).write_batch(flows_of(spark), 0, "w")
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    finally:
        spark.conf.set("spark.sql.parquet.outputTimestampType", before)
    group = pq.ParquetFile(next((tmp_path / "store").rglob("*.parquet"))).metadata.row_group(0)
    times = next(c for c in map(group.column, range(group.num_columns)) if c.path_in_schema == "ts")
    assert times.statistics.has_min_max


def test_lists_of_live_folders_do_not_grow_with_history(spark, tmp_path):
    store, other = FlowStore(spark, str(tmp_path / "store")), FlowStore(spark, str(tmp_path / "store"))
    for i in range(250):
        store._switch(set(), {f"by=s-{i}/run=0/log_date=2026-01-05"})
        if i % 50 == 49:  # the fifty folders become one
            fifty = {f for f in store._live()[1] if f.startswith("by=s-")}
            other._switch(fifty, {f"by=rewrite/run={i}/log_date=2026-01-05"})
    number, folders = FlowStore(spark, str(tmp_path / "store"))._live()
    assert number == 255 and folders == {f"by=rewrite/run={i}/log_date=2026-01-05" for i in range(49, 250, 50)}
    sizes = [p.stat().st_size for p in (tmp_path / "store" / "live").rglob("*") if p.is_file() and not p.name.startswith(".")]
    assert sum(sizes) < 250 * 250


def test_sizes_of_days_add_up(spark, tmp_path):
    flows, store = flows_of(spark), FlowStore(spark, str(tmp_path / "store"))
    store.write_batch(flows, 0, "w")
    store.write_batch(flows.where("log_date = DATE '2026-01-05'"), 1, "w")
    store.compact_day("2026-01-04")
    days = list(store.batch_counts())
    found = {r.log_date.isoformat(): r.bytes for r in store.day_sizes(days).collect()}
    live = {d.isoformat(): 0 for d in days}
    for folder in store._live()[1]:
        live[folder[-10:]] += sum(p.stat().st_size for p in (tmp_path / "store" / folder).glob("*.parquet"))
    assert found == live and len(found) > 5
    assert store.day_sizes(days[:2]).count() == 2 and store.day_sizes([dt.date(2030, 1, 1)]).count() == 0


def test_quarantine_has_few_files_however_many_tasks_reject_lines(spark, tmp_path):
    rejected = spark.range(0, 400, 1, 16).selectExpr(
        "concat('junk ', id) AS value", "'a.log' AS landing_file",
        "timestamp_seconds(1767600000 + id % 2 * 86400) AS landed_at", "'no match' AS reason")
    store = QuarantineStore(spark, str(tmp_path / "quarantine"))
    store.write_batch(rejected, "w-0")
    store.write_batch(rejected, "w-0")
    assert rows_of(store.read().select("value").collect()) == rows_of(rejected.select("value").collect())
    assert len(glob.glob(f"{store.root}/*/*/*.parquet")) == 2

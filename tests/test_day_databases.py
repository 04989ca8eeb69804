"""Import of per-day databases whose ids mean different names on different days."""

from __future__ import annotations

import datetime as dt

import pytest

from natscope.plans.day_databases import OLD_FLOW_SCHEMA, ImportTargets, import_day_databases
from natscope.sources.store import FlowStore

NAMES = [(day, kind, i, name) for day, names in {
    "d1": {"interface": ["ether1", "vlan5"], "protocol": ["tcp"], "state": ["new"]},
    "d2": {"interface": ["vlan5", "wan"], "protocol": ["TCP", "udp"], "state": []},
}.items() for kind, found in names.items() for i, name in enumerate(found, 1)]
MIDNIGHT = 1767571200  # 2026-01-05 00:00 UTC


def flow(database, seconds, interface_in, interface_out, state, protocol):
    return database, MIDNIGHT + seconds, interface_in, interface_out, state, protocol, 10, 1, 20, 2, None, 0


@pytest.fixture
def tables(spark):
    flows = [flow("d1", -1, 1, 2, 1, 1), flow("d1", 0, 2, 1, None, 1), flow("d1", 0, 2, 1, None, 1),
             flow("d1", 5, 9, 1, 1, 1), flow("d2", 9, 1, 2, 7, 2), flow("d2", 9, 2, None, None, 8)]
    return (spark.createDataFrame(flows, OLD_FLOW_SCHEMA),
            spark.createDataFrame(NAMES, "database string, kind string, id int, name string"))


def stored(spark, targets):
    rows = FlowStore(spark, targets.flows).read().collect()
    return sorted(((r.ts.timestamp() - MIDNIGHT, r.interface_in, r.interface_out, r.state, r.protocol, r.log_date.day) for r in rows), key=repr)


def test_names_days_quarantine_and_counts(spark, tmp_path, tables):
    old, names = tables
    targets = ImportTargets.under(str(tmp_path))
    counts = import_day_databases(spark, old, names, targets).collect()
    expected = sorted([(-1.0, "ether1", "vlan5", "new", "tcp", 4), (0.0, "vlan5", "ether1", None, "tcp", 5),
                       (0.0, "vlan5", "ether1", None, "tcp", 5), (9.0, "vlan5", "wan", None, "udp", 5)], key=repr)
    assert stored(spark, targets) == expected
    assert sorted(c[:5] for c in counts) == [("d1", 4, 3, 1, True), ("d2", 2, 1, 1, True)]
    reasons = {r.reason for r in spark.read.parquet(targets.quarantine).collect()}
    assert reasons == {"unknown interface_in", "unknown interface_out, unknown protocol"}

    import_day_databases(spark, old, names, targets)
    assert stored(spark, targets) == expected


def test_later_databases_add_and_an_interrupted_import_is_repeated(spark, tmp_path, tables, monkeypatch):
    old, names = tables
    targets = ImportTargets.under(str(tmp_path))
    import_day_databases(spark, old.where("database = 'd1'"), names, targets)
    first = stored(spark, targets)
    write = FlowStore.write_batch

    def then_fail(self, *args):
        write(self, *args)
        raise RuntimeError("made up for this test: the job ends after the write")

    monkeypatch.setattr(FlowStore, "write_batch", then_fail)
    with pytest.raises(RuntimeError):
        import_day_databases(spark, old, names, targets)
    monkeypatch.setattr(FlowStore, "write_batch", write)
    counts = import_day_databases(spark, old, names, targets)
    assert len(stored(spark, targets)) == len(first) + 1
    assert counts.count() == 2 and counts.where("complete").count() == 2
    assert dt.date(2026, 1, 4) in FlowStore(spark, targets.flows).batch_counts()

"""Sessions stitched across time buckets equal sessions found in one pass."""

from __future__ import annotations

from natscope.operators.analytics import subscriber_sessions
from natscope.sources.tables import read_table
from tests.conftest import data_root, rows_of


def test_bucketed_sessions_equal_one_pass(spark):
    flows = read_table(spark, str(data_root() / "sf0.01"), "flow_records")
    one_pass = subscriber_sessions(flows, gap_seconds=300, bucket_seconds=10**9).collect()
    for bucket in (60, 301, 3600):
        assert rows_of(subscriber_sessions(flows, 300, bucket).collect()) == rows_of(one_pass)
    assert any(r.session > 1 for r in one_pass)

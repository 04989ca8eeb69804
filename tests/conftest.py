"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, ROOT)
# Spark's Python workers must find the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def build_session(*args, **kwargs):
    from natscope.session import build_session as build

    return build(*args, **kwargs)


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        app_name="natscope-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))},
    )
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


def normal(value):
    """A comparable form of one cell from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = dt.datetime.fromtimestamp(value.timestamp(), dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)

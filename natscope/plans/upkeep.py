"""Upkeep of the flow store: retention that spares evidence, and repair after a broken ingest."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.functions.timeutil import local_date
from natscope.operators.orders import held_flows
from natscope.operators.parsing import DEFAULT_NOISE, accepted_flows, classify, raw_log_scan
from natscope.plans.defaults import RETENTION_DAYS, Tables
from natscope.schemas import FLOW_COLUMNS
from natscope.sources.store import FlowStore, retention_plan, stable_copy

# By default, retention is judged this long after the newest stored day.
DAYS_AFTER_NEWEST = 350


def _expired(flows: DataFrame, as_of: dt.date | None, days: int) -> list[dt.date]:
    if as_of is None:
        newest = flows.agg(F.max("log_date")).first()[0]
        as_of = newest and newest + dt.timedelta(days=DAYS_AFTER_NEWEST)
    return [r.log_date for r in retention_plan(flows, as_of, days).collect()] if as_of else []


def retention_with_holds(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         days: int = RETENTION_DAYS) -> DataFrame:
    """A dry run: the flows of expired days that stay because an order of ``search_requests`` asks for them."""
    t = Tables(spark, tables_dir)
    old = t.flow_records.where(F.col("log_date").isin(_expired(t.flow_records, as_of, days)))
    return held_flows(old, t.search_requests)


def expire_unless_held(store: FlowStore, requests: DataFrame, as_of: dt.date | None = None, days: int = RETENTION_DAYS,
                       apply: bool = False) -> DataFrame:
    """The flows of expired days that open court orders ask for; with ``apply``, all others of those days are removed.

    Days that lose nothing are not written again.
    """
    expired = _expired(store.read(), as_of, days)
    old = store.read().where(F.col("log_date").isin(expired))
    held = stable_copy(held_flows(old, requests))
    if apply and expired:
        count = F.count(F.lit(1))
        kept = held.groupBy("log_date").agg(count.alias("kept"))
        shrunk = old.groupBy("log_date").agg(count.alias("stored")).join(kept, "log_date", "left").where("kept IS NULL OR kept < stored")
        if lost := [r.log_date for r in shrunk.collect()]:
            store.replace_days(held.where(F.col("log_date").isin(lost)), lost)
    return held


def lost_flows(landed: DataFrame, stored: DataFrame, tz: str = "UTC") -> DataFrame:
    """The flows of ``landed`` that ``stored`` lacks, filed by the day of ``ts``.

    Flows are equal if all columns but ``log_date`` are. One that landed n times and is
    stored m times comes back n - m times.
    """
    columns = [c for c in FLOW_COLUMNS if c != "log_date"]
    missing = landed.select(*columns).exceptAll(stored.select(*columns))
    return missing.withColumn("log_date", local_date(F.col("ts"), tz)).select(*FLOW_COLUMNS)


def repair_store(store: FlowStore, raw: DataFrame, noise: Iterable[str] = DEFAULT_NOISE, tz: str = "UTC") -> DataFrame:
    """Append the flows that landed in ``raw`` but are missing from the store, and return them.

    Only the stored flows of the time that the lines cover are compared. Nothing that is
    stored changes, and a second repair finds nothing.
    """
    landed = stable_copy(accepted_flows(classify(raw_log_scan(raw), list(noise), tz)))
    first, last = landed.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    if first is None:
        return landed
    covered = F.col("ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    missing = stable_copy(lost_flows(landed, store.read().where(covered), tz))
    if not missing.isEmpty():
        store.write_batch(missing, uuid.uuid4().hex, "repair")
    return missing

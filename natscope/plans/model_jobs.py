"""Packaged jobs for dictionaries, the star-schema encoding, syslog routing and
the flow store (write, retention report, ad-hoc SQL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natscope.operators import dimensions, syslog
from natscope.plans.defaults import AS_OF, RETENTION_DAYS, Tables
from natscope.session import work_dir
from natscope.sources.sql import run_sql
from natscope.sources.store import FlowStore, apply_retention, retention_plan


def build_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name dictionaries extended with the names the flows use."""
    t = Tables(spark, tables_dir)
    return dimensions.build_dimensions(t.flow_records, t.dim_values)


def incremental_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name dictionaries grown day by day, with the day each name was added."""
    t = Tables(spark, tables_dir)
    return dimensions.incremental_dimensions(t.flow_records, t.dim_values)


def encode_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows encoded against the dictionaries extended with their own names."""
    t = Tables(spark, tables_dir)
    dims = dimensions.build_dimensions(t.flow_records, t.dim_values)
    return dimensions.encode_flows(t.flow_records, dims)


def decode_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows encoded against the dictionaries as they stand, then decoded:
    rows naming an interface or protocol the dictionaries lack drop out."""
    t = Tables(spark, tables_dir)
    encoded = dimensions.encode_flows(t.flow_records, t.dim_values)
    return dimensions.decode_flows(encoded, t.dim_values)


def syslog_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept syslog message with its tag and rendered line."""
    return syslog.syslog_routing(Tables(spark, tables_dir).syslog_messages)


def syslog_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per day and routing outcome."""
    return syslog.syslog_tag_counts(Tables(spark, tables_dir).syslog_messages)


def flow_store_write(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the flow table as one batch into a new store and read the store back."""
    store = FlowStore(spark, store_root or work_dir(spark, "store"))
    store.write_batch(Tables(spark, tables_dir).flow_records, batch_id=0, writer_id="load")
    return store.read()


def retention(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = RETENTION_DAYS,
              apply: bool = False, store_root: str | None = None) -> DataFrame:
    """The stored days that a retention of ``days`` expires on ``as_of``, with their rows.

    Only a report, unless ``apply`` is set: then those days leave the flow store at ``store_root``.
    """
    if store_root:
        return apply_retention(FlowStore(spark, store_root), as_of, days, apply)
    if apply:
        raise ValueError("apply needs store_root, the flow store to expire days of")
    return retention_plan(Tables(spark, tables_dir).flow_records, as_of, days)


# The packaged ad-hoc query: flows per public address, using the address helpers.
ADHOC_EXAMPLE_SQL = """
SELECT inet_ntoa(nat_ip_pub) AS ip, log_date, COUNT(*) AS flows
FROM flow_records
WHERE nat_ip_pub IS NOT NULL AND nat_ip_pub <> inet_aton('0.0.0.0')
GROUP BY nat_ip_pub, log_date
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = ADHOC_EXAMPLE_SQL) -> DataFrame:
    """An analyst's SQL over flows and audit rows, with inet_aton and inet_ntoa."""
    t = Tables(spark, tables_dir)
    return run_sql(spark, sql, {"flow_records": t.flow_records, "audit_log": t.audit_log})

"""Move the databases of a per-day log store, each with its own name dictionaries, into the flow store.

Such a database holds the flows of one day with ids in place of names, and numbers
its names by itself, so an id means different names on different days. Exported to
tables, they are two inputs, whose column ``database`` tells where a row comes from:

* flows: :data:`OLD_FLOW_SCHEMA`, with times in epoch seconds;
* names: ``database, kind, id, name``, with the kinds interface, protocol and state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.functions.timeutil import local_date
from natscope.operators.dimensions import decode_by_source
from natscope.schemas import FLOW_COLUMNS
from natscope.session import work_dir
from natscope.sources.intake import IntakeRegister
from natscope.sources.store import FlowStore

OLD_FLOW_SCHEMA = (
    "database STRING, ts BIGINT, interface_in_id INT, interface_out_id INT, state_id INT, protocol_id INT, "
    "src_ip_priv BIGINT, src_port_priv INT, dst_ip BIGINT, dst_port INT, nat_ip_pub BIGINT, nat_port_pub INT")
RECONCILED = "database STRING, source_rows BIGINT, imported_rows BIGINT, quarantined_rows BIGINT, complete BOOLEAN"
WRITER = "import"


@dataclass
class ImportTargets:
    """Where an import writes: flow store, quarantine, row counts per database, and the register of databases."""

    flows: str
    quarantine: str
    reconciliation: str
    intake: str

    @classmethod
    def under(cls, root: str) -> "ImportTargets":
        root = root.rstrip("/")
        return cls(f"{root}/flows", f"{root}/quarantine", f"{root}/reconciliation", f"{root}/intake")


def import_day_databases(spark: SparkSession, old_flows: DataFrame, names: DataFrame, targets: ImportTargets,
                         tz: str = "UTC") -> DataFrame:
    """Import every database that has not been imported yet; returns the row counts of all imported so far.

    Names are taken as the row's own database gives them, and rows are filed by event
    day in ``tz``. Flows whose interface or protocol id has no name there go to the
    quarantine with the reason; an unknown or null state becomes NULL. A database is
    ``complete`` if each of its rows was either imported or quarantined. Importing a
    database again changes nothing. All new databases are written in one job.
    """
    def load(run: str, sources: DataFrame) -> None:
        wanted = sources.withColumnRenamed("source", "database")
        mine = old_flows.join(wanted, "database", "left_semi")
        decoded = decode_by_source(mine, names.join(wanted, "database", "left_semi"), "database")
        missing = F.concat_ws(", ", *(F.when(F.col(c).isNull(), f"unknown {c}") for c in ("interface_in", "interface_out", "protocol")))
        instant = F.timestamp_seconds("ts")
        work = work_dir(spark, "import") + "/rows"  # written once, for the outputs below
        decoded.withColumns({"ts": instant, "log_date": local_date(instant, tz), "reason": missing}).write.parquet(work)
        decoded = spark.read.parquet(work)

        store = FlowStore(spark, targets.flows)
        tag = store.write_batch(decoded.where("reason = ''").select(*FLOW_COLUMNS), run, WRITER)
        decoded.where("reason <> ''").write.mode("overwrite").parquet(f"{targets.quarantine}/load={run}")
        handled = decoded.groupBy("database").agg(
            F.count_if(F.col("reason") == "").alias("imported_rows"), F.count_if(F.col("reason") != "").alias("quarantined_rows"))
        counts = mine.groupBy("database").agg(F.count(F.lit(1)).alias("source_rows")).join(handled, "database", "left").select(
            "database", "source_rows", "imported_rows", "quarantined_rows",
            F.expr("source_rows <=> imported_rows + quarantined_rows").alias("complete"))
        counts.write.mode("overwrite").parquet(f"{targets.reconciliation}/load={run}")
        expected = decoded.where("reason = ''").count()
        if (found := store.batch_rows(tag).count()) != expected:
            raise RuntimeError(f"the store holds {found} rows of this import instead of {expected}")

    IntakeRegister(spark, targets.intake).take_in(old_flows.select(F.col("database").alias("source")), load)
    return spark.read.schema(RECONCILED).option("basePath", targets.reconciliation).parquet(targets.reconciliation)

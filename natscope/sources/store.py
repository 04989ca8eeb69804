"""The day-partitioned Parquet flow store and its maintenance jobs.

Layout: ``<root>/by=<writer>-<batch>/run=<run>/log_date=<day>/part-*.parquet``.

* Every write goes to folders of its own. Small numbered files under
  ``<root>/live`` tell which day folders make up the store: each names those that
  a write added and removed, and one in a hundred names all. Publishing the next
  file switches to a new state in one step: readers see all of a write or nothing,
  and a crash leaves the store as it was.
* A batch replayed under its id takes the place of all rows it wrote before, on
  every day. Rows keep the name of their batch when days are rewritten, so this
  also holds after compaction and re-filing. A day that was rebuilt from its
  source, or expired, stands for the batches it held: replays add nothing to it.
* Inside each file rows are range-partitioned and sorted by
  ``(nat_ip_pub, nat_port_pub, ts)``: Parquet min/max statistics then let a
  lookup of one public address and port skip almost every row group.
* The library never deletes stored data. :meth:`FlowStore.unused_folders` lists
  what an operator may delete once no query reads it any more.

The root must lie on a file system whose renames are atomic, as streaming
checkpoints need it too.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Iterable
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from natscope.functions.timeutil import local_date
from natscope.schemas import FLOW_COLUMNS, FLOW_SCHEMA, INGEST_STATS_SCHEMA
from natscope.session import checkpoint_root

BATCH_COLUMN = "batch"
STORE_SCHEMA = StructType(FLOW_SCHEMA.fields + [StructField(BATCH_COLUMN, StringType())])
LOOKUP_ORDER = ["nat_ip_pub", "nat_port_pub", "ts"]
REWRITTEN = "by=rewrite"  # no batch has this name: theirs hold a hyphen
FULL_LIST_EVERY = 100
TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def batch_tag(writer_id: str, batch_id) -> str:
    """Name of one batch. The writer id keeps batch numbers of different
    streams or backfills (each restarting at 0) from replacing each other."""
    return f"{writer_id}-{batch_id}"


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def file_system(spark: SparkSession, root: str):
    """The Hadoop file system of ``root`` and a path constructor."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jvm.org.apache.hadoop.fs.Path


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path(path))


def stable_copy(df: DataFrame) -> DataFrame:
    """A reliably checkpointed copy of ``df`` in the shared checkpoint folder,
    cutting its lineage (it survives lost executors and later overwrites of its
    source files)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _day_of(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


class FlowStore:
    """A flow store rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str, files_per_day_hint: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files_per_day_hint = files_per_day_hint
        self._known: tuple[int, set[str]] = (0, set())  # the last state read; its files never change

    # ------------------------------------------------------- live day folders
    def _names(self, folder: str) -> list[str]:
        fs, path = file_system(self.spark, self.root)
        where = path(f"{self.root}/{folder}")
        found = [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []
        return [name for name in found if not name.startswith((".", "_"))]

    def _live(self) -> tuple[int, set[str]]:
        """The number of the newest list and the day folders in the store."""
        number, folders = self._known
        if not number:  # from the newest full list on
            first = (int(group) * FULL_LIST_EVERY for group in sorted(self._names("live"), reverse=True))
            number = next((n for n in first if _path_exists(self.spark, self._list_path(n + 1))), 0)
        while (lines := self._read_list(number + 1)) is not None:
            number += 1
            if number % FULL_LIST_EVERY == 1:
                folders = set(lines)
            else:
                removed = {line[1:] for line in lines if line[0] == "-"}
                folders = folders - removed | {line[1:] for line in lines if line[0] == "+"}
        self._known = number, folders
        return number, set(folders)

    def _list_path(self, number: int) -> str:
        return f"{self.root}/live/{(number - 1) // FULL_LIST_EVERY:09}/{number:012}"

    def _read_list(self, number: int) -> list[str] | None:
        fs, path = file_system(self.spark, self.root)
        file = path(self._list_path(number))
        if not fs.exists(file):
            return None
        stream = fs.open(file)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
        finally:
            stream.close()

    def _switch(self, old: set[str], new: set[str]) -> None:
        """Replace the folders ``old`` by ``new`` in one step.

        If another writer was faster, its list is the new starting point; if it
        replaced some of ``old`` itself, this write fails and changes nothing.
        """
        while True:
            number, live = self._live()
            if not old <= live:
                raise RuntimeError("another job has rewritten the same days meanwhile; run this one again")
            if number and not old and not new:
                return
            lines = [f"-{f}" for f in old - new] + [f"+{f}" for f in new - live]
            if number % FULL_LIST_EVERY == 0:
                lines = live - old | new
            if self._publish(number + 1, lines):
                return

    def _publish(self, number: int, lines: Iterable[str]) -> bool:
        """Write list ``number`` under its final name, unless that exists already."""
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        fs, path = file_system(self.spark, self.root)
        final = fs.makeQualified(path(self._list_path(number)))
        draft = path(final.getParent(), f".{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray("\n".join(sorted(lines)).encode()))
        stream.close()
        no_overwrite = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(draft.toUri(), sc._jsc.hadoopConfiguration()).rename(draft, final, no_overwrite)
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        """The rows of some day folders, with the name of their batch."""
        paths = [f"{self.root}/{f}" for f in sorted(folders)]
        if not paths:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        rows = self.spark.read.schema(STORE_SCHEMA).option("basePath", self.root).parquet(*paths)
        return rows.select(*FLOW_COLUMNS, BATCH_COLUMN)

    def unused_folders(self) -> list[str]:
        """Day folders that are not part of the store: replaced, expired, or of a write that is unfinished or failed.

        Delete those that are older than the longest query and write, but keep
        their ``by=`` folders, which tell a replayed batch from a new one.
        """
        live = self._live()[1]
        runs = [f"{by}/{run}" for by in self._names("") if by.startswith("by=") for run in self._names(by)]
        return sorted(f"{self.root}/{run}/{day}" for run in runs for day in self._names(run) if f"{run}/{day}" not in live)

    # ------------------------------------------------------------------ read
    def exists(self) -> bool:
        return self._live()[0] > 0

    def read(self) -> DataFrame:
        """Every stored row with the flow columns (an empty frame for a new store)."""
        return self._rows(self._live()[1]).select(*FLOW_COLUMNS)

    def read_range(self, start_date, end_date) -> DataFrame:
        """Rows filed under days ``start_date..end_date`` inclusive; other days
        are never listed or read."""
        first, last = _as_date(start_date).isoformat(), _as_date(end_date).isoformat()
        folders = {f for f in self._live()[1] if first <= _day_of(f) <= last}
        return flow_range_scan(self._rows(folders).select(*FLOW_COLUMNS), start_date, end_date)

    def day_sizes(self, days: Iterable) -> DataFrame:
        """``log_date, bytes``: the size of each day's own files, of those of ``days`` that have any."""
        names = {_as_date(d).isoformat() for d in days}
        folders = sorted(f"{self.root}/{f}" for f in self._live()[1] if _day_of(f) in names)
        if not folders:
            return self.spark.createDataFrame([], "log_date DATE, bytes BIGINT")
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)  # lists, but doesn't read
        day = F.regexp_extract("path", r"log_date=(\d{4}-\d\d-\d\d)/[^/]*$", 1).cast("date")
        return files.groupBy(day.alias("log_date")).agg(F.sum("length").alias("bytes"))

    def batch_rows(self, tag: str) -> DataFrame:
        """The stored rows of one batch."""
        homes = (f"by={quote(tag, safe='')}/", f"{REWRITTEN}/")
        folders = {f for f in self._live()[1] if f.startswith(homes)}
        return self._rows(folders).where(F.col(BATCH_COLUMN) == tag).select(*FLOW_COLUMNS)

    def search(self, start, end, filters=None, limit: int | None = 1000, tz: str = "UTC",
               max_filing_lag_days: int = 0) -> DataFrame:
        """Forensic search on this store, pruning day partitions.

        A store written by the ingest (or re-filed) files rows by event date,
        so only the window's days are read (``max_filing_lag_days``
        widens that for stores filed later than the event). With ``limit``
        None, all matches come back unformatted.
        """
        from natscope.operators import search as search_ops

        if limit is None:
            return search_ops.match_flows(self.read(), start, end, filters, tz, max_filing_lag_days)
        return search_ops.forensic_search(self.read(), start, end, filters, limit, tz, max_filing_lag_days)

    # ----------------------------------------------------------------- write
    def _write(self, rows: DataFrame, home: str) -> set[str]:
        """Write rows (with their batch) under ``home``; returns the day folders made."""
        if self.files_per_day_hint:
            rows = rows.repartitionByRange(self.files_per_day_hint, "log_date", *LOOKUP_ORDER)
        else:
            rows = rows.repartitionByRange("log_date", *LOOKUP_ORDER)
        # The default type has no min/max statistics, by which searches skip row groups.
        conf = rows.sparkSession.conf
        before = conf.get(TIMESTAMP_TYPE)
        conf.set(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
        try:
            (
                rows.sortWithinPartitions("log_date", *LOOKUP_ORDER)
                .write.option("parquet.bloom.filter.adaptive.enabled", "true")  # as large as a file's values need
                .option("parquet.bloom.filter.enabled#src_ip_priv", "true")
                .option("parquet.bloom.filter.enabled#dst_ip", "true")
                .partitionBy("log_date")
                .parquet(f"{self.root}/{home}")
            )
        finally:
            conf.set(TIMESTAMP_TYPE, before)
        return {f"{home}/{day}" for day in self._names(home)}

    def write_batch(self, flows: DataFrame, batch_id, writer_id: str = "batch") -> str:
        """Append ``flows`` as batch ``batch_id`` of ``writer_id``; a replay replaces all that the batch wrote before."""
        tag = batch_tag(writer_id, batch_id)
        mine = f"by={quote(tag, safe='')}"
        rows = flows.select(*FLOW_COLUMNS)
        old, new = set(), set()
        if _path_exists(self.spark, f"{self.root}/{mine}"):
            live = self._live()[1]
            old = {f for f in live if f.startswith(f"{mine}/")}
            known = self._batches_of(live).where(F.col(BATCH_COLUMN) == tag).collect()  # a few per day
            settled = [F.lit(_as_date(_day_of(r.folder))) for r in known if r.rebuilt]
            rows = rows.where(~F.col("log_date").isin(settled))
            if mixed := {r.folder for r in known if not r.rebuilt}:
                others = self._rows(mixed).where(F.col(BATCH_COLUMN) != tag)
                new = self._rewrite(others, mixed, {_day_of(f) for f in mixed}, rebuilt=False)
                old |= mixed
        new |= self._write(rows.withColumn(BATCH_COLUMN, F.lit(tag)), f"{mine}/run={uuid.uuid4().hex[:12]}")
        self._switch(old, new)
        return tag

    # ------------------------------------------------------- day rewrites
    def _batches_of(self, folders: Iterable[str]) -> DataFrame:
        """``folder, batch, rebuilt``: the batches in each rewritten day folder, or (``rebuilt``) that it stands for."""
        folders = [f for f in folders if f.startswith(f"{REWRITTEN}/")]
        runs = {f.split("/")[1] for f in folders}
        schema = f"folder STRING, {BATCH_COLUMN} STRING, rebuilt BOOLEAN"
        if not runs:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/rewritten/{run[len('run='):]}" for run in sorted(runs)]
        return self.spark.read.schema(schema).parquet(*paths).where(F.col("folder").isin(folders))

    def _rewrite(self, rows: DataFrame, old: set[str], days: set[str], rebuilt: bool) -> set[str]:
        """Write the new content of ``days``, now held by the folders ``old``, and which batches it covers."""
        run = uuid.uuid4().hex[:12]
        home = f"{REWRITTEN}/run={run}"
        new = {f"{home}/log_date={d}" for d in days}
        self._write(rows, home)
        fs, path = file_system(self.spark, self.root)
        for folder in new:  # a day without rows has a folder too
            fs.mkdirs(path(f"{self.root}/{folder}"))

        def folder_of(day):
            return F.concat(F.lit(f"{home}/log_date="), day).alias("folder")

        held = self._rows(old if rebuilt else new).select(
            folder_of(F.col("log_date").cast("string")), BATCH_COLUMN, F.lit(rebuilt).alias("rebuilt"))
        earlier = self._batches_of(old).where("rebuilt").select(
            folder_of(F.substring_index("folder", "=", -1)), BATCH_COLUMN, "rebuilt")
        held.union(earlier).distinct().write.parquet(f"{self.root}/rewritten/{run}")
        return new

    def _replace(self, rows: DataFrame, days: Iterable, rebuilt: bool) -> list[dt.date]:
        days = sorted({_as_date(d) for d in days})
        if days:
            names = {d.isoformat() for d in days}
            old = {f for f in self._live()[1] if _day_of(f) in names}
            wanted = rows.where(F.col("log_date").isin([F.lit(d) for d in days]))
            self._switch(old, self._rewrite(wanted, old, names, rebuilt))
        return days

    def replace_days(self, rows: DataFrame, days: Iterable) -> list[dt.date]:
        """Make each day in ``days`` hold exactly the rows of ``rows`` filed under
        it (none: the day ends empty). Other days are untouched.

        The new rows stand for every batch the days held, so replaying one of
        those adds nothing to them. Returns the days, which all switch at once.
        """
        return self._replace(rows.select(*FLOW_COLUMNS).withColumn(BATCH_COLUMN, F.lit("rebuilt")), days, rebuilt=True)

    def _compact(self, days: list[dt.date]) -> None:
        names = {d.isoformat() for d in days}
        self._replace(self._rows({f for f in self._live()[1] if _day_of(f) in names}), days, rebuilt=False)

    def compact_day(self, d) -> bool:
        """Rewrite day ``d`` as one folder of large, lookup-sorted files; rows
        unchanged. Returns False when the day has no rows."""
        d = _as_date(d)
        if self.read_range(d, d).isEmpty():
            return False
        self._compact([d])
        return True

    def batch_counts(self) -> dict[dt.date, int]:
        """Folders per stored day (no data read)."""
        return {_as_date(d): n for d, n in Counter(map(_day_of, self._live()[1])).items()}

    def compact_closed_days(self, before, min_batches: int = 2) -> list[dt.date]:
        """Compact every day before ``before`` that has at least ``min_batches``
        folders (a streamed day has one per micro-batch), in one write. Returns
        the days compacted."""
        before = _as_date(before)
        days = sorted(d for d, n in self.batch_counts().items() if d < before and n >= min_batches)
        if days:
            self._compact(days)
        return days

    def refile_by_event_date(self, tz: str = "UTC") -> list[dt.date]:
        """Move rows filed under their processing day to their event day in ``tz``.

        Only days that lose or gain rows are rewritten; returns those days.
        """
        stored = self._rows(self._live()[1])
        event_day = local_date(F.col("ts"), tz)
        moved = stored.where(F.col("log_date") != event_day)
        affected_rows = moved.select(F.col("log_date").alias("d")).union(moved.select(event_day.alias("d")))
        days = [r.d for r in affected_rows.distinct().collect()]
        if not days:
            return []
        # Rows of other days that belong to these would have made their own day an affected one.
        rows = stored.where(F.col("log_date").isin([F.lit(d) for d in days])).withColumn("log_date", event_day)
        return self._replace(rows, days, rebuilt=False)

    def expire_days(self, days: Iterable) -> None:
        """Take whole days out of the store, for good: replayed batches do not bring them back."""
        self.replace_days(self.spark.createDataFrame([], FLOW_SCHEMA), days)


def flow_range_scan(flows: DataFrame, start_date, end_date) -> DataFrame:
    """Rows whose ``log_date`` lies in ``[start_date, end_date]``; an empty range
    (start after end) gives no rows."""
    return flows.where(
        F.col("log_date").between(F.lit(_as_date(start_date)), F.lit(_as_date(end_date)))
    )


def retention_plan(flows: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Stored days older than the retention period with their row counts.

    A day expires when ``log_date < as_of - days``; ``days = 0`` keeps everything.
    """
    if days <= 0:
        return flows.where(F.lit(False)).groupBy("log_date").agg(F.count(F.lit(1)).alias("rows"))
    cutoff = _as_date(as_of) - dt.timedelta(days=days)
    return flows.where(F.col("log_date") < F.lit(cutoff)).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows")
    )


def apply_retention(store: FlowStore, as_of, days: int = 365, apply: bool = False) -> DataFrame:
    """Report (and with ``apply``, remove) the expired days of a store.

    The returned frame is computed before anything is removed.
    """
    plan = stable_copy(retention_plan(store.read(), as_of, days))
    if apply:
        expired = [r.log_date for r in plan.select("log_date").collect()]
        store.expire_days(expired)
    return plan


class CounterStore:
    """Ingest counter rows, one per (ingest day, batch); a replayed batch replaces its rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write_batch(self, counters: DataFrame, tag: str) -> None:
        rows = counters.withColumn("batch_id", F.lit(tag)).select(*INGEST_STATS_SCHEMA.fieldNames())
        (
            rows.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "batch_id")
            .parquet(self.root)
        )

    def read(self) -> DataFrame:
        if not _path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], INGEST_STATS_SCHEMA)
        return self.spark.read.schema(INGEST_STATS_SCHEMA).option("basePath", self.root).parquet(self.root)

    def totals(self) -> DataFrame:
        """Counter rows summed per ingest day."""
        return sum_counters(self.read())


def sum_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ingest_date").agg(
        F.sum("lines_processed").cast("long").alias("lines_processed"),
        F.sum("lines_inserted").cast("long").alias("lines_inserted"),
        F.sum("lines_filtered").cast("long").alias("lines_filtered"),
        F.sum("lines_failed").cast("long").alias("lines_failed"),
        F.max("last_log_seen").alias("last_log_seen"),
    )


class QuarantineStore:
    """Rejected lines with their reason, one directory per (landing day, batch)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write_batch(self, rejected: DataFrame, tag: str, tz: str = "UTC") -> None:
        rows = rejected.withColumn("ingest_date", local_date(F.col("landed_at"), tz)).withColumn(
            "batch_id", F.lit(tag)
        )
        (
            rows.hint("rebalance", "ingest_date")  # a few files a day, not one from every task
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "batch_id")
            .parquet(self.root)
        )

    def read(self) -> DataFrame:
        return self.spark.read.option("basePath", self.root).parquet(self.root)

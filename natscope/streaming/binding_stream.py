"""Who holds each public address and port, followed live.

A binding is a subscriber's use of a public address and port without a silence longer
than ``idle``. Each micro-batch reduces its flows to one row per binding they form on
their own, and writes them in a folder that a replay of the batch writes anew. Reading
joins rows that lie within ``idle`` of each other, so late lines extend, join or add
bindings as if they had been on time, however the lines were cut into batches.

A binding is closed once logs have landed for longer than ``idle`` after its last flow.
Landing times tell that, not the times in the lines: a router with a wrong clock
closes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from natscope.functions.ipv4 import decode_ipv4
from natscope.operators.analytics import BINDING, joined_within, session_spans
from natscope.operators.parsing import DEFAULT_NOISE, accepted_flows, classify, raw_log_scan
from natscope.sources.landing import stream_landing
from natscope.sources.store import batch_tag, file_system
from natscope.streaming.ingest_stream import DEFAULT_TRIGGER, writer_id_of

DEFAULT_IDLE = dt.timedelta(days=1)
SPAN_SCHEMA = "nat_ip_pub long, nat_port_pub int, src_ip_priv long, first long, last long, n long"


def start_binding_stream(spark: SparkSession, landing_dir: str, bindings: str, checkpoint: str,
                         idle: dt.timedelta = DEFAULT_IDLE, noise: Iterable[str] = DEFAULT_NOISE, tz: str = "UTC",
                         trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep what :func:`read_bindings` reads under ``bindings`` while logs land."""
    noise, root = list(noise), bindings.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(writer_id_of(batch.sparkSession, checkpoint), batch_id)
        flows = accepted_flows(classify(raw_log_scan(batch), noise, tz))
        spans = session_spans(flows, int(idle.total_seconds())).select(*BINDING, "first", "last", F.col("n").cast("long").alias("n"))
        spans.write.mode("overwrite").parquet(f"{root}/spans/batch={tag}")
        batch.agg(F.max("landed_at").alias("landed_at")).write.mode("overwrite").parquet(f"{root}/landed/batch={tag}")

    writer = (stream_landing(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_bindings(spark: SparkSession, bindings: str, idle: dt.timedelta = DEFAULT_IDLE) -> DataFrame:
    """All bindings so far: addresses, port, first and last flow, number of flows, and whether it is ``closed``.

    ``idle`` may be longer than that of the stream, but not shorter.
    """
    root = bindings.rstrip("/")
    fs, path = file_system(spark, root)
    if fs.exists(path(f"{root}/landed")):
        spans = spark.read.schema(SPAN_SCHEMA).parquet(f"{root}/spans")
        landed = spark.read.schema("landed_at timestamp").parquet(f"{root}/landed").agg(F.max("landed_at")).first()[0]
    else:
        spans, landed = spark.createDataFrame([], SPAN_SCHEMA), None
    joined = joined_within(spans, BINDING, int(idle.total_seconds()) * 1_000_000)
    start, end = F.timestamp_micros("first").alias("binding_start"), F.timestamp_micros("last").alias("binding_end")
    return joined.select(decode_ipv4(F.col("nat_ip_pub")).alias("nat_ip_pub"), "nat_port_pub",
                         decode_ipv4(F.col("src_ip_priv")).alias("src_ip_priv"), start, end, F.col("n").alias("flows"),
                         (F.timestamp_micros("last") + F.lit(idle) < F.lit(landed)).alias("closed"))

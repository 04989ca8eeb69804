"""Continuous syslog routing: tag arriving messages and append the rendered
lines to the raw landing folder that the ingest stream reads."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from natscope.operators.syslog import DEFAULT_ROUTERS, syslog_routing
from natscope.schemas import SYSLOG_MESSAGE_SCHEMA
from natscope.sources.store import batch_tag, file_system
from natscope.streaming.ingest_stream import DEFAULT_TRIGGER, writer_id_of


def start_syslog_routing_stream(spark: SparkSession, inbox_dir: str, routed_dir: str, landing_dir: str,
                                checkpoint: str, routers: Iterable[str] = DEFAULT_ROUTERS,
                                app_program: str | None = None, available_now: bool = False,
                                trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Route messages arriving as Parquet files in ``inbox_dir``.

    Per micro-batch: the routed rows go to ``routed_dir`` and the rendered
    lines to one folder of text files under ``landing_dir``. Both are keyed by
    (writer, batch id). A replayed batch replaces its rows, but leaves lines that
    have landed alone, since an ingest may have read those files already.
    """
    messages = spark.readStream.schema(SYSLOG_MESSAGE_SCHEMA).parquet(inbox_dir)
    routers = list(routers)
    owner: dict[str, str] = {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if "writer" not in owner:
            owner["writer"] = writer_id_of(batch.sparkSession, checkpoint)
        tag = batch_tag(owner["writer"], batch_id)
        routed = syslog_routing(batch, routers, app_program).withColumn("batch", F.lit(tag)).cache()
        try:
            (
                routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch").parquet(routed_dir)
            )
            _publish_lines(routed.select(F.col("line").alias("value")), landing_dir, tag)
        finally:
            routed.unpersist()

    writer = messages.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _publish_lines(lines: DataFrame, landing_dir: str, tag: str) -> None:
    """Land the lines of one batch, all at once and only once."""
    spark = lines.sparkSession
    fs, path = file_system(spark, landing_dir)
    landed = path(f"{landing_dir}/batch={tag}")
    if fs.exists(landed):
        return
    # Readers skip folders whose names start with an underscore.
    draft = f"{landing_dir}/_draft-{uuid.uuid4().hex}"
    lines.write.option("lineSep", "\n").text(draft)
    if not fs.rename(path(draft), landed):
        raise RuntimeError(f"could not move the routed lines to {landed}")


def read_routed(spark: SparkSession, routed_dir: str) -> DataFrame:
    return spark.read.schema("ts TIMESTAMP, sender_ip STRING, tag STRING, line STRING, batch STRING") \
        .option("basePath", routed_dir).parquet(routed_dir).drop("batch")

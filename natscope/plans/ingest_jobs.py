"""Packaged ingest jobs over a table folder holding ``raw_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.functions.ipv4 import decode_ipv4 as decode_ipv4_expr
from natscope.functions.ipv4 import encode_ipv4 as encode_ipv4_expr
from natscope.operators import monitoring, parsing, syslog
from natscope.plans.defaults import TZ, Tables
from natscope.plans.ingest import IngestTargets, ingest_lines, files_fingerprint
from natscope.plans.ingest import ingest_stats as ingest_stats_op
from natscope.session import work_dir
from natscope.sources.store import FlowStore
from natscope.sources.text_index import TextIndex


def raw_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines cleaned of invalid bytes and surrounding white space, blanks skipped."""
    return parsing.raw_log_scan(Tables(spark, tables_dir).raw_lines)


def noise_filter(spark: SparkSession, tables_dir: str, noise=parsing.DEFAULT_NOISE) -> DataFrame:
    """Cleaned lines without the configured DNS noise."""
    return parsing.noise_filter(raw_log_scan(spark, tables_dir), noise)


def parse_nat_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text fields of every translated flow line."""
    return parsing.parse_nat_flows(raw_log_scan(spark, tables_dir)).drop("landing_file", "landed_at")


def parse_plain_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text fields of every line that only matches the untranslated grammar."""
    return parsing.parse_plain_flows(raw_log_scan(spark, tables_dir)).drop("landing_file", "landed_at")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = raw_log_scan(spark, tables_dir)
    return parsing.parse_fields(lines).where(F.col("matched"))


def resolve_timestamps(spark: SparkSession, tables_dir: str, tz: str = TZ) -> DataFrame:
    """Full instants of the year-less times of every parsed line."""
    return parsing.resolve_timestamps(_parsed(spark, tables_dir), tz)


def normalize_flows(spark: SparkSession, tables_dir: str, tz: str = TZ) -> DataFrame:
    """Typed, validated flow rows of every parsed line (noise not removed)."""
    return parsing.normalize_flows(_parsed(spark, tables_dir), tz)


def classify_lines(spark: SparkSession, tables_dir: str, noise=parsing.DEFAULT_NOISE,
                   tz: str = TZ) -> DataFrame:
    """One ingest outcome (and failure reason) per cleaned line."""
    return parsing.classify_lines(raw_log_scan(spark, tables_dir), noise, tz)


def ingest_stats(spark: SparkSession, tables_dir: str, noise=parsing.DEFAULT_NOISE,
                 tz: str = TZ) -> DataFrame:
    """Processed, inserted, filtered and failed lines per landing day."""
    return ingest_stats_op(Tables(spark, tables_dir).raw_lines, noise, tz)


def ingest_batch(spark: SparkSession, tables_dir: str, noise=parsing.DEFAULT_NOISE,
                 tz: str = TZ, target_root: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Ingest all landed lines into a flow store (plus counters and quarantine)
    and return the store read back.

    Without ``batch_id``, the table's files name the batch: ingesting the same files
    again replaces their rows, and a table of other files adds to the store.
    """
    targets = IngestTargets.under(target_root or work_dir(spark, "ingest"))
    lines = Tables(spark, tables_dir).raw_lines
    ingest_lines(spark, lines, targets, batch_id=batch_id or files_fingerprint(lines),
                 writer_id="batch", noise=noise, tz=tz)
    return FlowStore(spark, targets.flows).read()


def encode_ipv4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address filter typed into a search request, as its 32-bit number."""
    req = Tables(spark, tables_dir).search_requests
    fields = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in ("private_ip", "public_ip", "dest_ip")]
    )
    exploded = req.select("request_id", F.explode(fields).alias("f")).select(
        "request_id", "f.field", "f.text"
    )
    return exploded.where(F.col("text").isNotNull()).select(
        "request_id", "field", "text", encode_ipv4_expr(F.col("text")).alias("ip")
    )


def decode_ipv4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored address with its dotted text."""
    flows = Tables(spark, tables_dir).flow_records
    ips = (
        flows.select(F.col("src_ip_priv").alias("ip"))
        .union(flows.select(F.col("dst_ip").alias("ip")))
        .union(flows.select(F.col("nat_ip_pub").alias("ip")))
        .where(F.col("ip").isNotNull())
        .distinct()
    )
    return ips.select("ip", decode_ipv4_expr(F.col("ip")).alias("dotted"))


def raw_log_search(spark: SparkSession, tables_dir: str, pattern: str = r"proto (TCP|tcp).*NAT") -> DataFrame:
    """Cleaned raw lines matching a regular expression (default: NAT'd TCP flows)."""
    return syslog.raw_log_search(Tables(spark, tables_dir).raw_lines, pattern)


def raw_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the raw lines by three-character texts: in how many files and lines each occurs."""
    index = TextIndex(spark, work_dir(spark, "text-index"))
    index.add(Tables(spark, tables_dir).raw_lines)
    return index.texts()


def quarantine_report(spark: SparkSession, tables_dir: str, noise=parsing.DEFAULT_NOISE,
                      tz: str = TZ) -> DataFrame:
    """Rejected lines per landing day and failure reason."""
    classified = parsing.classify(raw_log_scan(spark, tables_dir), noise, tz)
    return parsing.quarantine_report(classified, tz)


def router_log_gaps(spark: SparkSession, tables_dir: str,
                    min_gap_seconds: int = monitoring.DEFAULT_MIN_GAP_SECONDS, tz: str = TZ) -> DataFrame:
    """Periods in which a router delivered no logs."""
    return monitoring.router_log_gaps(Tables(spark, tables_dir).raw_lines, min_gap_seconds, tz)

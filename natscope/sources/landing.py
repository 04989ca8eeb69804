"""Landed text files of raw syslog lines, read once (batch) or as they arrive (stream)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A time in the name of a file or of the folder around it, such as 20260105T123000 or 2026-01-05T12:30.
STAMP = r"(\d{4})-?(\d\d)-?(\d\d)[T_](\d\d)(?::|%3A)?(\d\d)(?:(?::|%3A)?(\d\d))?"


def landing_time(path: Column, modified: Column, tz: str = "UTC") -> Column:
    """When a file landed: the time stated by its name or folder, else its modification time.

    Copying or restoring a file changes the latter, and with it perhaps the year of its lines.
    """
    text = F.regexp_extract(F.substring_index(path, "/", -2), STAMP, 0)
    digits = F.translate(F.replace(text, F.lit("%3A"), F.lit("")), "-:T_", "")
    parts = [F.substring(digits, start, length).try_cast("int")
             for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    stated = F.try_make_timestamp(*parts[:5], F.coalesce(parts[5], F.lit(0)), F.lit(tz))
    return F.coalesce(stated, modified)


def group_listing(spark: SparkSession) -> None:
    """Let the session list many folders or files in a few tasks per core.

    By default, Spark starts a task for each, which takes far longer than the listing itself.
    The setting stays, since a stream lists its folder with those of its session as long as it runs.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))


def _lines(spark: SparkSession, reader, landing_dir: str | list[str], tz: str) -> DataFrame:
    # Lines end at LF only: a CR inside a line stays part of it.
    files = reader.format("text").schema("value STRING").option("lineSep", "\n").option("recursiveFileLookup", "true")
    path = F.col("_metadata.file_path")
    landed_at = landing_time(path, F.col("_metadata.file_modification_time"), tz)
    group_listing(spark)
    return files.load(landing_dir).select("value", path.alias("landing_file"), landed_at.alias("landed_at"))


def read_landing(spark: SparkSession, landing_dir: str | list[str], tz: str = "UTC") -> DataFrame:
    """All lines (value, landing_file, landed_at) of a landing folder, or of some files."""
    return _lines(spark, spark.read, landing_dir, tz)


def stream_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                   tz: str = "UTC") -> DataFrame:
    """The same lines as a stream, which goes on with files that land later."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(spark, reader, landing_dir, tz)

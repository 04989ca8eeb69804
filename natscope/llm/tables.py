"""Work tables in the shared folder, and a key for rows whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.session import work_dir

LARGE_ROWS = 4  # of a row group, where each may have some MB


def stored(df: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later stages, and tasks repeated after an executor was
    lost, read the files instead of computing the rows again. With ``large_rows``, a
    task that writes or reads them holds a few at a time, not a hundred or more.
    """
    path = work_dir(df.sparkSession, purpose) + "/rows"
    (df.write.option("parquet.block.row.count.limit", LARGE_ROWS) if large_rows else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Let this session hand Python tasks 1,000 rows or about 16 MB at a time: a task holds whole batches of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def row_key(id_col: str, text_col: str) -> Column:
    """The same for rows of equal id and text only (up to 64-bit hash collisions)."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.col(id_col).isNull(), F.col(text_col).isNull())

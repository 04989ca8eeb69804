"""Readers for the input tables of a table folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natscope.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    Columns are selected by name, so the scan reads only what the plan needs
    (Catalyst prunes the rest) and a file with extra columns still loads.
    """
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())

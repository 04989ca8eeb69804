"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one
before it kept. :func:`run` writes every stage's result to the shared work folder
and reads it again, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.llm import credentials, packing, parity_join, quality, suffix_index
from natscope.llm.tables import small_batches, stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the ``labels`` table, rejects. A null text counts as empty."""
    small_batches(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    network = quality.train(docs, labels)
    return docs.where(quality.score(network, F.col("text")) >= quality.ACCEPT)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the first in the table; ids may be missing or repeated.

    Documents with null texts, or without words, resemble no other and stay.
    """
    small_batches(spark)
    # Written once, since another scan may split the files differently and so number the rows anew.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = parity_join.near_copies(rows.select("row", F.col("doc.text").alias("text")), "row")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts.

    Every document stays, if need be with an empty text; a null text stays null.
    """
    small_batches(spark)
    cut = suffix_index.remove_repeats(docs).select("doc", suffix_index.readable("kept").alias("kept"), "n_removed")
    return _with_text(cut.select("doc", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc.text")).alias("new")))


def without_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind; a null text stays null."""
    small_batches(spark)
    return _with_text(docs.select(F.struct("*").alias("doc"), credentials.redacted("text").alias("new")))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences: one row per piece, with its token ids. A null text is an empty one."""
    small_batches(spark)
    return packing.pack(docs)


def _with_text(rows: DataFrame) -> DataFrame:
    """The columns of ``doc`` with the text ``new``, whose characters are counted anew."""
    changed = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    columns = rows.schema["doc"].dataType.fieldNames()
    return rows.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in columns))


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("credentials", without_credentials),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

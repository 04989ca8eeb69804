"""Packaged jobs over a folder of tables, each ``(spark, tables_dir)``.

They apply an operator to its whole table and add digests by which results can be
compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.llm import (credentials, language, lexical_search, packing, parity_join, pieces, quality, shard_table, small_world,
                          suffix_index, vector_approximation, vector_codes, word_pieces)
from natscope.llm.tables import small_batches, stored

SHARDS = tuple(f"shard-{i:03}" for i in range(100))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """The fold of a row for held-out measurement, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % folds


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: one row per piece, with a checksum of its ids."""
    return packing.pack(_table(spark, tables_dir, "documents"), with_ids=False).drop("ids")


def exact_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products for every 50th vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_approximation.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out).select("text", F.col("lang").alias("label")))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest neighbours by inner product of every 20th vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return small_world.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word shingles are similar, each named by its smallest id."""
    return parity_join.near_copies(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    cut = suffix_index.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of a hundred, that stores each document."""
    return shard_table.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the kinds found by pattern alone, and all spans."""
    found = credentials.credentials(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def only(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = ("assign", "access", "hex")
    return found.select("doc_id", *(F.size(only(k)).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(listed(only(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _fold("doc_id", 5) == 0
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    network = quality.train(docs, known)
    return quality.scored(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again: number and checksum of the ids, and whether the text came back."""
    text = F.coalesce("text", F.lit(""))
    coded = _table(spark, tables_dir, "documents").select("doc_id", text.alias("text"), pieces.encode(text).alias("ids"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"),
                        (pieces.decode("ids") == F.col("text")).alias("restored"))


def word_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by a merge vocabulary with word ends and decoded again: number of ids and digests."""
    coded = _table(spark, tables_dir, "documents").select("doc_id", word_pieces.encode("text").alias("ids"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(word_pieces.decode("ids"), 256).alias("decoded_sha256"))


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of four bytes, with its error and the error of all vectors with its label."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.learn_codebooks(vectors)
    coded = stored(vector_codes.compress(vectors, codebooks).select(
        "row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "row.label"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    found = lexical_search.ranked(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")

"""Name dictionaries for interfaces, protocols and states, and the star-schema
encoding of flows against them.

Dictionaries hold ``(kind, id, name)``. Extending them keeps every existing id
and gives new names of a kind the next ids in code-point order of the name
(Spark compares strings by UTF-8 bytes, which is code-point order). The set of
distinct names is tiny next to the flows, so the joins that encode and decode
are broadcast hash joins chosen by Spark's own size estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.schemas import FLOW_COLUMNS

KIND_INTERFACE = "interface"
KIND_PROTOCOL = "protocol"
KIND_STATE = "state"


def observed_names(flows: DataFrame, with_date: bool = False) -> DataFrame:
    """Distinct (kind, name) pairs used by the flows; optionally with the first
    ``log_date`` each appeared on. Interfaces in and out share one kind; NULL
    states are ignored."""
    pairs = F.array(
        F.struct(F.lit(KIND_INTERFACE).alias("kind"), F.col("interface_in").alias("name")),
        F.struct(F.lit(KIND_INTERFACE).alias("kind"), F.col("interface_out").alias("name")),
        F.struct(F.lit(KIND_PROTOCOL).alias("kind"), F.col("protocol").alias("name")),
        F.struct(F.lit(KIND_STATE).alias("kind"), F.col("state").alias("name")),
    )
    exploded = flows.select("log_date", F.explode(pairs).alias("p")).select(
        "log_date", "p.kind", "p.name"
    ).where(F.col("name").isNotNull())
    if with_date:
        return exploded.groupBy("kind", "name").agg(F.min("log_date").alias("first_date"))
    return exploded.select("kind", "name").distinct()


def _existing(dims: DataFrame) -> DataFrame:
    # Rows equal in (kind, id) are copies; keep one of each.
    return dims.select("kind", "id", "name").distinct()


def _next_ids(existing: DataFrame, new_names: DataFrame, order) -> DataFrame:
    top = existing.groupBy("kind").agg(F.max("id").alias("_max_id"))
    numbered = new_names.join(top, "kind", "left").withColumn(
        "id",
        (F.coalesce(F.col("_max_id"), F.lit(0))
         + F.row_number().over(Window.partitionBy("kind").orderBy(*order))).cast("int"),
    )
    return numbered.drop("_max_id")


def build_dimensions(flows: DataFrame, dims: DataFrame) -> DataFrame:
    """``dims`` plus one row per (kind, name) of the flows not yet in it.

    Running it again on its own output adds nothing.
    """
    existing = _existing(dims)
    new_names = observed_names(flows).join(existing.select("kind", "name"), ["kind", "name"], "left_anti")
    added = _next_ids(existing, new_names, [F.col("name")])
    return existing.unionByName(added.select("kind", "id", "name"))


def incremental_dimensions(flows: DataFrame, dims: DataFrame) -> DataFrame:
    """Dictionaries grown day by day in ``log_date`` order, with ``first_date``.

    Replaying days in order, a name gets an id when the first day using it is
    processed, after every name of earlier days and in code-point order among
    that day's new names. That is the same as numbering all new names by
    (first day seen, name), which one ranked aggregate computes directly.
    """
    existing = _existing(dims)
    firsts = observed_names(flows, with_date=True).join(
        existing.select("kind", "name"), ["kind", "name"], "left_anti"
    )
    added = _next_ids(existing, firsts, [F.col("first_date"), F.col("name")])
    return existing.withColumn("first_date", F.lit(None).cast("date")).unionByName(
        added.select("kind", "id", "name", "first_date")
    )


def _lookup(dims: DataFrame, kind: str, prefix: str) -> DataFrame:
    return dims.where(F.col("kind") == kind).select(
        F.col("name").alias(f"{prefix}_name"), F.col("id").alias(f"{prefix}_id")
    )


ENCODED_COLUMNS = [
    "ts", "interface_in_id", "interface_out_id", "state_id", "protocol_id",
    "src_ip_priv", "src_port_priv", "dst_ip", "dst_port", "nat_ip_pub", "nat_port_pub", "log_date",
]


def encode_flows(flows: DataFrame, dims: DataFrame) -> DataFrame:
    """Replace the four names with their ids; a name missing from its kind gives NULL.

    Left joins keep every flow row, repeats included.
    """
    # Once cached and counted, the dictionary has a size that Spark knows and can
    # broadcast by. An estimate from the flows it was built of would be far too large,
    # and shuffling all flows by a protocol or state that most of them share is slow.
    d = _existing(dims).cache()
    d.count()
    out = flows
    for column, kind, prefix in (
        ("interface_in", KIND_INTERFACE, "_ii"),
        ("interface_out", KIND_INTERFACE, "_io"),
        ("protocol", KIND_PROTOCOL, "_pr"),
        ("state", KIND_STATE, "_st"),
    ):
        out = out.join(_lookup(d, kind, prefix), F.col(column) == F.col(f"{prefix}_name"), "left")
    return out.select(
        "ts",
        F.col("_ii_id").alias("interface_in_id"),
        F.col("_io_id").alias("interface_out_id"),
        F.col("_st_id").alias("state_id"),
        F.col("_pr_id").alias("protocol_id"),
        "src_ip_priv", "src_port_priv", "dst_ip", "dst_port", "nat_ip_pub", "nat_port_pub", "log_date",
    )


def decode_flows(encoded: DataFrame, dims: DataFrame) -> DataFrame:
    """Ids back to names: inner joins on both interfaces and the protocol (an
    unknown id drops the row), a left join on the state (unknown -> NULL)."""
    d = _existing(dims)

    def ids(kind, prefix):
        return d.where(F.col("kind") == kind).select(
            F.col("id").alias(f"{prefix}_key"), F.col("name").alias(f"{prefix}_name")
        )

    out = (
        encoded.join(ids(KIND_INTERFACE, "_ii"), F.col("interface_in_id") == F.col("_ii_key"), "inner")
        .join(ids(KIND_INTERFACE, "_io"), F.col("interface_out_id") == F.col("_io_key"), "inner")
        .join(ids(KIND_PROTOCOL, "_pr"), F.col("protocol_id") == F.col("_pr_key"), "inner")
        .join(ids(KIND_STATE, "_st"), F.col("state_id") == F.col("_st_key"), "left")
    )
    return out.select(
        "ts",
        F.col("_ii_name").alias("interface_in"),
        F.col("_io_name").alias("interface_out"),
        F.col("_st_name").alias("state"),
        F.col("_pr_name").alias("protocol"),
        "src_ip_priv", "src_port_priv", "dst_ip", "dst_port", "nat_ip_pub", "nat_port_pub", "log_date",
    ).select(*FLOW_COLUMNS)


def decode_by_source(encoded: DataFrame, names: DataFrame, source: str) -> DataFrame:
    """Ids to names, each row by the dictionaries of its own ``source``.

    ``names`` holds ``kind, id, name`` for every source. The columns interface_in,
    interface_out, protocol and state are added; an id without a name gives NULL.
    """
    known = names.groupBy(source, "kind", "id").agg(F.min("name").alias("name"))
    out = encoded
    for column, kind in (("interface_in", KIND_INTERFACE), ("interface_out", KIND_INTERFACE),
                         ("protocol", KIND_PROTOCOL), ("state", KIND_STATE)):
        lookup = known.where(F.col("kind") == kind).select(
            source, F.col("id").alias(f"{column}_id"), F.col("name").alias(column))
        out = out.join(lookup, [source, f"{column}_id"], "left")
    return out

"""Who owned a network at the time of a flow, from a dated catalogue of nested networks.

Small networks lie inside larger ones, and tenants come and go. The catalogue is
first cut into address ranges without overlaps: every entry starts a new range at its
first address and after its last one. Each range then keeps the entries around it,
at most one per length and period. A flow falls into one range, and its owner is the
entry of greatest length that was valid at the time.

Ranges end at the borders of /16 networks, whose number is the key by which flows find
theirs. Only the catalogue is cut, sorted and spread; flows are joined once and summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.functions.ipv4 import cidr_bounds, decode_ipv4
from natscope.operators.enrich import BUCKET_BITS, DEFAULT_LABELS, AsnLabels, is_non_public, owner_labels
from natscope.operators.parsing import fence


class CatalogueConflictError(ValueError):
    """The catalogue is malformed, or names two owners of one network for the same time."""


def dated_catalogue(entries: DataFrame) -> DataFrame:
    """Checked entries with their bounds ``lo``, ``hi`` and ``prefix``.

    ``entries`` has ``network`` (``a.b.c.d/n``), ``valid_from``, ``valid_to``, ``asn``,
    ``org`` and ``country``. Validity includes its start but not its end; a null means
    no limit on that side. Entries that are never valid are left out.
    """
    lo, hi, prefix = cidr_bounds(F.col("network"))
    # Fenced, so that no later use of a bound or of the network's text repeats the work behind it.
    labels = [F.col(c) for c in ("network", "valid_from", "valid_to", "asn", "org", "country")]
    known = fence(fence(entries, labels), [*labels, lo.alias("lo"), hi.alias("hi"), prefix.alias("prefix")])
    malformed = known.where("lo IS NULL").select("network").limit(5).collect()
    if malformed:
        raise CatalogueConflictError(f"malformed networks: {', '.join(str(r.network) for r in malformed)}")
    known = known.where("valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to")
    in_time = Window.partitionBy("lo", "prefix").orderBy(F.col("valid_from").asc_nulls_first())
    following = known.select("network", "valid_to", F.lead("valid_from").over(in_time).alias("next_from"),
                             F.lead("lo").over(in_time).isNotNull().alias("followed"))
    clash = following.where("followed AND (valid_to IS NULL OR next_from IS NULL OR next_from < valid_to)").limit(5).collect()
    if clash:
        raise CatalogueConflictError(f"two owners at one time: {', '.join(r.network for r in clash)}")
    return known


def owner_ranges(catalogue: DataFrame) -> DataFrame:
    """``bucket, first, last, owners``: ranges that don't overlap, each with the entries around it."""
    size = 1 << BUCKET_BITS
    buckets = F.explode(F.sequence(F.shiftright("lo", BUCKET_BITS), F.shiftright("hi", BUCKET_BITS)))
    spread = catalogue.select("lo", "hi", buckets.alias("bucket"))
    start = F.col("bucket") * size
    borders = F.array(F.greatest("lo", start), F.least(F.col("hi") + 1, start + size))
    in_order = Window.partitionBy("bucket").orderBy("first")
    ranges = (
        spread.select("bucket", F.explode(borders).alias("first")).distinct()
        .withColumn("last", F.lead("first").over(in_order) - 1).where("last IS NOT NULL")
    )
    # The networks around an address are its beginnings of every length: at most 33 keys for a range.
    cut = F.expr("shiftright(first, 32 - prefix)")
    lengths = ranges.withColumn("prefix", F.explode(F.sequence(F.lit(0), F.lit(32)))).withColumn("cut", cut)
    entries = catalogue.select(
        "prefix", F.expr("shiftright(lo, 32 - prefix)").alias("cut"),
        F.struct("prefix", "valid_from", "valid_to", "lo", "asn", "org", "country").alias("owner"))
    return lengths.join(entries, ["prefix", "cut"]).groupBy("bucket", "first", "last").agg(
        F.collect_list("owner").alias("owners"))


def network_owners(flows: DataFrame, entries: DataFrame, labels: AsnLabels = DEFAULT_LABELS) -> DataFrame:
    """Per destination and owner: the owner's network and labels, number of flows, first and last time seen.

    The owner is the entry with the longest prefix among those that hold ``dst_ip`` and
    are valid at ``ts``. Private and uncatalogued addresses have a null network.
    """
    ranges = owner_ranges(dated_catalogue(entries))
    ip = F.col("dst_ip")
    here = (F.shiftright(ip, BUCKET_BITS) == F.col("bucket")) & ip.between(F.col("first"), F.col("last")) & ~is_non_public(ip)
    valid = F.filter("owners", lambda o: (o["valid_from"].isNull() | (o["valid_from"] <= F.col("ts")))
                     & (o["valid_to"].isNull() | (F.col("ts") < o["valid_to"])))
    owned = flows.select("dst_ip", "ts").join(ranges, here, "left").select("dst_ip", "ts", F.array_max(valid).alias("owner"))
    # An address has one owner of each length at a time, and owners of equal labels are one.
    seen = owned.groupBy("dst_ip", *(F.col(f"owner.{c}").alias(c) for c in ("lo", "prefix", "asn", "org", "country"))).agg(
        F.count(F.lit(1)).alias("flows"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    network = F.concat(decode_ipv4(F.col("lo")), F.lit("/"), F.col("prefix").cast("string"))
    named = owner_labels(ip, F.col("lo").isNotNull(), F.col("asn"), F.col("org"), F.col("country"), labels)[:3]
    return seen.select(decode_ipv4(ip).alias("ip"), network.alias("network"), *named, "flows", "first_seen", "last_seen")

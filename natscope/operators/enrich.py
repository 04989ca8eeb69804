"""Destination classification and AS-number enrichment.

The AS catalogue is a table of CIDR networks. Looking an address up in it is a
range join; a bare ``ip BETWEEN lo AND hi`` condition would give Spark no
equi-join key and fall back to a nested-loop join. Instead every network is
exploded into the /16 buckets it covers and the join runs on the bucket
(``ip >> 16``) as a hash key, with the range test as a residual condition.
Networks must not overlap, or an address would match twice; that is verified
with a distributed equi-join before the catalogue is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natscope.functions.ipv4 import cidr_bounds, decode_ipv4

# Destination ranges that are not public: 10.0.0.0/8, 172.16.0.0/12,
# 192.168.0.0/16, 127.0.0.0/8 and 0.0.0.0/8, as inclusive number ranges.
NON_PUBLIC_RANGES = [
    (167772160, 184549375),
    (2886729728, 2887778303),
    (3232235520, 3232301055),
    (2130706432, 2147483647),
    (0, 16777215),
]

BUCKET_BITS = 16


class CatalogueOverlapError(ValueError):
    """The AS catalogue holds networks that overlap."""


@dataclass(frozen=True)
class AsnLabels:
    """Labels written by the enrichment; override any of them per call."""

    private_asn: str = "Privado"
    private_org: str = "Rede Privada (RFC1918)"
    private_country: str = "Local"
    private_source: str = "local"
    catalogue_source: str = "maxmind"
    missing: str = "N/A"
    uncatalogued_org: str = "IP não catalogado"
    asn_prefix: str = "AS"


DEFAULT_LABELS = AsnLabels()


def is_non_public(ip: Column) -> Column:
    """True for an address in one of the private, loopback or zero ranges."""
    cond = F.lit(False)
    for lo, hi in NON_PUBLIC_RANGES:
        cond = cond | ip.between(lo, hi)
    return cond


def public_destinations(flows: DataFrame) -> DataFrame:
    """Flows whose destination is outside the non-public ranges.

    100.64.0.0/10, link-local and multicast count as public.
    """
    return flows.where(~is_non_public(F.col("dst_ip")))


def prepare_catalogue(asn_ranges: DataFrame) -> DataFrame:
    """CIDR rows -> (network, lo, hi, prefix, asn, org, country)."""
    lo, hi, prefix = cidr_bounds(F.col("network"))
    return asn_ranges.select(
        "network", lo.alias("lo"), hi.alias("hi"), prefix.alias("prefix"), "asn", "org", "country"
    ).where(F.col("lo").isNotNull())


def find_overlaps(catalogue: DataFrame) -> DataFrame:
    """Pairs of distinct catalogue networks that share addresses.

    Two CIDR networks overlap exactly when one contains the other, i.e. when
    the shorter one's prefix equals the longer one's address cut to that length.
    Each network is exploded into its prefixes of every length up to its own
    (at most 33 rows) and equi-joined with the networks themselves on
    (length, cut address), so the check is a hash join, not a pairwise scan.
    """
    ancestors = catalogue.select(
        F.col("network").alias("inner_network"),
        F.explode(F.sequence(F.lit(0), F.col("prefix"))).alias("m"),
        F.col("lo").alias("inner_lo"),
    ).select(
        "inner_network", "m", F.expr("shiftright(inner_lo, 32 - m)").alias("cut")
    )
    outers = catalogue.select(
        F.col("network").alias("outer_network"),
        F.col("prefix").alias("m"),
        F.expr("shiftright(lo, 32 - prefix)").alias("cut"),
    )
    return ancestors.join(outers, ["m", "cut"]).where(
        F.col("inner_network") != F.col("outer_network")
    ).select("outer_network", "inner_network")


def validated_catalogue(asn_ranges: DataFrame) -> DataFrame:
    """Prepared catalogue; raises :class:`CatalogueOverlapError` if networks are malformed, repeated or overlap."""
    catalogue = prepare_catalogue(asn_ranges)
    malformed = asn_ranges.where(cidr_bounds(F.col("network"))[0].isNull()).select("network").limit(5).collect()
    if malformed:
        raise CatalogueOverlapError(f"AS catalogue networks are malformed: {', '.join(str(r.network) for r in malformed)}")
    repeated = catalogue.groupBy("lo", "prefix").agg(F.min("network").alias("network"), F.count(F.lit(1)).alias("n"))
    twice = repeated.where("n > 1").limit(5).collect()
    if twice:
        raise CatalogueOverlapError(f"AS catalogue lists networks more than once: {', '.join(r.network for r in twice)}")
    clash = find_overlaps(catalogue).limit(5).collect()
    if clash:
        pairs = ", ".join(f"{r.outer_network} contains {r.inner_network}" for r in clash)
        raise CatalogueOverlapError(f"AS catalogue networks overlap: {pairs}")
    return catalogue


def owner_labels(ip: Column, found: Column, number: Column, name: Column, place: Column,
                 labels: AsnLabels = DEFAULT_LABELS) -> list[Column]:
    """``asn``, ``org``, ``country`` and ``source`` of an address, given the entry ``found`` for it, if any."""
    missing = F.lit(labels.missing)
    private = is_non_public(ip)
    asn = (
        F.when(ip.isNull(), missing)
        .when(private, F.lit(labels.private_asn))
        .when(found, F.when(F.coalesce(number, F.lit(0)) == 0, missing)
              .otherwise(F.concat(F.lit(labels.asn_prefix), number.cast("string"))))
        .otherwise(missing)
    )
    org = (
        F.when(ip.isNull(), missing)
        .when(private, F.lit(labels.private_org))
        .when(found, F.coalesce(name, missing))
        .otherwise(F.lit(labels.uncatalogued_org))
    )
    country = (
        F.when(ip.isNull(), missing)
        .when(private, F.lit(labels.private_country))
        .when(found, F.coalesce(place, missing))
        .otherwise(missing)
    )
    source = (
        F.when(ip.isNull(), F.lit(None).cast("string"))
        .when(private, F.lit(labels.private_source))
        .otherwise(F.lit(labels.catalogue_source))
    )
    return [asn.alias("asn"), org.alias("org"), country.alias("country"), source.alias("source")]


def asn_lookup(addresses: DataFrame, catalogue: DataFrame, ip_col: str = "ip",
               labels: AsnLabels = DEFAULT_LABELS) -> DataFrame:
    """Add ``asn``, ``org``, ``country`` and ``source`` to each row of ``addresses``.

    First rule that applies: non-public range -> the private labels; inside a
    catalogued network -> its AS number (``AS<n>``, or missing when 0/NULL),
    organisation and country; otherwise uncatalogued. A NULL address gets the
    missing label three times and a NULL source.
    """
    buckets = catalogue.select(
        F.explode(
            F.sequence(F.shiftright("lo", BUCKET_BITS), F.shiftright("hi", BUCKET_BITS))
        ).alias("_bucket"),
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        F.col("asn").alias("_asn"),
        F.col("org").alias("_org"),
        F.col("country").alias("_country"),
    )
    ip = F.col(ip_col)
    probe = addresses.withColumn("_probe_bucket", F.shiftright(ip, BUCKET_BITS))
    joined = probe.join(
        buckets,
        (F.col("_probe_bucket") == F.col("_bucket")) & ip.between(F.col("_lo"), F.col("_hi")),
        "left",
    )
    return joined.select(
        *[F.col(c) for c in addresses.columns],
        *owner_labels(ip, F.col("_lo").isNotNull(), F.col("_asn"), F.col("_org"), F.col("_country"), labels),
    )


def asn_enrich(flows: DataFrame, asn_ranges: DataFrame, labels: AsnLabels = DEFAULT_LABELS) -> DataFrame:
    """One row per distinct destination address with its dotted text and labels."""
    catalogue = validated_catalogue(asn_ranges)
    distinct_ips = flows.select(F.col("dst_ip").alias("ip")).distinct()
    enriched = asn_lookup(distinct_ips, catalogue, "ip", labels)
    return enriched.select(
        decode_ipv4(F.col("ip")).alias("ip"), "asn", "org", "country", "source"
    )

"""IPv4 address codecs as Spark column expressions.

Addresses are stored as unsigned 32-bit numbers in a BIGINT column, which keeps
equality filters pushable into the Parquet scan and grouping on a fixed-width key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IPV4 = 4294967295

# Four dot-separated numbers from 0 to 255 of ASCII digits, without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
DOTTED_QUAD = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def encode_ipv4(col: Column) -> Column:
    """Dotted text -> 0..2^32-1, or NULL when the text is not a valid address.

    Valid means exactly four parts of ASCII digits, each 0-255, none with a
    leading zero. Nothing is trimmed: padded text gives NULL.
    """
    # The test stands inside, not around the sum: what is needed under every condition is split once.
    parts = F.split(F.when(col.rlike(DOTTED_QUAD), col), r"\.")
    octets = [F.get(parts, i).cast("long") for i in range(4)]
    return (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )


def decode_ipv4(col: Column) -> Column:
    """0..2^32-1 -> dotted text; NULL (or a number outside the range) gives NULL."""
    c = col.cast("long")
    text = F.format_string(
        "%d.%d.%d.%d",
        F.shiftright(c, 24),
        F.shiftright(c, 16).bitwiseAND(255),
        F.shiftright(c, 8).bitwiseAND(255),
        c.bitwiseAND(255),
    )
    return F.when(c.between(0, MAX_IPV4), text)


def ipv4_literal(text: str | None) -> int | None:
    """Driver-side twin of :func:`encode_ipv4` for query parameters.

    Used to turn a filter typed by an analyst into a constant once, so the
    comparison that reaches the scan is a plain ``BIGINT = literal``.
    """
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4:
        return None
    value = 0
    for p in parts:
        if not p or len(p) > 3 or not all("0" <= ch <= "9" for ch in p):
            return None
        if len(p) > 1 and p[0] == "0":
            return None
        n = int(p)
        if n > 255:
            return None
        value = value * 256 + n
    return value


def ipv4_text(value: int) -> str:
    """Driver-side rendering of one address number, for messages and labels."""
    return ".".join(str((value >> s) & 255) for s in (24, 16, 8, 0))


def cidr_bounds(network: Column) -> tuple[Column, Column, Column]:
    """Split CIDR text ``a.b.c.d/n`` into (first address, last address, n)."""
    base = encode_ipv4(F.split(network, "/").getItem(0))
    prefix = F.get(F.split(network, "/"), 1).try_cast("int")
    size = F.pow(F.lit(2), F.lit(32) - prefix).cast("long")
    lo = base - F.pmod(base, size)
    hi = lo + size - 1
    valid = base.isNotNull() & prefix.between(0, 32)
    return F.when(valid, lo), F.when(valid, hi), F.when(valid, prefix)

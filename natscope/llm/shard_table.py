"""Stable placement of rows on shards by a lookup table.

Each shard has its own order of preference over the slots of a table whose size
is prime. The shards take turns, and each claims the first slot in its order that
is still free, so their shares differ by one slot at most, and when a shard comes
or goes few slots of the others change hands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard that owns each slot. ``slots`` must be prime and well above the number of shards."""
    from hashlib import sha256

    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and fewer than slots")
    names = sorted(shards)
    digests = [sha256(name.encode()).digest() for name in names]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner: list[str | None] = [None] * slots
    for turn in range(slots):
        i = turn % len(names)
        while owner[place[i]] is not None:
            place[i] = (place[i] + stride[i]) % slots
        owner[place[i]] = names[i]
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, slot, shard`` for every row.

    Equal ids share a shard. A row without an id is placed by its text, so that
    such rows don't pile up in one shard. The broadcast table has ``slots`` rows,
    whatever the size of the input. Other columns are ignored.
    """
    table = docs.sparkSession.createDataFrame(list(enumerate(fill(shards, slots))), "slot long, shard string")
    key = F.xxhash64(F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    placed = docs.select(F.col(id_col).alias("doc_id"), F.pmod(key, F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")

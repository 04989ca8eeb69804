"""Documents whose sets of word shingles are similar, by a join of parity sketches.

Every shingle falls by hash into one segment of its document's sketch and flips
that segment's bits (XOR with its hash). A shingle that only one of two documents
has changes one segment at most, so the number of segments in which two sketches
differ is a lower bound of the symmetric difference of the sets, and similar
documents must agree in some segments. Those are the join keys. Sketches have
about one segment for every four shingles, so their length goes by size band, and
a document near a band's upper end is sketched for the next band too.

Documents that meet in a segment form candidate clusters; within each, shingle
sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.llm.graph import components
from natscope.llm.hashing import U64, RangeHash, mix
from natscope.llm.tables import row_key, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Segments looked at for each document. Two sets that are just similar enough agree in
# a usable segment with a chance of about 0.2 each, so about one such pair in a million is
# missed; the chance falls steeply with the similarity.
SEGMENTS = 64
LEAST_SHINGLES = 3  # of a usable segment: smaller ones are shared by chance or through a common phrase
SMALL_SET = 16  # below this size, the least hashes of a set serve as keys, and no pair is missed
BLOCK_DOCS, BLOCK_SHINGLES = 4_000, 4_000_000  # of a cluster, compared in one task

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; of the whole word sequence if it is shorter.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed
    and carriage return, with A-Z in lower case.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    if not len(edges):
        return np.empty(0, U64)
    word = RangeHash(data)(edges[::2], edges[1::2])
    size = min(words, len(word))
    out = np.full(len(word) - size + 1, size, U64)
    for i in range(size):
        out = mix(out + word[i : len(word) - size + 1 + i])
    return np.unique(out)


def join_keys(found: np.ndarray) -> np.ndarray:
    """The segments of a shingle set's sketches, each as one hash of its band, place and parity."""
    n, keys = len(found), []
    if n < SMALL_SET:
        keys.append(mix(found[: n - -(-n * SIMILAR_PERCENT // 100) + 1] ^ U64(1)))
    own = (n // SMALL_SET).bit_length() - 1
    for band in range(max(own, 0), own + 2):
        if 100 * n < SIMILAR_PERCENT * (SMALL_SET << band):  # too small for any partner there
            continue
        length = round((SMALL_SET << band) * 0.35)
        sketches = -(-SEGMENTS // length)  # short ones are repeated with other hash functions
        seeds = mix(np.arange(sketches, dtype=U64) + U64(1000 * (band + 1)))
        codes = mix(found[None, :] ^ seeds[:, None])
        place = ((codes >> U64(32)) * U64(length) >> U64(32)) + np.arange(sketches, dtype=U64)[:, None] * U64(length)
        used = place < SEGMENTS
        place, codes = place[used], codes[used]
        order = np.argsort(place, kind="stable")
        place, codes = place[order], mix(codes[order])
        starts = np.flatnonzero(np.diff(place, prepend=U64(1 << 63)))
        if len(starts):
            parity = np.bitwise_xor.reduceat(codes, starts)
            enough = np.diff(starts, append=len(place)) >= LEAST_SHINGLES
            keys.append(mix(parity ^ mix(place[starts] + U64(1 << 20) * U64(band + 1)))[enough])
    return np.concatenate(keys) if keys else np.empty(0, U64)


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [shingles(t) for t in frame.text]
        yield pd.DataFrame({
            "doc_id": frame.doc_id, "row": frame.row, "n_shingles": [len(s) for s in sets],
            "node": [_set_hash(s) for s in sets],
            "keys": [join_keys(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]})


def _set_hash(found: np.ndarray) -> int | None:
    if not len(found):
        return None
    both = np.array([found.sum(), np.bitwise_xor.reduce(found)], U64)
    return int(mix(mix(both[:1]) + both[1:]).view(np.int64)[0])


def link_sets(nodes: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same nodes as all pairs of similar sets do.

    Walks from set to set. Each one reached is compared, by counting shared
    shingles, with all that are not reached yet, and so every set is left as
    soon as one link to it is known.
    """
    sizes = np.array([len(s) for s in sets])
    _, words = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    left, links, reached = np.argsort(-sizes, kind="stable"), [], []
    mark = np.zeros(words.max() + 1, bool)
    packed = None
    while len(left):
        if reached:
            at = reached.pop()
        else:
            at, left, packed = left[0], left[1:], None
        if packed is None or len(packed[0]) > 2 * len(left):
            packed = left, np.concatenate([words[starts[i] : starts[i + 1]] for i in left] or [words[:0]]), np.concatenate([[0], np.cumsum(sizes[left])[:-1]]).astype(int)
        if not len(left):
            break
        mine = words[starts[at] : starts[at + 1]]
        mark[mine] = True
        shared = np.add.reduceat(mark[packed[1]], packed[2], dtype=np.int64)
        mark[mine] = False
        near = packed[0][100 * shared >= SIMILAR_PERCENT * (sizes[at] + sizes[packed[0]] - shared)]
        near = near[np.isin(near, left)]
        if len(near):
            links += [(nodes[at], nodes[i]) for i in near]
            reached += list(near)
            left = left[~np.isin(left, near)]
    return links


def _link_group(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.drop_duplicates("node")
    links = link_sets(frame.node.tolist(), [shingles(t) for t in frame.text]) if len(frame) > 1 else []
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of five-word
    shingles is 0.75 or more; ``component_id`` is the smallest id that links
    lead to. A text without words (or a null one) has an empty set and no links.
    Repeated ids stay separate rows. A row without an id can pass links on; it has a
    null component if no row of its component has an id. Other columns are ignored.

    Equal sets become one node before anything is joined, so a large group of
    copies costs one node, and no pairs within a group are written out. Clusters
    above ``BLOCK_DOCS`` are cut into blocks, and each pair of blocks is a task.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        row_key(id_col, text_col).alias("row"))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored(texts.mapInPandas(
        _sketch, f"doc_id {id_type}, row long, n_shingles long, node long, keys array<long>"), "sketches")
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"))
    meetings = nodes.select(F.explode("keys").alias("key"), "node")
    first = F.min("node").over(Window.partitionBy("key"))
    clusters = components(meetings.select(first.alias("a"), F.col("node").alias("b")).where("a <> b"))

    members = clusters.join(nodes.select("node", "row", "n"), "node")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    members = members.join(members.groupBy("root").agg(blocks.cast("int").alias("blocks")), "root")
    groups = (members.join(texts.select("row", "text"), "row")
              .withColumn("own", F.pmod("node", "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .groupBy("root", F.least("own", "other"), F.greatest("own", "other")))
    linked = components(groups.applyInPandas(_link_group, "a long, b long"))

    least = linked.join(nodes.select("node", "least_id"), "node").select(
        "node", F.min("least_id").over(Window.partitionBy("root")).alias("component_id"))
    own = nodes.select("node", "least_id")
    named = own.join(least, "node", "left").select("node", F.coalesce("component_id", "least_id").alias("component_id"))
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))

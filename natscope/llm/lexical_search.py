"""Ranked search by words, with posting lists in blocks of similar documents.

Documents are indexed in shards. For a block of queries, a shard walks through the
posting lists of their terms, the rarest first. Each list is cut into blocks of
similar documents, and each block is summed up by the highest impact of every term in
it. That bounds the score of all its documents, so a block is read unless the bound
shows that none of them can be among a query's best. Results are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natscope.llm.hashing import RangeHash
from natscope.llm.tables import stored

SHARD_POSTINGS = 250_000  # of a shard, about; a longer document makes one of its own
STRETCH = 1_000_000  # bytes of text that are cut into terms at once
BLOCK = 32  # documents of a block, about
QUERY_TERMS, QUERIES = 8_192, 256  # of a block of queries; a longer query makes one of its own
CELLS = 6_000_000  # documents times terms that a task compares at once
SKETCH = 16  # numbers that stand for a document when blocks are formed
TOGETHER = 16  # blocks of queries that one task compares with a shard; with more, copies of the shard go to more tasks

_WORD = np.ones(256, bool)  # ASCII letters and digits, and all bytes of other characters
_WORD[:128] = False
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, times)`` of each distinct term of each text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_WORD[data], prepend=False, append=False))
    start, stop = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    return _summed(text, RangeHash(_LOWER[data])(start, stop), np.ones(len(start), np.int64))


def _summed(text: np.ndarray, term: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((term, text))
    text, term, times = text[order], term[order], times[order]
    new = np.ones(len(term), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    first = np.flatnonzero(new)
    return text[first], term[first], np.add.reduceat(times, first) if len(first) else times


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Texts by number, long ones in pieces that end between two terms."""
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            gap = _GAP.search(text, at + STRETCH)
            end = gap.end() if gap else len(text)
            yield i, text[at:end]
            at = end


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, times)`` of each distinct term of each text, in this order.

    A term is the 64-bit hash of letters, digits and non-ASCII characters in a row; A-Z count as a-z.
    """
    found, number, held, size = [], [], [], 0
    for i, piece in [*_pieces(texts), (len(texts), None)]:
        if held and (piece is None or size + len(piece) > STRETCH):
            text, term, times = _terms(held)
            found.append((np.array(number)[text], term, times))
            number, held, size = [], [], 0
        if piece is not None:
            number.append(i)
            held.append(piece)
            size += len(piece)
    if not found:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = tuple(map(np.concatenate, zip(*found)))
    return _summed(*whole) if max(map(len, texts)) > STRETCH else whole


def _rows_with_terms(frame: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Ids of rows of ``(id, text)``, their terms as numbers of these rows, terms and times, and all terms of each row."""
    text, term, times = terms([bytes(t or b"") for t in frame.text])
    length = np.bincount(text, times, len(frame)).astype(np.int64)
    some = length > 0
    return frame.id.to_numpy(np.int64)[some], (np.cumsum(some) - 1)[text], term, times, length[some]


INDEX = "docs long, length long, ids binary, lengths binary, doc binary, term binary, times binary"


def _index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shards of documents: one row with the postings of many documents, in the order of their terms."""
    held: list[tuple] = []

    def shard() -> pd.DataFrame:
        at = np.cumsum([0, *(len(h[0]) for h in held)])
        ids, doc, term, times, length = (np.concatenate([h[k] + at[i] if k == 1 else h[k] for i, h in enumerate(held)])
                                         for k in range(5))
        order = np.argsort(term, kind="stable")
        return pd.DataFrame({"docs": [len(ids)], "length": [length.sum()], "ids": [ids.astype(np.int64).tobytes()],
                             "lengths": [length.astype(np.int64).tobytes()], "doc": [doc[order].astype(np.int32).tobytes()],
                             "term": [term[order].tobytes()], "times": [times[order].astype(np.int32).tobytes()]})

    postings = 0
    for found in map(_rows_with_terms, frames):
        held.append(found)
        postings += len(found[2])
        if postings >= SHARD_POSTINGS:
            yield shard()
            held.clear()
            postings = 0
    if postings:
        yield shard()


def _listed_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents of a shard hold each term."""
    for frame in frames:
        for postings in frame.term:
            term, docs = np.unique(np.frombuffer(postings, np.uint64), return_counts=True)
            yield pd.DataFrame({"term": term.view(np.int64), "docs": docs})


def _query_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ids, query, term, times, _ in map(_rows_with_terms, frames):
        yield pd.DataFrame({"query_id": ids[query], "term": term.view(np.int64), "times": times})


def _query_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Some queries at a time as one row; the terms of a query come one after the other."""
    held: list[pd.DataFrame] = []

    def block(rows: pd.DataFrame) -> dict:
        return {c: rows[c].to_numpy(np.int64).tobytes() for c in ("query_id", "term", "weight")}

    for frame in frames:
        held.append(frame)
        rows = pd.concat(held)
        query = rows.query_id.to_numpy()
        first = np.flatnonzero(np.diff(query, prepend=query[0] - 1)) if len(query) else []
        cut = 0
        for i, end in enumerate(first[1:], 1):  # the last query may go on in the next frame
            following = first[i + 1] if i + 1 < len(first) else len(query)
            if following - cut > QUERY_TERMS or np.searchsorted(first, end) - np.searchsorted(first, cut) >= QUERIES:
                yield pd.DataFrame([block(rows[cut:end])])
                cut = end
        held = [rows[cut:]]
    if held and len(held[0]):
        yield pd.DataFrame([block(held[0])])


def impacts(times: np.ndarray, length: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What a term adds to a document's score before its weight: more for more occurrences in a shorter document."""
    return 1_000_000_000 * times // (1_000 * times + 8 * (25 + 75 * length * docs // total))


def _blocks(sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of documents and the first one of each block; every block gathers around one of the documents."""
    centres = sketch[:: BLOCK]
    near = np.argmax(sketch @ centres.T, axis=1)
    order = np.argsort(near, kind="stable")
    return order, np.flatnonzero(np.diff(near[order], prepend=-1))


def search_shard(impact: np.ndarray, ids: np.ndarray, weight: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` best documents of each query, as ids and scores, ties to the smaller id.

    ``impact`` has a row for each document and a column for each term; ``weight`` has a
    row for each term and a column for each query.
    """
    docs, queries = len(impact), weight.shape[1]
    best = [(np.zeros(0, np.int64), np.zeros(0))] * queries
    least = np.zeros(queries)  # a document needs more, or as much and a smaller id
    seen = np.zeros((queries, docs), bool)
    sketch = impact @ np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (impact.shape[1], SKETCH))
    sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
    order = np.argsort(-weight.max(1), kind="stable")
    # Documents with an earlier term have been dealt with, so only the terms from here on count for the bounds.
    impact, weight = impact[:, order], weight[order]
    highest = impact.max(0).astype(float)
    rest = np.cumsum((highest[:, None] * weight)[::-1], axis=0)[::-1]
    used = [np.flatnonzero(weight[:, q]) for q in range(queries)]
    for t in range(len(weight)):
        asked = np.flatnonzero((weight[t] > 0) & (rest[t] >= least))
        if not len(asked) or not highest[t]:
            continue
        listed = np.flatnonzero(impact[:, t])
        terms = t + np.flatnonzero(weight[t:, asked].any(1))
        near, first = _blocks(sketch[listed])
        listed = listed[near]
        summary = np.maximum.reduceat(impact[np.ix_(listed, terms)], first, axis=0)
        bound = summary.astype(float) @ weight[np.ix_(terms, asked)]
        size = np.diff(first, append=len(listed))
        for column, q in enumerate(asked):
            read = listed[np.repeat(bound[:, column] >= least[q], size)]
            read = read[~seen[q, read]]
            if not len(read):
                continue
            seen[q, read] = True
            score = impact[np.ix_(read, used[q])].astype(float) @ weight[used[q], q]
            enough = score >= least[q]
            found, score = np.concatenate([best[q][0], ids[read[enough]]]), np.concatenate([best[q][1], score[enough]])
            top = np.lexsort((found, -score))[:k]
            best[q] = found[top], score[top]
            if len(top) == k:
                least[q] = score[top[-1]]
    return best


def _search(k: int, docs: int, total: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield from search(row)

    def search(row) -> Iterator[pd.DataFrame]:
        names, query = np.unique(np.frombuffer(row.query_id, np.int64), return_inverse=True)
        asked, column = np.unique(np.frombuffer(row.asked, np.uint64), return_inverse=True)
        weight = np.zeros((len(asked), len(names)))
        weight[column, query] = np.frombuffer(row.weight, np.int64)
        term = np.frombuffer(row.term, np.uint64)
        # Only the postings of the terms that are asked for.
        low, high = np.searchsorted(term, asked), np.searchsorted(term, asked, side="right")
        present = np.flatnonzero(high > low)
        count = (high - low)[present]
        take = np.repeat(low[present] - np.cumsum(count) + count, count) + np.arange(count.sum())
        column = np.repeat(np.arange(len(present)), count)
        ids, length = np.frombuffer(row.ids, np.int64), np.frombuffer(row.lengths, np.int64)
        doc, times = np.frombuffer(row.doc, np.int32)[take], np.frombuffer(row.times, np.int32)[take].astype(np.int64)
        value = impacts(times, length[doc], docs, total)
        step = max(1, CELLS // max(1, len(present)))
        for at in range(0, len(ids), step):
            here = (doc >= at) & (doc < at + step)
            impact = np.zeros((min(step, len(ids) - at), len(present)), np.float32)  # exact: none is above 1,000,000
            impact[doc[here] - at, column[here]] = value[here]
            for name, (found, score) in zip(names, search_shard(impact, ids[at : at + step], weight[present], k)):
                if len(found):
                    yield pd.DataFrame({"query_id": name, "doc_id": found, "score": score.astype(np.int64)})

    return run


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents that score highest for each query.

    A term's weight falls with the number of documents that hold it. A document's
    score sums the terms of the query, repeats included, each by weight and impact.
    Only scores above 0 count; ties go to the smaller id, and with fewer documents all
    are returned. Null and empty texts have no terms. Rows without an id take no
    part; each of several documents with one id is ranked, and queries with one id
    are taken as one. Scores are exact up to 2**53.
    """
    def rows(df: DataFrame, name: str, text: str) -> DataFrame:
        return df.where(F.col(name).isNotNull()).select(F.col(name).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    shards = stored(rows(docs, id_col, text_col).mapInPandas(_index, INDEX), "word-index", large_rows=True)
    count, total = shards.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("docs", "length"))).first()
    asked = (rows(queries, query_id_col, query_text_col).mapInPandas(_query_terms, "query_id long, term long, times long")
             .groupBy("query_id", "term").agg(F.sum("times").alias("times")))
    holding = (shards.select("term").mapInPandas(_listed_terms, "term long, docs long")
               .join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("docs")))
    rarity = F.floor(1000 * F.log((2 * F.lit(count) + 2) / (2 * F.col("docs") + 1))).cast("long")
    blocks = stored(asked.join(holding, "term").select("query_id", "term", (F.col("times") * rarity).alias("weight"))
                    .where("weight > 0").repartition("query_id").sortWithinPartitions("query_id")
                    .mapInPandas(_query_blocks, "query_id binary, term binary, weight binary"), "query-blocks")
    # Every block of queries meets every shard. A turn has some blocks, and with more turns, copies of the shards go to more tasks.
    turns = -(-blocks.count() // TOGETHER) or 1
    dealt = blocks.withColumnRenamed("term", "asked").withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)))
    if turns == 1:  # a few MB, by the limits of a block
        dealt = F.broadcast(dealt)
    pairs = shards.withColumn("turn", F.explode(F.expr(f"sequence(0L, {turns - 1}L)"))).join(dealt, "turn")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (pairs.mapInPandas(_search(k, count, max(1, total)), "query_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))

"""Find and cut text that occurs more than once, with a growing family of suffix arrays.

A suffix array lists the suffixes of a text in an order that puts equal
beginnings side by side. Here it is sparse: of any run of positions that one
repeat of ``SPAN`` bytes covers, only the suffix with the least hash of its first
``PREFIX`` bytes is listed. Equal strings choose the same suffix, so no repeat is
missed, with about one entry for every 80 bytes. The order is that of the prefix
hashes, which serves as well for finding equal beginnings and spreads evenly.

New documents get an array of their own, which is scanned in order together with
the arrays that exist; then arrays of equal size are merged, so that a corpus of
n batches has at most log2(n) + 1 of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natscope.llm.hashing import U64, RangeHash, mix
from natscope.llm.tables import row_key, stored

SPAN = 200
PREFIX = 40
BATCHES = 3  # the first two are merged before the last is compared
COMPARED = 256  # entries of one beginning that a task may compare; of more, windows are counted

# A place in a text is packed into one number: the first window's start, the distance from
# there to the listed suffix, the number of further windows, and whether the text itself has it twice.
_START, _AHEAD, _MORE = 17, 9, 1


def suffixes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The listed suffixes of one text: prefix hash, hash of the surroundings, and start, ahead, more.

    The surroundings are all windows of ``SPAN`` bytes that chose this suffix:
    they start at ``start`` to ``start + more``, and the suffix at ``start + ahead``.
    """
    if len(data) < SPAN:
        return (*[np.empty(0, U64)] * 2, *[np.empty(0, np.int64)] * 3)
    ranges = RangeHash(data)
    prefix = ranges.windows(PREFIX)
    # The upper half decides, the position breaks ties: of equal prefixes the leftmost.
    least = (prefix >> U64(32) << U64(32)) | np.arange(len(prefix), dtype=U64)
    width, have = SPAN - PREFIX + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    chosen = (least & U64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(chosen, prepend=-1))
    more = np.diff(start, append=len(chosen)) - 1
    at = chosen[start]
    around = mix(ranges(start, start + more + SPAN) + (at - start).astype(U64))
    return prefix[at], around, start, at - start, more


def _twice(key: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of equal entries, and for each entry whether there are others."""
    _, first, inverse, count = np.unique(mix(key) ^ around, return_index=True, return_inverse=True, return_counts=True)
    return first, count[inverse] > 1


def _list(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = []
        for row, text in zip(frame.row, frame.text):
            key, around, start, ahead, more = suffixes(np.frombuffer(text, np.uint8))
            first, twice = _twice(key, around)
            place = start << _START | ahead << _AHEAD | more << _MORE | twice
            found.append((key[first], around[first], np.full(len(first), row, np.int64), place[first]))
        key, around, row, place = (np.concatenate(c) for c in zip(*found))
        yield pd.DataFrame({"key": key.view(np.int64), "around": around.view(np.int64), "row": row, "place": place})


class SuffixArrays:
    """The family of arrays. Each is a table of ``key, around, row, place`` in the shared work folder."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, texts: DataFrame, keep: bool = True) -> DataFrame:
        """Index a batch of ``(row, text)`` and return what it repeats, inside it and against earlier batches.

        The result has a row for each listed suffix that is met again: ``whole``
        if all its surroundings are, ``open`` if others share only the suffix's
        beginning, which :func:`partial_repeats` must look into, and ``many`` if
        more than ``COMPARED`` entries share it. With ``keep=False`` the batch is
        compared but not added.

        A beginning may occur in most texts. So entries are counted, which combines
        before the shuffle, and the counts are written: joins of written tables split
        a frequent beginning over many tasks.
        """
        new = texts.mapInPandas(_list, "key long, around long, row long, place long")
        if keep:
            new = stored(new, "suffixes")
        everything = new.withColumn("fresh", F.lit(True))
        for _, level in self.levels:
            everything = everything.unionByName(level.withColumn("fresh", F.lit(False)))
        if keep:
            self._merge(new)
        copies = F.sum(F.col("place").bitwiseAND(1) + 1)
        keys = everything.groupBy("key").agg(copies.alias("copies"), F.max("fresh").alias("fresh"))
        keys = stored(keys.where("fresh AND copies > 1").select("key", "copies"), "beginnings")
        again = stored(everything.drop("fresh").join(keys, "key"), "met-again")
        same = stored(again.groupBy("key", "around").agg(copies.alias("same"), F.min("row").alias("first")), "surroundings")
        return again.join(same, ["key", "around"]).where("same > 1 OR copies > same").select(
            "key", "row", "place", F.expr("same > 1").alias("whole"),
            F.expr("copies > same AND row = first").alias("open"), (F.col("copies") > COMPARED).alias("many"))

    def _merge(self, level: DataFrame) -> None:
        batches = 1
        while self.levels and self.levels[-1][0] == batches:
            level = self.levels.pop()[1].unionByName(level)
            batches *= 2
        if batches > 1:
            level = stored(level.repartition("key").sortWithinPartitions("key"), "suffixes")
        self.levels.append((batches, level))


def _windows(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the surroundings: entry, distance from the first window's start, and a hash with the key."""
    length = frame.around.str.len().to_numpy()
    offset = np.concatenate([[0], np.cumsum(length)[:-1]]).astype(np.int64)
    windows = length - SPAN + 1
    entry = np.repeat(np.arange(len(frame)), windows)
    shift = np.arange(len(entry)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = offset[entry] + shift
    code = RangeHash(np.frombuffer(b"".join(frame.around), np.uint8))(start, start + SPAN)
    relative = (shift - (frame.place.to_numpy() >> _AHEAD & 255)[entry]).astype(U64)
    return entry, shift, mix(code ^ mix(frame.key.to_numpy().view(U64)[entry] + relative))


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Windows that occur at least twice around equal suffixes, as places without ``ahead``."""
    entry, shift, code = _windows(frame)
    place = frame.place.to_numpy()
    order = np.argsort(code, kind="stable")
    equal = code[order][1:] == code[order][:-1]
    met = np.zeros(len(code), bool)
    met[order[1:][equal]] = met[order[:-1][equal]] = True
    hit = np.flatnonzero(met)
    first = np.ones(len(hit), bool)
    first[1:] = (np.diff(hit) > 1) | (np.diff(entry[hit]) > 0)
    runs = np.flatnonzero(first)
    more = np.diff(runs, append=len(hit)) - 1
    at = hit[runs]
    return pd.DataFrame({"row": frame.row.to_numpy()[entry[at]],
                         "place": ((place >> _START)[entry[at]] + shift[at]) << _START | more << _MORE})


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare groups of equal keys, many at a time; rows come sorted by key."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        cut = int((frame.key != frame.key.iloc[-1]).sum())  # the last group may go on
        if cut or (waiting and waiting[-1].key.iloc[-1] != frame.key.iloc[0]):
            ready = pd.concat([*waiting, frame.iloc[:cut]], ignore_index=True)
            waiting = []
            yield _compare(ready)
        waiting.append(frame.iloc[cut:])
    if waiting:
        yield _compare(pd.concat(waiting, ignore_index=True))


def _single(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each window as a row of its own, with its place."""
    for frame in frames:
        if len(frame):
            entry, shift, code = _windows(frame)
            start = (frame.place.to_numpy() >> _START)[entry] + shift
            yield pd.DataFrame({"code": code.view(np.int64), "row": frame.row.to_numpy()[entry], "place": start << _START})


def partial_repeats(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """``row, place`` of windows that repeat though their suffix's whole surroundings don't.

    Where few entries share a beginning, one task compares them. Where many do, their
    windows are counted by hash, so that no task needs all of them.
    """
    # An entry is compared once in each batch, but counted once in all.
    key = F.when(F.col("many"), F.col("key")).otherwise(F.xxhash64("key", "batch"))
    wanted = stored(matches.where("open").select(key.alias("key"), "row", "place", "many").distinct(), "open")
    start, more = F.shiftright("place", _START), F.shiftright("place", _MORE).bitwiseAND(255)
    around = stored(wanted.join(texts, "row").select(
        "key", "row", "place", "many",
        F.substring("text", (start + 1).cast("int"), (more + SPAN).cast("int")).alias("around")), "around")
    compared = (around.where("NOT many").repartition("key").sortWithinPartitions("key")
                .mapInPandas(_scan, "row long, place long"))
    windows = stored(around.where("many").mapInPandas(_single, "code long, row long, place long"), "windows")
    met = stored(windows.groupBy("code").count().where("count > 1").select("code"), "met-windows")
    return compared.unionByName(windows.join(met, "code").select("row", "place"))


def _cut(text: pd.Series, places: pd.Series) -> pd.DataFrame:
    out = []
    for data, found in zip(text, places):
        if found is None or not len(found):
            out.append((data, len(data), 0, 0))
            continue
        found = np.asarray(found, np.int64)
        start, stop = found >> _START, (found >> _START) + (found >> _MORE & 255) + SPAN
        if (found & 1).any():
            key, around, at, _, more = suffixes(np.frombuffer(data, np.uint8))
            _, twice = _twice(key, around)
            start, stop = np.concatenate([start, at[twice]]), np.concatenate([stop, (at + more + SPAN)[twice]])
        depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()),
                    int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
    return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """All rows of ``docs`` as ``doc, kept, n_bytes, n_removed, n_spans``.

    Removes each byte that lies in a string of 200 bytes which also starts
    anywhere else, in this text or another; overlapping occurrences count, and all
    are judged on the texts as they came. ``doc`` is the input row, ``kept`` the
    remaining UTF-8 bytes, ``n_spans`` the number of removed runs. A null text is
    an empty one; texts below 200 bytes stay whole. Of fully repeated rows every
    one is cut like any other copy.

    Memory: one Arrow batch of texts, or some 10 KB for each of up to ``COMPARED``
    suffixes that share one beginning without being equal around it.
    """
    texts = docs.select(row_key(id_col, text_col).alias("row"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    arrays, found = SuffixArrays(), []
    for batch in range(batches):
        part = texts.where(F.pmod("row", F.lit(batches)) == batch)
        found.append(arrays.add(part, keep=batch < batches - 1).withColumn("batch", F.lit(batch)))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    matches = stored(matches, "repeats")
    places = (matches.where("whole").select("row", "place")
              .unionByName(partial_repeats(texts, matches))
              .groupBy("row").agg(F.collect_set("place").alias("places")))
    whole = docs.select(row_key(id_col, text_col).alias("row"), F.struct("*").alias("doc"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    cut = F.pandas_udf(_cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    return whole.join(places, "row", "left").select("doc", cut("text", "places").alias("cut")).select("doc", "cut.*")


def readable(kept: str) -> Column:
    """The remaining bytes as text, without characters of which a cut left only a part."""
    def run(kept: pd.Series) -> pd.Series:
        return pd.Series([b.decode("utf-8", "ignore") for b in kept], dtype=object)

    run.__annotations__ = {"kept": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "string")(kept)

"""Find credentials in texts: keywords first, then anchored patterns near them, then embedded checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,stop:long>>"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class Detector(NamedTuple):
    kind: str
    keywords: tuple[str, ...]  # in lower case; every match begins with one of them, in either case
    pattern: re.Pattern[bytes]
    holds: Callable[[re.Match[bytes]], bool]


def _checksum(match: re.Match[bytes]) -> bool:
    """The last six characters are the CRC-32 of those between prefix and checksum, in base 62."""
    value, digits = zlib.crc32(match[1]), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.encode() == match[2]


DETECTORS = (
    Detector("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
             re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
             lambda m: len(m[1]) >= 12),
    Detector("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Detector("hosting", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
             re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), _checksum),
    Detector("package", ("npm_",), re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), _checksum),
)
HEX = re.compile(rb"[0-9a-f]{16,}")  # has no keyword to look for
KINDS = ("assign", "access", "hex", "hosting", "package")


@cache
def _keywords():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, detector in enumerate(DETECTORS):
        for word in detector.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def find(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, stop)`` of all credentials, by start, then in the order of :data:`KINDS`.

    Positions count characters. Matches of a kind don't overlap, and a match that
    is dropped for its length or checksum still uses up its characters.
    """
    if not text:
        return []
    data = text.encode("utf-8", "replace")
    found = [("hex", *m.span()) for m in HEX.finditer(data)]
    # One character for each byte, A-Z in lower case.
    hits = sorted((end + 1 - length, number) for end, (number, length) in _keywords().iter(data.lower().decode("latin-1")))
    used = [0] * len(DETECTORS)
    for start, number in hits:
        detector = DETECTORS[number]
        if start >= used[number] and (match := detector.pattern.match(data, start)):
            used[number] = match.end()
            if detector.holds(match):
                found.append((detector.kind, *match.span()))
    if found and len(data) != len(text):
        before = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
        found = [(kind, int(before[start]), int(before[stop])) for kind, start, stop in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: what :func:`find` returns for its whole text.

    Null and empty texts have no spans. Repeated and null ids are kept; other columns are ignored.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[dict(zip(("kind", "start", "stop"), s)) for s in find(t)] for t in frame.text]
            yield pd.DataFrame({"doc_id": frame.doc_id, "spans": spans})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(run, f"doc_id {kind}, spans {SPANS}")


def _redact(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        at, parts = 0, []
        for kind, start, stop in find(text):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, stop)
        out.append("".join(parts) + text[at:] if parts else text)
    return pd.Series(out, dtype=object)


def redacted(text: str | Column) -> Column:
    """The text with each credential replaced by its kind in brackets; null stays null."""
    return F.pandas_udf(_redact, "string")(text)

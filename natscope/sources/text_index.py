"""An index of landed log files by the three-character texts in them.

A search through it opens only the files that hold every text a match must contain.
The index is a Parquet table of (text, file, number of lines), sorted by text, with a
folder for each batch of files. A batch counts once its list of files is written, so
a broken run leaves nothing behind that is read. One writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.operators.parsing import raw_log_scan
from natscope.operators.syslog import raw_log_search
from natscope.sources.landing import read_landing
from natscope.sources.store import file_system, stable_copy

SIZE = 3
LINES_AT_ONCE = 5_000


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of each batch of lines, with the number of lines that hold them, by file.

    A text is handled as one number made of its three code points.
    """
    for batch in batches:
        for start in range(0, len(batch), LINES_AT_ONCE):
            lines = batch.iloc[start : start + LINES_AT_ONCE]
            file, names = pd.factorize(lines["landing_file"], use_na_sentinel=False)
            points = np.frombuffer("".join(lines["value"]).encode("utf-32-le"), dtype="<u4").astype("int64")
            line = np.repeat(np.arange(len(lines)), lines["value"].str.len())
            whole = line[: 1 - SIZE] == line[SIZE - 1 :]
            text, codes = pd.factorize((points[:-2] << 42 | points[1:-1] << 21 | points[2:])[whole])
            held = pd.unique(line[: 1 - SIZE][whole] * len(codes) + text)  # once for each line and text
            pair, pairs = pd.factorize(file[held // len(codes)] * len(codes) + held % len(codes))
            points = np.stack([codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF], axis=1).astype("<u4")
            joined = points.tobytes().decode("utf-32-le")
            texts = np.array([joined[i : i + SIZE] for i in range(0, len(joined), SIZE)], dtype=object)
            yield pd.DataFrame({"text": texts[pairs % len(codes)], "landing_file": names.take(pairs // len(codes)),
                                "lines": np.bincount(pair)})


def line_texts(raw: DataFrame) -> DataFrame:
    """``text, landing_file, lines``: in how many lines of a file each text of three characters occurs."""
    lines = raw_log_scan(raw).select("landing_file", "value").where(F.length("value") >= SIZE)
    counts = lines.mapInPandas(_count_texts, "text string, landing_file string, lines long")
    return counts.groupBy("text", "landing_file").agg(F.sum("lines").alias("lines"))


def required_texts(pattern: str) -> set[str]:
    """Three-character texts that every match of a regular expression contains; empty if none is certain.

    Only characters outside groups, classes and alternatives count, and none that may be left out.
    """
    gap = "\0"
    if re.search(r"\(\?[a-zA-Z-]|\\[^\W_dDsSwWbBAzZntrf]", pattern):  # flags, code points, references, quotes
        return set()
    plain = re.sub(r"\\.", gap, pattern, flags=re.DOTALL)
    for enclosed in (r"\[\^?\]?[^\[\]]*\]", r"\([^()]*\)"):
        while (shorter := re.sub(enclosed, gap, plain)) != plain:
            plain = shorter
    if re.search(r"[|\[()]", plain):
        return set()
    plain = re.sub(r".[?*]", gap, re.sub(r".\{[^}]*\}", gap, plain, flags=re.DOTALL), flags=re.DOTALL)
    runs = re.split(r"[\0.^$+\]{}?*]", plain)
    return {run[i : i + SIZE] for run in runs for i in range(len(run) - SIZE + 1)}


class TextIndex:
    """The index kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        """Rows of all finished batches."""
        fs, path = file_system(self.spark, self.root)
        lists = path(f"{self.root}/files")
        done = [f.getPath().getName() for f in fs.listStatus(lists)] if fs.exists(lists) else []
        folders = [f"{self.root}/{name}/{b}" for b in done if fs.exists(path(f"{self.root}/files/{b}/_SUCCESS"))]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        """The indexed files."""
        return self._table("files", "landing_file string")

    def add(self, raw: DataFrame) -> None:
        """Index the files of ``raw`` (value, landing_file, landed_at) that the index doesn't have yet."""
        names = stable_copy(raw.select("landing_file").distinct().join(self.files(), "landing_file", "left_anti"))
        if names.isEmpty():
            return
        batch = uuid.uuid4().hex
        new = line_texts(raw.join(names, "landing_file", "left_semi"))
        new.sortWithinPartitions("text", "landing_file").write.parquet(f"{self.root}/texts/{batch}")
        names.write.parquet(f"{self.root}/files/{batch}")

    def add_landing(self, landing_dir: str) -> None:
        """Index the new files of a landing folder; old ones are listed but not read."""
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
        new = listed.select(F.col("_metadata.file_path").alias("landing_file")).join(self.files(), "landing_file", "left_anti")
        if paths := [r.landing_file for r in new.collect()]:  # Spark's reader takes them as a list
            self.add(read_landing(self.spark, paths))

    def texts(self) -> DataFrame:
        """``text, files, lines`` over all indexed files."""
        rows = self._table("texts", "text string, landing_file string, lines long")
        return rows.groupBy("text").agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))

    def candidates(self, pattern: str) -> DataFrame:
        """The indexed files that can hold a match of ``pattern``."""
        needed = required_texts(pattern)
        if not needed:
            return self.files()
        rows = self._table("texts", "text string, landing_file string, lines long").where(F.col("text").isin(*needed))
        return rows.groupBy("landing_file").count().where(F.col("count") == len(needed)).select("landing_file")

    def search_landing(self, pattern: str) -> DataFrame:
        """What :func:`raw_log_search` finds in the indexed landing files, from those that can match."""
        paths = [r.landing_file for r in self.candidates(pattern).collect()]
        if not paths:
            return self.spark.createDataFrame([], "value string, landing_file string, landed_at timestamp")
        return raw_log_search(read_landing(self.spark, paths), pattern)

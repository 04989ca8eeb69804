"""Which sources (landed files, old databases) a store has taken in, so that each is loaded once.

A load first writes down its sources, and marks itself finished at the end. A load
that was interrupted is thus known by its sources, and is run again under its name
before anything new: its batch replaces what the first attempt wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natscope.sources.store import file_system


class IntakeRegister:
    """A register in the folder ``root``; one load at a time may use it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _names(self, folder: str) -> set[str]:
        fs, path = file_system(self.spark, self.root)
        where = path(f"{self.root}/{folder}")
        return {s.getPath().getName() for s in fs.listStatus(where)} if fs.exists(where) else set()

    def sources(self, load: str) -> DataFrame:
        return self.spark.read.schema("source STRING").parquet(f"{self.root}/started/{load}")

    def _started(self) -> list[str]:
        fs, path = file_system(self.spark, self.root)
        return sorted(n for n in self._names("started") if fs.exists(path(f"{self.root}/started/{n}/_SUCCESS")))

    def take_in(self, sources: DataFrame, load: Callable[[str, DataFrame], None]) -> list[str]:
        """Call ``load(name, sources)`` for an interrupted load, if any, and then for the sources that are new.

        ``sources`` has a column ``source``. Returns the names of the loads that ran.
        """
        started, finished = self._started(), self._names("finished")
        runs = [name for name in started if name not in finished]
        new = sources.select("source").distinct()
        if started:
            known = self.spark.read.schema("source STRING").parquet(*(f"{self.root}/started/{n}" for n in started))
            new = new.join(known, "source", "left_anti")
        name = uuid.uuid4().hex[:16]
        new.write.parquet(f"{self.root}/started/{name}")
        fs, path = file_system(self.spark, self.root)
        for run in (*runs, name):
            if not self.sources(run).isEmpty():
                load(run, self.sources(run))
            fs.mkdirs(path(f"{self.root}/finished/{run}"))
        return [*runs, name]


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of all files in a folder and those below it; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("source"))

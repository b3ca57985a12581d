"""Tables that are published together.

A run writes all its tables into a new folder and, when they are complete, adds one line to a
log.  Readers take the tables of the log's last line, so they see all of a run or
nothing of it: a run that fails halfway leaves what was there before readable.  Published
files are never changed.  Two runs at the same time are not guarded against.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG = "number long, run string, mark string"


class Releases:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def last(self) -> Row | None:
        """The latest published run: ``number``, ``run`` (its folder) and ``mark``."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException:
            return None
        return log.orderBy(F.desc("number")).first()

    def begin(self) -> "Run":
        """A new run, which readers don't see before it is published."""
        return Run(self, uuid.uuid4().hex)

    def read(self, table: str) -> DataFrame:
        """A table of the latest published run."""
        last = self.last()
        if last is None:
            raise LookupError(f"nothing has been published in {self.root}")
        return self.spark.read.parquet(f"{self.root}/{last.run}/{table}")


class Run:
    def __init__(self, releases: Releases, name: str):
        self.releases = releases
        self.name = name

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store a table of this run and return it as stored."""
        path = f"{self.releases.root}/{self.name}/{table}"
        rows.write.parquet(path)
        return self.releases.spark.read.schema(rows.schema).parquet(path)

    def publish(self, mark: str | None = None) -> None:
        """Show the run's tables to readers; ``mark`` is kept with it for the next run."""
        last = self.releases.last()
        line = [(1 if last is None else last.number + 1, self.name, mark)]
        self.releases.spark.createDataFrame(line, _LOG).coalesce(1).write.mode("append").parquet(f"{self.releases.root}/log")

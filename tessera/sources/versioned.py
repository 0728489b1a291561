"""Stored tables that are changed part by part, with a record of what is current.

Rows lie in parts (say, months). A change writes the parts it touches to a new
folder and then adds one commit file, which names the folder of each of these parts
or says that the part is now empty. Readers see what the latest commits name, so a
change is there as a whole or not at all, and a stop before the commit leaves only
unnamed files. One job at a time may write to a table; files that are no longer
named stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "version long, batch long, part string, folder string"


class VersionedTable:
    """A table below ``path`` with the columns ``schema`` (DDL); the SQL expression ``part`` says which part a row belongs to."""

    def __init__(self, spark: SparkSession, path: str, schema: str, part: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.columns = spark.createDataFrame([], schema).columns
        self.part = F.coalesce(F.expr(part).cast("string"), F.lit("none"))

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMITS)

    def batches(self) -> set[int]:
        """Batches whose change is committed."""
        return {r[0] for r in self.commits().select("batch").distinct().collect()}

    def latest(self) -> dict[str, tuple[int, str | None]]:
        """Version and folder of every part; an empty part has no folder."""
        rows = self.commits().groupBy("part").agg(F.max("version"), F.max_by("folder", "version")).collect()
        return {part: (version, folder) for part, version, folder in rows}

    def read(self, parts: list[str] | None = None, latest: dict[str, tuple[int, str | None]] | None = None) -> DataFrame:
        """The current rows, of some parts or of all."""
        latest = self.latest() if latest is None else latest
        live = [f"{folder}/_part={part}" for part, (_, folder) in latest.items() if folder and (parts is None or part in parts)]
        return self.spark.read.schema(self.schema).parquet(*live) if live else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: list[str] | None, batch: int, commit: bool = True,
                latest: dict[str, tuple[int, str | None]] | None = None) -> None:
        """Put ``rows`` in the place of some parts, or of the whole table; parts without a row become empty.

        Without ``commit`` nothing changes for readers.
        """
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        # The planner evens out the parts: a large one gets several tasks and files, small ones share a task.
        rows.select(*self.columns, self.part.alias("_part")).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        if not commit:
            return
        files = self.spark.read.schema(f"{self.schema}, _part string").parquet(folder).inputFiles()
        written = {file.split("/_part=")[1].split("/")[0] for file in files if "/_part=" in file}
        latest = self.latest() if latest is None else latest
        version = max((version for version, _ in latest.values()), default=0) + 1
        touched = written | set(latest if parts is None else parts)
        record = [(version, batch, part, folder if part in written else None) for part in sorted(touched)]
        self.spark.createDataFrame(record or [(version, batch, "none", None)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def upsert(self, rows: DataFrame, key: list[str], batch: int, commit: bool = True) -> None:
        """Put each row in the place of the stored one with its key, whatever part that is in, or add it.

        ``rows`` has each key once and is stored already, as it is read more than once. Applying a batch again changes nothing.
        """
        latest, keys = self.latest(), rows.select(*key).hint("merge")  # a broadcast would pass the keys of every batch through the driver
        old = self.read(latest=latest).join(keys, key, "left_semi").select(self.part.alias("part"))
        parts = [r[0] for r in old.union(rows.select(self.part)).distinct().collect()]
        others = self.read(parts, latest).join(keys, key, "left_anti").select(*self.columns)
        self.replace(others.unionByName(rows.select(*self.columns)), parts, batch, commit, latest)

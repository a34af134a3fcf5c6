"""Reading landed tables and storing stage tables.

A landed table is one Parquet dataset ``<source_dir>/<name>.parquet``.  Stage
tables are Parquet datasets under a warehouse folder; a write makes a new
version of the table unless an append is asked for.  Writing a stage and reading
it back also cuts the lineage, so a lost executor only recomputes from the last
stored stage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: Sequence[str] | None = None,
               order_by: Sequence[str] | None = None) -> DataFrame:
    """Scans ``name`` with an optional projection (pushed to the scan) and ordering."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    if order_by:
        df = df.orderBy(*order_by)
    return df


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all of batches by column name; columns a batch lacks become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def input_state(spark: SparkSession, source_dir: str) -> str:
    """Names, times, sizes and file counts of the landed tables.

    It changes when a table is replaced or gets more files, and takes two calls per
    table to the file system, however many files a table has.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = []
    for table in files.listStatus(folder):
        held = files.getContentSummary(table.getPath())
        tables.append((table.getPath().getName(), table.getModificationTime(), held.getLength(),
                       held.getFileCount()))
    return repr(sorted(tables))


#: Column that tells the versions of a partition apart.
PARTITION_VERSION = "partition_version"


class TableStore:
    """Stage tables kept as Parquet datasets under one root folder.

    Each write goes to a folder of its own, so a frame over an earlier version stays
    readable.  Readers take the newest version that Spark has marked as complete, which
    makes a write that was stopped half-way invisible.

    A table whose partitions are replaced keeps every version of a partition, and a small
    table ``<name>.current`` names the one that counts.  A write adds new versions first and
    then a new version of that list, so all its partitions change in one step or not at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def newest(self, name: str) -> str | None:
        """Folder of the newest complete version of ``name``."""
        make = self.spark._jvm.org.apache.hadoop.fs.Path
        folder = make(self.path(name))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        for version in sorted((str(f.getPath()) for f in files.listStatus(folder)), reverse=True):
            if files.exists(make(f"{version}/_SUCCESS")):
                return version
        return None

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None) -> DataFrame:
        """Stores a new version of ``name`` and returns it.

        Mode "append" adds rows to the newest version instead, and "partitions" replaces
        those of its partitions that ``df`` has rows of.  A table is written with
        "partitions" always or never.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if mode == "partitions":
            return self._replace_partitions(df, name, partition_by, version)
        current = self.newest(name) if mode == "append" else None
        path = current or f"{self.path(name)}/{version}"
        writer = df.write.mode("append" if mode == "append" else "overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def _replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str],
                            version: str) -> DataFrame:
        data = f"{self.path(name)}.partitions"
        (df.withColumn(PARTITION_VERSION, F.lit(version)).write.mode("append")
         .partitionBy(*partition_by, PARTITION_VERSION).parquet(data))
        added = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{data}/{'*/' * len(partition_by)}{PARTITION_VERSION}={version}")
        files = added.getFileSystem(self.spark._jsc.hadoopConfiguration())
        folders = [str(f.getPath().getParent()).split(f"{name}.partitions/")[-1]
                   for f in files.globStatus(added) or []]
        listed = self._current_partitions(name) | dict.fromkeys(folders, version)
        self.write(self.spark.createDataFrame(list(listed.items()), "folder string, version string")
                   .coalesce(1), f"{name}.current")
        return self.read_or_none(name) if listed else df.limit(0)

    def _current_partitions(self, name: str) -> dict[str, str]:
        path = self.newest(f"{name}.current")
        return {} if path is None else {r["folder"]: r["version"]
                                        for r in self.spark.read.parquet(path).collect()}

    def read(self, name: str) -> DataFrame:
        stored = self.read_or_none(name)
        if stored is None:
            raise FileNotFoundError(f"no complete version of {name} under {self.root}")
        return stored

    def exists(self, name: str) -> bool:
        return self.newest(name) is not None or bool(self._current_partitions(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        path = self.newest(name)
        if path is not None:
            return self.spark.read.parquet(path)
        listed = self._current_partitions(name)
        if not listed:
            return None
        data = f"{self.path(name)}.partitions"
        return (self.spark.read.option("basePath", data)
                .parquet(*[f"{data}/{folder}/{PARTITION_VERSION}={v}" for folder, v in listed.items()])
                .drop(PARTITION_VERSION))

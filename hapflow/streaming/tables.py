"""Building blocks of the streaming jobs: file sources and versioned tables.

A streaming job writes its keyed result once per micro-batch as a new version
``<root>/v=<batch id>``.  Version N is computed only from version N - 1 and
batch N, and rewriting it replaces it, so a batch that is replayed after a
failure gives the same version again: together with the checkpointed source
offsets and state, every row is counted exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files in a folder, or of one named file.

    For a single file the folder is watched with a file-name filter, so new
    files of that name pattern are picked up as they arrive.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_dir(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class VersionedTable:
    """A table stored as one complete Parquet copy per batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def versions(self) -> list[int]:
        """Committed versions, in ascending order."""
        hpath, fs = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                    self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                        status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def read_before(self, version: int) -> DataFrame:
        """The latest committed version older than ``version`` (empty if none)."""
        older = [v for v in self.versions() if v < version]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(older[-1]))

    def read_latest(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(versions[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(version))


def run_available(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and re-raise errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

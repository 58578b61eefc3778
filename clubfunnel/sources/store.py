"""Versioned tables on shared storage, published all-or-nothing.

Parquet files cannot be updated in place, so every change of the fact table or the run log is
written as a complete new version under ``<root>/v=<n>``. A version becomes visible only when a
row for it is appended to the commit log ``<root>/_commits``; readers take the highest committed
version. A job that dies while writing leaves an uncommitted folder that nobody reads, and the
next writer overwrites it. One writer per table is assumed.

Everything goes through Spark's own readers and writers, so the same code works on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("run_key", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def work_root(spark: SparkSession, name: str = "clubfunnel") -> str:
    """A fresh folder for one job's tables, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; a job fails rather than fall back to a
    machine-local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job tables")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


class VersionedTable:
    """A table whose every change is a new, atomically published version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        log = read_or_none(self.spark, self.commit_path, COMMIT_SCHEMA)
        if log is None:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return log

    def latest_version(self) -> int | None:
        log = read_or_none(self.spark, self.commit_path, COMMIT_SCHEMA)
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, else the latest committed one; empty if nothing is committed.

        A committed version without a folder is an empty table: a multi-version write creates
        no folder for a version without rows.
        """
        if version is None:
            version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        df = read_or_none(self.spark, self.version_path(version), self.schema)
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def write_versions(self, df: DataFrame, version_col: str,
                       sort_by: tuple[str, ...] = ()) -> None:
        """Write several uncommitted versions in one job; ``version_col`` holds each row's.

        Only the folders of the versions present are replaced. A version's rows are kept together
        where they are few; Spark splits large versions over several tasks.
        """
        out = df.select(
            *self.schema.fieldNames(),
            F.format_string("%06d", F.col(version_col)).alias("v"),
        ).hint("rebalance", "v")
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("v").parquet(self.root))

    def read_versions(self, first: int, last: int) -> DataFrame:
        """Versions first..last with their number in an int column ``version``."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField("v", T.StringType())])
        df = read_or_none(self.spark, self.root, schema)
        if df is None:
            return self.spark.createDataFrame([], schema).withColumn("version", F.lit(0)).drop("v")
        return (df.withColumn("version", F.col("v").cast("int")).drop("v")
                .where(F.col("version").between(first, last)))

    def commit_many(self, entries: list[tuple[int, int | None, int | None]],
                    committed_at: dt.datetime | None = None) -> None:
        """Publish several written versions with one append to the commit log."""
        if not entries:
            return
        at = committed_at or dt.datetime.now()
        rows = [(v, k, n, at) for v, k, n in entries]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.commit_path))

    def write_version(self, df: DataFrame, version: int,
                      sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as an uncommitted version and return it read back from storage.

        Reading back cuts the lineage, so checks and later runs start from stored data.
        """
        out = df.select(*self.schema.fieldNames())
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("overwrite").parquet(self.version_path(version))
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def commit(self, version: int, run_key: int | None, row_count: int | None,
               committed_at: dt.datetime | None = None) -> None:
        """Publish a written version by appending its row to the commit log."""
        row = [(version, run_key, row_count, committed_at or dt.datetime.now())]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.commit_path))

    def publish(self, df: DataFrame, run_key: int | None = None,
                sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Write and commit ``df`` as the next version; returns the published data."""
        version = (self.latest_version() or 0) + 1
        stored = self.write_version(df, version, sort_by)
        self.commit(version, run_key, stored.count())
        return stored


class AppendTable:
    """An append-only log table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        df = read_or_none(self.spark, self.path, self.schema)
        return df if df is not None else self.spark.createDataFrame([], self.schema)

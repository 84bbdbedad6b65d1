"""Stored tables that micro-batches and merges update, safe to repeat after a stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chainsieve.sources.workspace import delete_folder


def write_parts(df: DataFrame, path: str, part: str | None) -> None:
    """Replace what ``path`` holds; ``part`` names a column whose values get folders of their own."""
    # Rebalancing splits large parts over tasks and gives small ones a single file.
    writer = df.hint("rebalance", part).write.partitionBy(part) if part else df.write
    writer.mode("overwrite").parquet(path)


class VersionedTable:
    """A table stored as immutable versions ``data/v=<n>`` plus a commit log.

    ``commit(df, n)`` overwrites version ``n`` and then records it in the
    log; readers see only logged versions, so a version half-written by a
    stopped job is never read, and rewriting it is harmless. The newest two
    versions stay; older ones go if this object wrote them, so read a table
    anew after later commits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part
        self._written: set[int] = set()

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long").parquet(f"{self.path}/log")
        except AnalysisException:
            return None

    def latest_version(self, before: int | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version")).first()
        return None if row is None else row[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/v={v}")

    def read_before(self, version: int) -> DataFrame | None:
        v = self.latest_version(before=version)
        return None if v is None else self.read(v)

    def commit(self, df: DataFrame, version: int) -> None:
        write_parts(df.select(*self.schema.fieldNames()), f"{self.path}/data/v={version}", self.part)
        (self.spark.createDataFrame([(int(version),)], "version long")
         .write.mode("append").parquet(f"{self.path}/log"))
        self._written.add(version)
        before = max((v for v in self._written if v < version), default=version)
        for old in [v for v in self._written if v < before]:
            delete_folder(self.spark, f"{self.path}/data/v={old}")
            self._written.discard(old)


class BatchLog:
    """Rows appended per batch under ``batch=<n>``; rewriting a batch replaces it.

    ``part``, a column with few values, splits each batch into folders, so that
    readers who name its values skip the rest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part

    def write(self, df: DataFrame, batch: int) -> None:
        write_parts(df.select(*self.schema.fieldNames()), f"{self.path}/batch={batch}", self.part)

    def read(self) -> DataFrame | None:
        """All rows with their ``batch``."""
        schema = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return None

    def read_before(self, batch: int) -> DataFrame | None:
        rows = self.read()
        return None if rows is None else rows.where(F.col("batch") < batch).drop("batch")


class MergedLog:
    """Rows that batches append and that ``merge`` reduces to one for each key.

    ``merge`` takes and returns rows with their ``batch``. It must give the same
    for rows that are already merged in part: sums, maxima or the newest row.
    ``fold`` stores the merged rows, and readers then start from them: the log is
    read from there on only.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                 part: str | None = None):
        self.log = BatchLog(spark, f"{path}/log", schema, part)
        stored = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
        self.merged = VersionedTable(spark, f"{path}/merged", stored, part)
        self.merge = merge

    def rows(self, before: int | None = None) -> DataFrame | None:
        """Rows of all batches, or of those before one, not yet merged."""
        log = self.log.read()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("batch") < before)
        version = self.merged.latest_version(before)
        return log if version is None else self.merged.read(version).unionByName(log.where(F.col("batch") > version))

    def newest(self) -> int | None:
        """The last batch that wrote a row."""
        log = self.log.read()
        return None if log is None else log.agg(F.max("batch")).first()[0]

    def fold(self, batch: int) -> None:
        """Store the merged rows of all batches up to ``batch``."""
        rows = self.rows(batch + 1)
        if rows is not None:
            self.merged.commit(self.merge(rows), batch)


def upsert(table: VersionedTable, changed: DataFrame, rows: DataFrame, keys: list[str], version: int) -> None:
    """Commit ``table`` with ``rows`` in place of those whose ``keys`` are in ``changed``."""
    old = table.read_before(version)
    rows = rows.select(*table.schema.fieldNames())
    table.commit(rows if old is None else old.join(changed, keys, "left_anti").unionByName(rows), version)

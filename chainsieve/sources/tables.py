"""Reading the chain tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsieve.sources.schemas import SCHEMAS


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one table with its declared schema; filters and projections push into the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name, suffix))


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.suffix)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

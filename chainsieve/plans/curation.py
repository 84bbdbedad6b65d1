"""The curation job: declared-schema reads, dedup, quarantine, curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsieve.operators.curation import CURATED_TABLES, curate
from chainsieve.sources.tables import Tables


def curate_event_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per event table: rows read, malformed, repeated and kept."""
    t = Tables(spark, root)
    out = None
    for name in CURATED_TABLES:
        _, _, stats = curate(t[name], name)
        out = stats if out is None else out.unionByName(stats)
    return out


def run_curate_event_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write curated tables (by chain and month) and quarantined rows under ``out``.

    Every write overwrites its folder, so a rerun after a stop yields the
    same curated tables. Rows are gathered by chain and month first, which gives
    few files; adaptive execution splits a month that is too large for one. The
    curated folder can be read back with ``Tables(spark, out + '/curated', suffix='')``.
    """
    t = Tables(spark, root)
    for name in CURATED_TABLES:
        curated, quarantine, _ = curate(t[name], name)
        (curated.hint("rebalance", "blockchain", "month").write.mode("overwrite").partitionBy("blockchain", "month")
         .parquet(f"{out}/curated/{name}"))
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    return curate_event_tables(spark, root)

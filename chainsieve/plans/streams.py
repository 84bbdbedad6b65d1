"""Streaming jobs over a folder of tables.

Each job streams one table's files, keeps its state and checkpoint in a
fresh folder under the session's shared checkpoint root, runs until every
available file is read, and returns the maintained result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsieve.session import scratch_folder
from chainsieve.sources.tables import Tables
from chainsieve.streaming import streams as st


def table_glob(root: str, name: str) -> str:
    """A file-stream path for table ``name`` under ``root`` (file or folder of files)."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-recipient transaction activity maintained from the transaction stream."""
    return st.activity_stream(spark, table_glob(root, "transactions"),
                              scratch_folder(spark, "activity-stream"))


def inflow_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-recipient token inflow maintained from the transfer stream."""
    return st.inflow_stream(spark, table_glob(root, "token_transfers"),
                            scratch_folder(spark, "inflow-stream"))


def latest_reserves_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each pool's latest state maintained from the pool update stream."""
    return st.latest_reserves_stream(spark, table_glob(root, "pool_updates"),
                                     scratch_folder(spark, "pool-state-stream"))


def candidate_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """One alert per contract at the block where it first meets the tight thresholds."""
    t = Tables(spark, root)
    eligible = st.eligible_for_alerts(t.creations, t.source_registry)
    return st.candidate_alerts_stream(spark, table_glob(root, "transactions"),
                                      scratch_folder(spark, "alerts-stream"), eligible)

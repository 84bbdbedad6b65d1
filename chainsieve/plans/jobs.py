"""Whole jobs that write their results.

Every writer overwrites its target folder, so a rerun after a stop replaces
the output instead of appending to it. Writers that report counts return
the per-chain count read back from what was written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.config import DEFAULT_NATIVE_PRICE_USD
from chainsieve.operators import labels as lab
from chainsieve.operators.liquidity import POOL_STRUCT
from chainsieve.plans import features as pf
from chainsieve.plans import labels as pl
from chainsieve.plans import liquidity as pq
from chainsieve.plans import universe as pu
from chainsieve.sources.tables import Tables


def write_partitioned(df: DataFrame, out: str, *cols: str) -> None:
    df.write.mode("overwrite").partitionBy(*cols).parquet(out)


def counts_per_chain(spark: SparkSession, out: str) -> DataFrame:
    """Candidate count per chain of a table written by these jobs."""
    return (spark.read.parquet(out).groupBy("blockchain")
            .agg(F.count("*").alias("candidate_contracts")))


def run_activity_candidates(spark: SparkSession, root: str, out: str, which: str = "tight"
                            ) -> DataFrame:
    """Write the tight, middle or broad candidate table partitioned by chain; return counts."""
    query = {"tight": pu.tight_activity_candidates, "middle": pu.middle_activity_candidates,
             "broad": pu.broad_activity_candidates}[which]
    write_partitioned(query(spark, root), out, "blockchain")
    return counts_per_chain(spark, out)


def run_liquidity_filter(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the liquidity-filter candidates partitioned by chain; return counts."""
    write_partitioned(pq.liquidity_filter(spark, root), out, "blockchain")
    return counts_per_chain(spark, out)


def run_label_set(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the label table and the quarantined incident rows (with their reason)."""
    labels, quarantine = lab.label_set(Tables(spark, root).incidents)
    labels.write.mode("overwrite").parquet(f"{out}/labels")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/labels")


def run_point_in_time_features(spark: SparkSession, root: str, out: str,
                               native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD
                               ) -> DataFrame:
    """Write the positive feature table."""
    write_partitioned(pf.point_in_time_features(spark, root, native_price_usd), out, "blockchain")
    return spark.read.parquet(out)


def run_negative_sample(spark: SparkSession, root: str, out: str,
                        native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD
                        ) -> DataFrame:
    """Write the negative feature table."""
    write_partitioned(pf.negative_sample(spark, root, native_price_usd), out, "blockchain")
    return spark.read.parquet(out)


def run_labelled_universe(spark: SparkSession, root: str, out: str,
                          native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD
                          ) -> DataFrame:
    """Write the labelled table partitioned by chain."""
    write_partitioned(pl.labelled_universe(spark, root, native_price_usd), out, "blockchain")
    return spark.read.parquet(out)


def run_liquidity_profile(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the profile table and a headered CSV with the pool list as JSON text."""
    profile = pq.liquidity_profile(spark, root)
    profile.write.mode("overwrite").parquet(f"{out}/table")
    saved = spark.read.parquet(f"{out}/table")
    (pq.liquidity_profile_csv(saved).repartition(1).sortWithinPartitions("blockchain", "address")
     .write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{out}/csv"))
    return saved


def read_liquidity_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the profile CSV back, parsing the pool list from its JSON text."""
    schema = ("blockchain string, address string, block_number bigint, "
              "major_quote_liquidity_usd double, stable_quote_liquidity_usd double, "
              "native_quote_liquidity_usd double, v2_liquidity_usd double, v3_liquidity_usd double, "
              "pool_count int, max_pool_liquidity_usd double, factory_count int, pools string")
    df = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    return df.withColumn("pools", F.from_json("pools", POOL_STRUCT))

"""Activity of each contract by month, kept as sums and sketches from which any run of months is answered.

A sketch stands for the set of callers. Sketches of several months merge into
that of their union, so no period needs the transactions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.joins import KEYS, only, sent_to

# 2^12 registers: a standard error of 1.6%. Sets of a few dozen callers are counted exactly.
SKETCH_BITS = 12


def monthly_activity(transactions: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """``blockchain, address, month, tx_count, gas, callers`` of each recipient and calendar month.

    Copies of a transaction have the same time, so they meet in one month and
    count once. ``contracts`` leaves out all other recipients.
    """
    tx = transactions.where(F.col("to").isNotNull()).select(
        "blockchain", "hash", "to", "from", "gas_used", F.trunc("block_time", "month").alias("month"))
    tx, unsure = sent_to(tx, contracts)
    months = tx.distinct().groupBy("blockchain", F.col("to").alias("address"), "month").agg(
        F.count("*").alias("tx_count"), F.sum("gas_used").alias("gas"),
        F.hll_sketch_agg("from", F.lit(SKETCH_BITS)).alias("callers"))
    return only(months, unsure)


def merge_months(months: DataFrame, *by: str | Column) -> DataFrame:
    """``tx_count, unique_callers, avg_gas`` of all rows of ``months`` with equal ``by``.

    Callers are estimated, but never above the number of transactions.
    """
    merged = months.groupBy(*by).agg(F.sum("tx_count").alias("tx_count"), F.sum("gas").alias("gas"),
                                     F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("unique_callers"))
    return (merged.withColumn("unique_callers", F.least("unique_callers", "tx_count"))
            .withColumn("avg_gas", F.col("gas") / F.col("tx_count")).drop("gas"))


def queue_history(months: DataFrame, contracts: DataFrame, last: str, span: int = 12, min_tx: int = 5,
                  min_callers: int = 5) -> DataFrame:
    """How many contracts were active enough for review at the start of each month, up to ``last``.

    Only the ``span`` months before a date count. ``contracts`` holds
    ``blockchain, address, ready_at``; a contract counts from then on. Dates without such contracts have no row.
    """
    dates = F.transform(F.sequence(F.lit(1), F.lit(span)), lambda n: F.add_months("month", n))
    spread = months.withColumn("queue_date", F.explode(dates)).where(F.col("queue_date") <= F.lit(last).cast("date"))
    active = merge_months(spread, *KEYS, "queue_date").where((F.col("tx_count") >= min_tx) & (F.col("unique_callers") >= min_callers))
    return (active.join(contracts, KEYS).where(F.col("ready_at") < F.col("queue_date"))
            .groupBy("blockchain", "queue_date").agg(F.count("*").alias("candidates")))

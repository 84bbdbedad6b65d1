"""Known exploits against activity filters: which ones a filter misses, and which filters are worth their queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from chainsieve.config import MIN_CALLERS, MIN_CODE_LEN, MIN_TX
from chainsieve.operators.joins import KEYS

# Minimums that the frontier combines: code bytes, transactions and distinct callers.
MINIMUMS = {
    "bytecode_len": (0, 500, 2000, 5000, 10000),
    "tx_count": (0, 1, 5, 20, 100, 1000),
    "unique_callers": (0, 2, 5, 20, 100),
}
NAMES = {"bytecode_len": "min_code", "tx_count": "min_tx", "unique_callers": "min_callers"}


def missed_exploits(targets: DataFrame) -> DataFrame:
    """Targets that fail the tight filter, the conditions they fail, and the looser filter that keeps them.

    ``targets`` is ``activity_at_block``. ``kept_by`` is null if no filter keeps the target.
    """
    fails = {
        "verified": ~F.col("is_verified"),
        "bytecode": F.col("bytecode_len") < MIN_CODE_LEN,
        "tx": F.col("tx_count") < MIN_TX,
        "callers": F.col("unique_callers") < MIN_CALLERS,
    }
    failed = F.concat_ws("&", *(F.when(c, F.lit(name)) for name, c in fails.items()))
    kept_by = (F.when(F.col("failed") == "bytecode", "middle")
               .when(F.col("is_verified") & (F.col("tx_count") >= MIN_TX), "broad"))
    return (targets.withColumn("failed", failed).where(F.col("failed") != "")
            .select(*KEYS, "block_number", "incident_name", "is_verified", "bytecode_len", "tx_count",
                    "unique_callers", "failed", kept_by.alias("kept_by")))


def _passed(column: str, minimums: Sequence[int]) -> Column:
    """Every minimum that the column's value reaches."""
    return F.filter(F.array(*(F.lit(m) for m in minimums)), lambda m: m <= F.coalesce(F.col(column), F.lit(0)))


def _passing(rows: DataFrame, name: str) -> DataFrame:
    """How many rows pass each combination of minimums.

    Rows are first counted by the minimums they reach, which leaves at most one
    group for each combination and chain; only these groups are spread out.
    """
    groups = rows.groupBy("blockchain", *(_passed(c, m).alias(NAMES[c]) for c, m in MINIMUMS.items())).count()
    for c in NAMES.values():
        groups = groups.withColumn(c, F.explode(c))
    return groups.groupBy("blockchain", *NAMES.values()).agg(F.sum("count").alias(name))


def filter_frontier(chains: DataFrame, universe: DataFrame, targets: DataFrame) -> DataFrame:
    """Queue size and caught exploits of every activity filter, and whether no other filter beats it.

    ``universe`` holds the verified deployed contracts with their figures,
    ``targets`` the known exploits (``activity_at_block``), ``chains`` the chains
    to report. A filter is on the frontier if it catches something and no other
    catches as many with as small a queue and is better in one of the two.
    """
    grid = chains.select("blockchain").distinct()
    for c, minimums in MINIMUMS.items():
        grid = grid.withColumn(NAMES[c], F.explode(F.array(*(F.lit(m) for m in minimums))))
    keys = ["blockchain", *NAMES.values()]
    totals = targets.groupBy("blockchain").agg(F.count("*").alias("positive_total"))
    rows = (grid.join(_passing(universe, "candidates"), keys, "left")
            .join(_passing(targets.where("is_verified"), "positive_hits"), keys, "left")
            .join(totals, "blockchain", "left").fillna(0, ["candidates", "positive_hits", "positive_total"]))
    smaller = W.partitionBy("blockchain").orderBy("candidates").rangeBetween(W.unboundedPreceding, -1)
    equal = W.partitionBy("blockchain", "candidates")
    hits = F.col("positive_hits")
    best = (hits > 0) & (hits > F.coalesce(F.max(hits).over(smaller), F.lit(0))) & (hits == F.max(hits).over(equal))
    return rows.select(*keys, "candidates", "positive_hits", "positive_total",
                       F.try_divide(hits.cast("double"), F.col("positive_total")).alias("recall"),
                       best.alias("on_frontier"))

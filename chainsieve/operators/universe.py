"""The deployed universe and the candidate filters that narrow it.

Filters return candidate rows; counting is a final ``groupBy`` so a count can
never hide which contracts passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.config import (
    DEPLOYMENT_WINDOW,
    MIN_CALLERS,
    MIN_CODE_LEN,
    MIN_INFLOW_USD,
    MIN_TX,
    TRADE_WINDOW,
    Window,
)
from chainsieve.functions.columns import in_window
from chainsieve.operators.joins import KEYS


def code_length() -> F.Column:
    """Byte length of the runtime code; 0 for empty code."""
    return F.coalesce(F.length("code"), F.lit(0)).cast("int")


def deployed_contracts(creations: DataFrame, window: Window = DEPLOYMENT_WINDOW) -> DataFrame:
    """Distinct ``(blockchain, address, bytecode_len)`` created in the window.

    The code is reduced to its length before the distinct, so the shuffle
    carries three narrow columns and never the bytecode.
    """
    return (creations.where(in_window("block_time", window))
            .select("blockchain", "address", code_length().alias("bytecode_len"))
            .distinct())


def deployed_code_len(creations: DataFrame, window: Window = DEPLOYMENT_WINDOW) -> DataFrame:
    """One row per contract deployed in the window with its largest code length there."""
    return (creations.where(in_window("block_time", window))
            .groupBy(*KEYS).agg(F.max(code_length()).alias("bytecode_len")))


def verified_contracts(deployed: DataFrame, registry: DataFrame) -> DataFrame:
    """Deployed contracts listed in the verified-source registry on their own chain."""
    return deployed.join(registry.select(*KEYS), KEYS, "left_semi")


def verified_tokens(verified: DataFrame, tokens: DataFrame) -> DataFrame:
    """Verified contracts that have token metadata on their chain."""
    meta = tokens.select("blockchain", F.col("contract_address").alias("address"))
    return verified.join(meta, KEYS, "left_semi")


def traded_tokens(trades: DataFrame, window: Window = TRADE_WINDOW) -> DataFrame:
    """Distinct ``(blockchain, token_address)`` bought or sold in the window.

    One scan explodes both sides of each trade instead of reading the trades twice.
    """
    return (trades.where(in_window("block_time", window))
            .select("blockchain", F.explode(F.array("token_bought_address", "token_sold_address"))
                    .alias("token_address"))
            .distinct())


def candidate_tokens(verified_tok: DataFrame, traded: DataFrame) -> DataFrame:
    """Verified tokens that traded: the contracts the daily liquidity job values."""
    t = traded.select("blockchain", F.col("token_address").alias("address"))
    return verified_tok.select(*KEYS).join(t, KEYS, "left_semi")


def activity_candidates(verified_len: DataFrame, activity: DataFrame, min_len: int = 0,
                        min_tx: int = MIN_TX, min_callers: int = 0) -> DataFrame:
    """Verified deployed contracts passing code-size, transaction and caller floors.

    ``verified_len`` holds one row per verified contract with its largest code
    length in the window; ``activity`` is ``tx_activity``. Both sides hold one
    row per key, so the join cannot skew. ``min_len=0, min_callers=0`` is the
    broad filter, ``min_len=0`` the middle one, the defaults of the tight
    filter are ``min_len=2000, min_callers=5``.
    """
    # A floor of 0 is left out, so that its column need not be read or counted.
    if min_len:
        verified_len = verified_len.where(F.col("bytecode_len") >= min_len)
    active = activity.where(F.col("tx_count") >= min_tx)
    if min_callers:
        active = active.where(F.col("unique_callers") >= min_callers)
    return (verified_len.join(active, KEYS)
            .select(*KEYS, "bytecode_len", "tx_count", "unique_callers"))


def tight_activity_filter(verified_len: DataFrame, activity: DataFrame,
                          min_len: int = MIN_CODE_LEN, min_tx: int = MIN_TX,
                          min_callers: int = MIN_CALLERS) -> DataFrame:
    return activity_candidates(verified_len, activity, min_len, min_tx, min_callers)


def middle_activity_filter(verified_len: DataFrame, activity: DataFrame, min_tx: int = MIN_TX,
                           min_callers: int = MIN_CALLERS) -> DataFrame:
    return (activity_candidates(verified_len, activity, 0, min_tx, min_callers)
            .select(*KEYS, "tx_count", "unique_callers"))


def broad_activity_filter(verified_len: DataFrame, activity: DataFrame,
                          min_tx: int = MIN_TX) -> DataFrame:
    return activity_candidates(verified_len, activity, 0, min_tx, 0).select(*KEYS, "tx_count")


def count_per_chain(candidates: DataFrame, name: str = "candidate_contracts") -> DataFrame:
    return candidates.groupBy("blockchain").agg(F.count("*").alias(name))


def inflow_proxy_filter(candidates: DataFrame, tvl: DataFrame,
                        min_usd: float = MIN_INFLOW_USD) -> DataFrame:
    """The candidate tokens that received at least ``min_usd`` of inflow.

    ``tvl`` holds ``(blockchain, address, total_tvl_usd)`` for recipients with
    any inflow; contracts missing from it have 0 and fail any positive floor.
    """
    return (candidates.join(tvl.select(*KEYS, "total_tvl_usd"), KEYS, "left")
            .withColumn("total_tvl_usd", F.coalesce("total_tvl_usd", F.lit(0.0)))
            .where(F.col("total_tvl_usd") >= min_usd))

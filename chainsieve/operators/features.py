"""Per-contract features: code, activity, inflows, and the nine ranking features.

Each fact table is aggregated to one row per recipient before facts are
joined together. Partial (map-side) aggregation absorbs hot recipients, such
as an aggregator receiving a tenth of all transactions, and the joins that
follow see one row per key on each side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from chainsieve.config import (
    DEPLOYMENT_WINDOW,
    HISTORY_FLOOR,
    MIN_FUNDING_USD,
    NEGATIVE_SAMPLE_SIZE,
    UNIVERSE_MIN_CODE_LEN,
    ZERO_ADDRESS,
    Window,
)
from chainsieve.functions.columns import in_window, log_tvl, raw_to_double
from chainsieve.functions.vectorized import byte_diversity_fast
from chainsieve.operators.joins import KEYS, broadcast_if_small, leading_per_chain, only, sent_to
from chainsieve.operators.universe import code_length
from chainsieve.session import materialize
from chainsieve.sources.schemas import NATURAL_KEYS

FEATURE_COLUMNS = [
    "bytecode_len", "unique_byte_pairs", "tx_count", "unique_callers", "avg_gas",
    "token_transfer_count", "distinct_tokens", "total_tvl_usd", "log_tvl",
]

# Relative standard error asked of the distinct-count sketch.
SKETCH_RSD = 0.023


def _dedup(df: DataFrame, table: str, enabled: bool) -> DataFrame:
    """One row per natural key of ``table``; ``df`` must carry the key columns.

    Copies of an event are identical in every column, so one row per key is
    one row per distinct row. ``distinct()`` plans as a hash aggregation on
    the row that drops local copies map-side before its shuffle, whereas
    ``dropDuplicates(keys)`` keeps a first-value buffer per string column
    and falls back to a sort-based aggregation over the whole event table.
    """
    if not enabled:
        return df
    missing = [k for k in NATURAL_KEYS[table] if k not in df.columns]
    if missing:
        raise ValueError(f"dedup of {table} needs its key columns: {missing}")
    return df.distinct()


def latest_code(creations: DataFrame, since: dt.datetime = HISTORY_FLOOR, min_len: int | None = None,
                keys: DataFrame | None = None) -> DataFrame:
    """``blockchain, address, code`` with ``block_number, len, div`` of each contract's latest deployment.

    Length and diversity are computed before the aggregation's shuffle, so
    the bytecode itself never crosses the network. The greatest ``code`` wins,
    so results of several batches merge by another maximum.
    """
    c = creations.where(F.col("block_time") >= F.lit(since))
    if keys is not None:
        c = c.join(keys.select(*KEYS), KEYS, "left_semi")
    length = code_length()
    if min_len is not None:
        c = c.where(length > min_len)
    return (c.select(*KEYS, "block_number", length.alias("len"), byte_diversity_fast("code").alias("div"))
            .groupBy(*KEYS).agg(F.max(F.struct("block_number", "len", "div")).alias("code")))


def bytecode_features(creations: DataFrame, since: dt.datetime = HISTORY_FLOOR,
                      min_len: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Code size and byte diversity of each contract's latest qualifying deployment.

    Rows count from ``since`` on and, when ``min_len`` is set, only with more
    than ``min_len`` code bytes. The latest row by block wins; ties go to the
    longer code, then the higher diversity. ``keys`` optionally narrows the
    contracts first, so the costly diversity runs only where it is needed.
    """
    return latest_code(creations, since, min_len, keys).select(
        *KEYS, F.col("code.len").alias("bytecode_len"), F.col("code.div").alias("unique_byte_pairs"))


def tx_activity(transactions: DataFrame, window: Window | None = DEPLOYMENT_WINDOW,
                approx: bool = False, dedup: bool = True,
                contracts: DataFrame | None = None) -> DataFrame:
    """Per recipient: ``tx_count``, ``unique_callers`` and ``avg_gas``.

    Copies of a transaction count once; failed transactions count; rows
    without a recipient are ignored. ``approx=True`` estimates the callers with
    a HyperLogLog++ sketch (2.3% relative error), clamped to the exact
    transaction count, for windows too large for an exact distinct count.
    ``contracts`` leaves out all other recipients before anything is counted.
    """
    tx = transactions.where(F.col("to").isNotNull())
    if window is not None:
        tx = tx.where(in_window("block_time", window))
    tx, unsure = sent_to(tx.select("blockchain", "hash", "to", "from", "gas_used"), contracts)
    tx = _dedup(tx, "transactions", dedup)
    if approx:
        callers = F.approx_count_distinct("from", SKETCH_RSD)
    else:
        callers = F.count_distinct("from")
    agg = tx.groupBy("blockchain", F.col("to").alias("address")).agg(
        F.count("*").alias("tx_count"), callers.alias("unique_callers"),
        F.avg("gas_used").alias("avg_gas"))
    if approx:
        agg = agg.withColumn("unique_callers", F.least("unique_callers", "tx_count"))
    return only(agg, unsure).select(*KEYS, "tx_count", F.col("unique_callers").cast("long"), "avg_gas")


def token_inflow(transfers: DataFrame, window: Window | None = DEPLOYMENT_WINDOW,
                 approx: bool = False, dedup: bool = True,
                 contracts: DataFrame | None = None) -> DataFrame:
    """Per recipient: USD value, count and distinct tokens of incoming transfers.

    Only transfers with a positive USD value count, and the zero address (a
    burn) is no recipient. ``approx=True`` sketches the distinct tokens.
    ``contracts`` leaves out all other recipients before anything is summed.
    """
    t = transfers.where((F.col("amount_usd") > 0) & (F.col("to") != F.lit(ZERO_ADDRESS)))
    if window is not None:
        t = t.where(in_window("block_time", window))
    t, unsure = sent_to(t.select("blockchain", "tx_hash", "evt_index", "to", "contract_address",
                                 "amount_usd"), contracts)
    t = _dedup(t, "token_transfers", dedup)
    tokens = (F.approx_count_distinct("contract_address", SKETCH_RSD) if approx
              else F.count_distinct("contract_address"))
    agg = t.groupBy("blockchain", F.col("to").alias("address")).agg(
        F.sum("amount_usd").alias("token_inflow_usd"),
        F.count("*").alias("token_transfer_count"),
        tokens.alias("distinct_tokens"))
    if approx:
        agg = agg.withColumn("distinct_tokens", F.least("distinct_tokens", "token_transfer_count"))
    return only(agg, unsure).select(*KEYS, "token_inflow_usd", "token_transfer_count",
                                    F.col("distinct_tokens").cast("long"))


def funded_contracts(inflow: DataFrame, registry: DataFrame,
                     min_usd: float = MIN_FUNDING_USD) -> DataFrame:
    """Verified recipients whose token inflow is strictly above ``min_usd``."""
    return (inflow.where(F.col("token_inflow_usd") > min_usd)
            .join(registry.select(*KEYS), KEYS, "left_semi"))


def native_inflow(traces: DataFrame, window: Window | None = DEPLOYMENT_WINDOW,
                  dedup: bool = True, contracts: DataFrame | None = None) -> DataFrame:
    """Per recipient: native coins received by successful internal calls, in whole coins.

    Raw wei values are read as doubles, which stay finite near 2^200.
    ``contracts`` leaves out all other recipients before anything is summed.
    """
    value = raw_to_double("value")
    t = traces.where(F.col("success") & (value > 0))
    if window is not None:
        t = t.where(in_window("block_time", window))
    t, unsure = sent_to(t.select("blockchain", "tx_hash", "trace_address", "to", value.alias("v")), contracts)
    t = _dedup(t, "traces", dedup)
    return only(t.groupBy("blockchain", F.col("to").alias("address"))
                .agg((F.sum("v") / F.lit(1e18)).alias("native_inflow")), unsure)


def native_price_column(prices: Mapping[str, float]) -> Column:
    """The native coin price of the row's chain, from a per-chain mapping."""
    m = F.create_map(*[x for k, v in prices.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(m, F.col("blockchain"))


def with_inflow_value(df: DataFrame, native_price_usd: Mapping[str, float]) -> DataFrame:
    """Add ``total_tvl_usd`` = token USD + native coins x price, and ``log_tvl``.

    "TVL" here is cumulative inflow, not a balance. Missing parts count 0.
    """
    total = (F.coalesce("token_inflow_usd", F.lit(0.0))
             + F.coalesce("native_inflow", F.lit(0.0)) * native_price_column(native_price_usd))
    return (df.withColumn("total_tvl_usd", total)
            .withColumn("log_tvl", log_tvl("total_tvl_usd")))


def assemble(df: DataFrame, *extra: Column) -> DataFrame:
    """The nine features in order, with 0 for facts that a contract lacks."""
    return df.select(
        *KEYS, *extra,
        F.coalesce("bytecode_len", F.lit(0)).cast("int").alias("bytecode_len"),
        F.coalesce("unique_byte_pairs", F.lit(0)).cast("int").alias("unique_byte_pairs"),
        F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce("unique_callers", F.lit(0)).cast("long").alias("unique_callers"),
        F.coalesce("avg_gas", F.lit(0.0)).alias("avg_gas"),
        F.coalesce("token_transfer_count", F.lit(0)).cast("long").alias("token_transfer_count"),
        F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"),
        "total_tvl_usd", "log_tvl")


def window_features(funded: DataFrame, bytecode: DataFrame, activity: DataFrame,
                    native: DataFrame, native_price_usd: Mapping[str, float]) -> DataFrame:
    """The nine ranking features of every funded contract with real code.

    ``funded`` gates the rows, ``bytecode`` (``bytecode_features`` with
    ``min_len=100``) must match, activity and native inflow default to 0.
    Every input has one row per key.
    """
    df = (funded.join(bytecode, KEYS)
          .join(activity, KEYS, "left")
          .join(native, KEYS, "left"))
    return assemble(with_inflow_value(df, native_price_usd))


class WindowFacts(NamedTuple):
    """What contracts received and did in the deployment window, written for jobs that need it more than once.

    ``deployed`` has the contracts of ``universe.deployed_code_len``. The others are ``token_inflow``,
    ``tx_activity`` and ``native_inflow`` of all deployed or verified contracts.
    """

    deployed: DataFrame
    inflow: DataFrame
    activity: DataFrame
    native: DataFrame


def window_features_from_tables(creations: DataFrame, registry: DataFrame,
                                transactions: DataFrame, transfers: DataFrame,
                                traces: DataFrame, native_price_usd: Mapping[str, float],
                                window: Window = DEPLOYMENT_WINDOW, dedup: bool = True,
                                min_usd: float = MIN_FUNDING_USD,
                                facts: WindowFacts | None = None) -> DataFrame:
    """``window_features`` computed from the raw event tables.

    Only verified contracts can be funded, so the registry narrows the
    transfers. The funded set, small next to the universe, is written once and
    narrows the creations, transactions and traces before any work on them.
    With ``facts``, which are those of ``DEPLOYMENT_WINDOW``, the events aren't read again.
    """
    inflow = token_inflow(transfers, window, dedup=dedup, contracts=registry) if facts is None else facts.inflow
    funded = materialize(funded_contracts(inflow, registry, min_usd))
    # Sent to the creations, so that these needn't be shuffled with their bytecode.
    code = bytecode_features(creations, min_len=UNIVERSE_MIN_CODE_LEN, keys=broadcast_if_small(funded))
    if facts is not None:
        return window_features(funded, code, facts.activity, facts.native, native_price_usd)
    return window_features(funded, code, tx_activity(transactions, window, dedup=dedup, contracts=funded),
                           native_inflow(traces, window, dedup=dedup, contracts=funded), native_price_usd)


def _targets(targets: DataFrame) -> DataFrame:
    return broadcast_if_small(
        targets.select("blockchain", "address", F.col("block_number").alias("target_block")).distinct())


def _until_block(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Events sent to a target at or before its block."""
    return (events.withColumnRenamed("to", "address").join(targets, KEYS)
            .where(F.col("block_number") <= F.col("target_block")))


def _activity_until_block(targets: DataFrame, transactions: DataFrame) -> DataFrame:
    columns = transactions.select("blockchain", "hash", "to", "from", "gas_used", "block_number")
    return (_until_block(columns, targets).distinct()
            .groupBy(*KEYS, "target_block").agg(F.count("*").alias("tx_count"),
                                                F.count_distinct("from").alias("unique_callers"),
                                                F.avg("gas_used").alias("avg_gas")))


def activity_at_block(targets: DataFrame, creations: DataFrame, transactions: DataFrame,
                      registry: DataFrame) -> DataFrame:
    """``targets`` with what the activity filters look at, as of each target's own block.

    Adds ``is_verified`` (a deployed contract that the registry lists),
    ``bytecode_len``, ``tx_count`` and ``unique_callers``; 0 and false where
    nothing is known.
    """
    t = _targets(targets)
    code = (creations.where(F.col("block_time") >= F.lit(HISTORY_FLOOR)).join(t.select(*KEYS), KEYS, "left_semi")
            .groupBy(*KEYS).agg(F.max(F.struct("block_number", code_length().alias("len"))).alias("last"))
            .select(*KEYS, F.col("last.len").alias("bytecode_len")))
    listed = (registry.select(*KEYS).join(t.select(*KEYS), KEYS, "left_semi").distinct()
              .join(creations.select(*KEYS), KEYS, "left_semi").withColumn("is_verified", F.lit(True)))
    activity = _activity_until_block(t, transactions).withColumnRenamed("target_block", "block_number")
    return (targets.join(activity.drop("avg_gas"), [*KEYS, "block_number"], "left")
            .join(code, KEYS, "left").join(listed, KEYS, "left")
            .fillna(False, ["is_verified"]).fillna(0, ["bytecode_len", "tx_count", "unique_callers"]))


def point_in_time_features(targets: DataFrame, creations: DataFrame, transactions: DataFrame,
                           transfers: DataFrame, traces: DataFrame,
                           native_price_usd: Mapping[str, float]) -> DataFrame:
    """The nine features of each target from events at or before its own block.

    ``targets`` holds ``(blockchain, address, block_number)``. Each fact joins
    the targets on chain and recipient with the residual
    ``block_number <= target block``; the target list is broadcast after a
    size check, so the facts are filtered in place without a shuffle. Copies
    are removed after the join, where few rows remain. Every target keeps a
    row, zero-filled; there is no gate on funding, verification or size.
    """
    t = _targets(targets)
    tgt = ["blockchain", "address", "target_block"]
    tx = _activity_until_block(t, transactions)
    tr = (_until_block(transfers.where(F.col("amount_usd") > 0)
                       .select("blockchain", "tx_hash", "evt_index", "to", "contract_address",
                               "amount_usd", "block_number"), t)
          .distinct()
          .groupBy(*tgt).agg(F.sum("amount_usd").alias("token_inflow_usd"),
                             F.count("*").alias("token_transfer_count"),
                             F.count_distinct("contract_address").alias("distinct_tokens")))
    value = raw_to_double("value")
    na = (_until_block(traces.where(F.col("success") & (value > 0))
                       .select("blockchain", "tx_hash", "trace_address", "to", value.alias("v"),
                               "block_number"), t)
          .distinct()
          .groupBy(*tgt).agg((F.sum("v") / F.lit(1e18)).alias("native_inflow")))
    code = bytecode_features(creations, keys=t.select(*KEYS))
    df = (t.join(tx, tgt, "left").join(tr, tgt, "left").join(na, tgt, "left")
          .join(code, KEYS, "left"))
    return assemble(with_inflow_value(df, native_price_usd),
                     F.col("target_block").alias("block_number"))


def negative_sample(features: DataFrame, exclusions: DataFrame,
                    n: int = NEGATIVE_SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` contracts per chain by address that are not excluded.

    NULL exclusions drop nothing (unlike SQL ``NOT IN``). The per-chain window
    ranks only what hashed parts of a chain keep, so no task sorts a whole chain.
    """
    ex = exclusions.select(*KEYS).where(F.col("blockchain").isNotNull()
                                        & F.col("address").isNotNull())
    w = F.row_number().over(W.partitionBy("blockchain").orderBy("address"))
    return (leading_per_chain(features.join(ex, KEYS, "left_anti"), [F.asc("address")], n)
            .withColumn("_rn", w).where(F.col("_rn") <= n).drop("_rn"))

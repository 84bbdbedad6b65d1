"""Liquidity jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.config import MIN_LIQUIDITY_USD, VALUATION_DAY
from chainsieve.operators import labels as lab
from chainsieve.operators import liquidity as liq
from chainsieve.operators import routes
from chainsieve.operators.pool_history import SPAN_BLOCKS, updates_for, write_pool_history
from chainsieve.plans import universe as pu
from chainsieve.session import materialize
from chainsieve.sources.tables import Tables



def _quotes(t: Tables) -> DataFrame:
    """The chains' quote assets, written once under the checkpoint folder.

    The joins that use them broadcast them only after counting their rows;
    cutting the lineage makes that count, and Spark's own size estimate, read
    a few rows instead of scanning and deduplicating the token table again.
    """
    return materialize(liq.quote_assets(t.tokens))

def _cutoff(day: dt.date) -> dt.datetime:
    nxt = day + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)


def v2_pair_registry(spark: SparkSession, root: str) -> DataFrame:
    """One deduplicated list of constant-product pairs across venues."""
    return liq.v2_pair_registry(Tables(spark, root).dex_pools)


def quote_pools(spark: SparkSession, root: str) -> DataFrame:
    """Pools pairing a candidate token directly with a quote asset."""
    t = Tables(spark, root)
    return liq.quote_pools(t.dex_pools, pu.candidate_tokens(spark, root),
                           _quotes(t)).drop("token_is_0")


def latest_reserves(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Each pair's last reserves strictly before the midnight after the valuation day."""
    return liq.latest_reserves(Tables(spark, root).pool_updates, _cutoff(day))


def quote_prices(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Each quote asset's USD price on the valuation day."""
    t = Tables(spark, root)
    return liq.quote_prices(t.token_prices, _quotes(t), day)


def _qpools(t: Tables, candidates: DataFrame, quotes: DataFrame) -> DataFrame:
    return materialize(liq.quote_pools(t.dex_pools, candidates, quotes))


def _v2_liquidity(t: Tables, qpools: DataFrame, quotes: DataFrame, day: dt.date) -> DataFrame:
    reserves = liq.latest_reserves(t.pool_updates, _cutoff(day), qpools)
    return liq.v2_liquidity(qpools, reserves, t.tokens, liq.quote_prices(t.token_prices, quotes, day))


def v2_liquidity(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Per candidate token, USD depth of its constant-product quote pools on the day."""
    t = Tables(spark, root)
    quotes = _quotes(t)
    return _v2_liquidity(t, _qpools(t, pu.candidate_tokens(spark, root), quotes), quotes, day)


def v3_liquidity(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Per candidate token, USD balances of its concentrated-liquidity quote pools on the day."""
    t = Tables(spark, root)
    return liq.v3_liquidity(_qpools(t, pu.candidate_tokens(spark, root), _quotes(t)), t.daily_balances, day)


def _total_liquidity(t: Tables, candidates: DataFrame, day: dt.date) -> DataFrame:
    quotes = _quotes(t)
    qpools = _qpools(t, candidates, quotes)
    return liq.total_liquidity(_v2_liquidity(t, qpools, quotes, day), liq.v3_liquidity(qpools, t.daily_balances, day))


def total_liquidity(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Per candidate token, both pool kinds' value on the day."""
    return _total_liquidity(Tables(spark, root), pu.candidate_tokens(spark, root), day)


def liquidity_filter(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY,
                     min_usd: float = MIN_LIQUIDITY_USD) -> DataFrame:
    """Verified traded tokens with at least 1,000 USD of direct quote-pool liquidity."""
    candidates = materialize(pu.candidate_tokens(spark, root))
    return liq.liquidity_filter(candidates, _total_liquidity(Tables(spark, root), candidates, day), min_usd)


def _targets(t: Tables) -> DataFrame:
    labels, _ = lab.label_set(t.incidents)
    return labels


def _pab(t: Tables) -> DataFrame:
    return liq.pools_at_block(_targets(t), t.dex_pools, _quotes(t))


def pools_at_block(spark: SparkSession, root: str) -> DataFrame:
    """Direct target/quote pools that existed at each target's incident block."""
    return _pab(Tables(spark, root)).drop("token_is_0")


def quote_price_at_block(spark: SparkSession, root: str) -> DataFrame:
    """USD price of every quote asset as of each target's incident."""
    t = Tables(spark, root)
    return liq.quote_price_at_block(_targets(t), _quotes(t), t.token_prices)


def _qprice(t: Tables) -> DataFrame:
    return liq.quote_price_at_block(_targets(t), _quotes(t), t.token_prices)


def v2_value_at_block(spark: SparkSession, root: str) -> DataFrame:
    """USD value of each target's constant-product quote pools as of its incident block."""
    t = Tables(spark, root)
    return liq.v2_value_at_block(materialize(_pab(t)), t.pool_updates, t.tokens,
                                 materialize(_qprice(t)))


def v3_value_at_block(spark: SparkSession, root: str) -> DataFrame:
    """USD value of each target's concentrated-liquidity quote pools as of its incident block."""
    t = Tables(spark, root)
    return liq.v3_value_at_block(materialize(_pab(t)), t.pool_updates, t.tokens,
                                 materialize(_qprice(t)))


def liquidity_profile(spark: SparkSession, root: str, pool_history: str | None = None) -> DataFrame:
    """Per target: direct quote-pool liquidity at its incident block, splits and pools.

    ``pool_history`` names a folder of ``run_pool_history``. With it only the
    spans of blocks that hold incidents are read, not the whole update log.
    """
    t = Tables(spark, root)
    targets = _targets(t)
    return liquidity_profile_of(targets, t, updates_for(spark, pool_history, targets) if pool_history else None)


def run_pool_history(spark: SparkSession, root: str, out: str, blocks: int = SPAN_BLOCKS) -> None:
    """Store all pool updates by spans of blocks, for lookups of pool states at single blocks."""
    write_pool_history(Tables(spark, root).pool_updates, out, blocks)


def liquidity_profile_of(targets: DataFrame, t: Tables, updates: DataFrame | None = None) -> DataFrame:
    """``liquidity_profile`` for the given targets (``blockchain, address, block_number,
    incident_date``); ``updates`` replaces the pool updates of ``t``."""
    updates = t.pool_updates if updates is None else updates
    quotes = _quotes(t)
    # Targets, their pools and quote prices are small (bounded by the labels)
    # and each is read several times, so their lineage is cut once here.
    targets = materialize(targets)
    pab = materialize(liq.pools_at_block(targets, t.dex_pools, quotes))
    qprice = materialize(liq.quote_price_at_block(targets, quotes, t.token_prices))
    v2 = liq.v2_value_at_block(pab, updates, t.tokens, qprice)
    v3 = liq.v3_value_at_block(pab, updates, t.tokens, qprice)
    return liq.liquidity_profile(targets, pab, v2, v3, quotes)


def liquidity_profile_csv(profile: DataFrame) -> DataFrame:
    """The profile flattened for a headered CSV: the pool list as JSON text."""
    return profile.withColumn("pools", F.to_json("pools"))


def v3_tick_liquidity(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY) -> DataFrame:
    """In-range liquidity of concentrated-liquidity pools on the day, from their positions."""
    t = Tables(spark, root)
    quotes = _quotes(t)
    return liq.v3_tick_liquidity(t.dex_pools, t.liquidity_events, t.pool_updates, quotes,
                                 liq.quote_prices(t.token_prices, quotes, day), _cutoff(day))


def routed_liquidity(spark: SparkSession, root: str, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Value of tokens whose pools pair them with other tokens, priced through chains of pools to a quote asset."""
    t = Tables(spark, root)
    sides = materialize(routes.pool_sides(t.dex_pools, t.pool_updates, t.tokens, _cutoff(day)))
    quotes = liq.quote_prices(t.token_prices, _quotes(t), day).withColumnRenamed("quote_token", "token")
    return routes.routed_liquidity(sides, routes.routed_prices(sides, quotes), pu.candidate_tokens(spark, root))


def run_routed_liquidity(spark: SparkSession, root: str, out: str, min_usd: float = MIN_LIQUIDITY_USD) -> DataFrame:
    """Write the candidates worth at least ``min_usd``, one folder for each chain; a rerun replaces it."""
    rows = routed_liquidity(spark, root).where(F.col("is_candidate") & (F.col("liquidity_usd") >= min_usd))
    rows.write.mode("overwrite").partitionBy("blockchain").parquet(out)
    return spark.read.parquet(out)

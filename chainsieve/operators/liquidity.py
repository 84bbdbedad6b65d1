"""Direct quote-pool liquidity of tokens.

Two valuations exist and price differently, so both are kept:

* the daily one values candidate tokens on one calendar day, from the last
  constant-product reserves before the next midnight and ready-made USD pool
  balances, with market prices for every quote asset;
* the per-block one values each target at its own block, from the pool state
  as of that block, stables at one dollar and the native coin at its price on
  the day.

A pool counts for a token only when its other side is a quote asset. Pools
are "oriented" by exploding both sides of every pool into
``(token, other)`` rows, which turns the either-side match into equi-joins
(an OR join would plan as a nested loop).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.config import MIN_LIQUIDITY_USD, VALUATION_DAY
from chainsieve.functions.columns import day_start, raw_to_double
from chainsieve.operators.asof import asof_latest
from chainsieve.operators.joins import KEYS, broadcast_if_small

TWO_POW_96 = float(2 ** 96)


def quote_assets(tokens: DataFrame) -> DataFrame:
    """The chains' quote assets: ``(blockchain, quote_token, quote_role, decimals)``.

    The list is a few stables and one wrapped native coin per chain. Joins
    still broadcast it only after ``broadcast_if_small`` has counted it.
    """
    return (tokens.where(F.col("quote_role").isNotNull())
            .select("blockchain", F.col("contract_address").alias("quote_token"),
                    "quote_role", "decimals")
            .dropDuplicates(["blockchain", "quote_token"]))


def token_decimals(tokens: DataFrame) -> DataFrame:
    """One metadata row per ``(blockchain, token)`` with its decimals."""
    return (tokens.select("blockchain", F.col("contract_address").alias("token"), "decimals")
            .dropDuplicates(["blockchain", "token"]))


def v2_pair_registry(pools: DataFrame) -> DataFrame:
    """One row per constant-product pair across venues."""
    return (pools.where(F.col("version") == "2")
            .select("blockchain", "pool", "token0", "token1").distinct())


def oriented_pools(pools: DataFrame) -> DataFrame:
    """Each pool twice, once per side: ``token`` is that side, ``other`` the opposite,
    ``token_is_0`` tells whether ``token`` is token0."""
    sides = F.array(
        F.struct(F.col("token0").alias("token"), F.col("token1").alias("other"),
                 F.lit(True).alias("token_is_0")),
        F.struct(F.col("token1").alias("token"), F.col("token0").alias("other"),
                 F.lit(False).alias("token_is_0")))
    return (pools.where(F.col("version").isin("2", "3"))
            .select("blockchain", "pool", "project", "version", "fee", "created_block",
                    "token0", "token1", F.inline(sides)))


def _quotes_as_other(quotes: DataFrame) -> DataFrame:
    return broadcast_if_small(quotes.select("blockchain", F.col("quote_token").alias("other")))


def quote_pools(pools: DataFrame, candidates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Pools pairing a candidate directly with a quote, oriented as candidate and quote.

    A candidate that is itself a quote appears only against another quote; a
    quote/quote pool of two candidates gives one row per side.
    """
    cand = candidates.select("blockchain", F.col("address").alias("token"))
    return (oriented_pools(pools)
            .join(_quotes_as_other(quotes), ["blockchain", "other"], "left_semi")
            .join(cand, ["blockchain", "token"], "left_semi")
            .select("blockchain", "pool", "version", F.col("token").alias("candidate_token"),
                    F.col("other").alias("quote_token"), "token_is_0")
            .dropDuplicates(["blockchain", "pool", "candidate_token"]))


def latest_reserves(updates: DataFrame, cutoff: dt.datetime | Column,
                    pools: DataFrame | None = None) -> DataFrame:
    """Each pair's last ``sync`` strictly before ``cutoff``, by block then event index.

    A max over a struct is an ordinary aggregation with a map-side partial
    step, so a very active pair does not pile up in one task. ``pools`` leaves
    out all other pairs before that.
    """
    if pools is not None:
        updates = updates.join(broadcast_if_small(pools.select("blockchain", "pool")), ["blockchain", "pool"], "left_semi")
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    last = F.max(F.struct("block_number", "evt_index", "reserve0", "reserve1")).alias("s")
    return (updates.where((F.col("kind") == "sync") & (F.col("block_time") < cut))
            .groupBy("blockchain", "pool").agg(last)
            .select("blockchain", "pool", "s.block_number", "s.evt_index", "s.reserve0",
                    "s.reserve1"))


def quote_prices(prices: DataFrame, quotes: DataFrame, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Each quote asset's market USD price on ``day`` (stables too)."""
    start = day_start(day)
    q = broadcast_if_small(quotes.select("blockchain", F.col("quote_token").alias("contract_address")))
    return (prices.where((F.col("timestamp") >= start)
                         & (F.col("timestamp") < start + F.expr("INTERVAL 1 DAY")))
            .join(q, ["blockchain", "contract_address"], "left_semi")
            .groupBy("blockchain", F.col("contract_address").alias("quote_token"))
            .agg(F.max("price").alias("price")))


def v2_liquidity(qpools: DataFrame, reserves: DataFrame, tokens: DataFrame,
                 prices: DataFrame) -> DataFrame:
    """Per candidate: sum over its constant-product quote pools of
    ``2 x quote reserve / 10^decimals x price``.

    A pool lacking a reserve row, a price, or a metadata row for either side
    drops out; NULL decimals make it contribute nothing.
    """
    dec = token_decimals(tokens)
    p = (qpools.where(F.col("version") == "2")
         .join(reserves.select("blockchain", "pool", "reserve0", "reserve1"), ["blockchain", "pool"])
         .join(dec.select("blockchain", F.col("token").alias("candidate_token")),
               ["blockchain", "candidate_token"], "left_semi")
         .join(dec.withColumnRenamed("token", "quote_token"), ["blockchain", "quote_token"])
         .join(prices, ["blockchain", "quote_token"]))
    reserve = raw_to_double(F.when(F.col("token_is_0"), F.col("reserve1")).otherwise(F.col("reserve0")))
    value = F.lit(2.0) * reserve / F.pow(F.lit(10.0), F.col("decimals")) * F.col("price")
    return (p.groupBy("blockchain", F.col("candidate_token").alias("address"))
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("v2_liquidity_usd")))


def v3_liquidity(qpools: DataFrame, balances: DataFrame, day: dt.date = VALUATION_DAY) -> DataFrame:
    """Per candidate: USD balances of both sides of its concentrated-liquidity quote pools on ``day``."""
    b = (balances.where(F.col("day") == F.lit(day))
         .select("blockchain", F.col("address").alias("pool"), F.col("token_address").alias("t"),
                 "balance_usd"))
    qb = b.withColumnRenamed("t", "quote_token").withColumnRenamed("balance_usd", "q_usd")
    cb = b.withColumnRenamed("t", "candidate_token").withColumnRenamed("balance_usd", "c_usd")
    p = (qpools.where(F.col("version") == "3")
         .join(qb, ["blockchain", "pool", "quote_token"], "left")
         .join(cb, ["blockchain", "pool", "candidate_token"], "left"))
    return (p.groupBy("blockchain", F.col("candidate_token").alias("address"))
            .agg(F.sum(F.coalesce("q_usd", F.lit(0.0)) + F.coalesce("c_usd", F.lit(0.0)))
                 .alias("v3_liquidity_usd")))


def total_liquidity(v2: DataFrame, v3: DataFrame) -> DataFrame:
    """Constant-product plus concentrated-liquidity value per candidate."""
    return (v2.join(v3, KEYS, "full")
            .select(*KEYS, (F.coalesce("v2_liquidity_usd", F.lit(0.0))
                            + F.coalesce("v3_liquidity_usd", F.lit(0.0))).alias("liquidity_usd")))


def liquidity_filter(candidates: DataFrame, total: DataFrame,
                     min_usd: float = MIN_LIQUIDITY_USD) -> DataFrame:
    """Candidates with at least ``min_usd`` of direct quote-pool liquidity."""
    return (candidates.select(*KEYS).join(total, KEYS)
            .where(F.col("liquidity_usd") >= min_usd))


# ---------------------------------------------------------------- per block

def pools_at_block(targets: DataFrame, pools: DataFrame, quotes: DataFrame) -> DataFrame:
    """Direct target/quote pools that existed at each target's block.

    ``targets`` holds ``(blockchain, address, block_number)``. A pool listed
    by several venues keeps the row with the smallest venue name. The extra
    column ``token_is_0`` says on which side the target sits.
    """
    t = broadcast_if_small(targets.select("blockchain", F.col("address").alias("token"),
                                          "block_number").distinct())
    pick = F.min(F.struct("project", "version", "fee", F.col("other").alias("quote_token"),
                          "token_is_0")).alias("p")
    return (oriented_pools(pools)
            .join(_quotes_as_other(quotes), ["blockchain", "other"], "left_semi")
            .join(t, ["blockchain", "token"])
            .where(F.col("created_block") <= F.col("block_number"))
            .groupBy("blockchain", F.col("token").alias("address"), "block_number", "pool")
            .agg(pick)
            .select("blockchain", "address", "block_number", "pool", "p.project", "p.version",
                    "p.fee", "p.quote_token", "p.token_is_0"))


def _day_number(c: Column) -> Column:
    return F.datediff(c, F.lit(dt.date(1970, 1, 1)))


def quote_price_at_block(targets: DataFrame, quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """USD price of every quote asset of the target's chain as of its incident day.

    Stables count one dollar; the native quote takes its latest daily price
    on or before the incident date (an as-of lookup), NULL if none.
    """
    q = broadcast_if_small(quotes.select("blockchain", "quote_token", "quote_role"))
    tq = (targets.select("blockchain", "address", "incident_date").distinct()
          .join(q, "blockchain"))
    native = tq.where(F.col("quote_role") == "native")
    feed = (prices.join(q.where(F.col("quote_role") == "native")
                        .select("blockchain", F.col("quote_token").alias("contract_address")),
                        ["blockchain", "contract_address"], "left_semi")
            .select("blockchain", F.col("contract_address").alias("quote_token"),
                    _day_number(F.to_date("timestamp")).alias("day_n"), "price"))
    priced = asof_latest(native.withColumn("day_n", _day_number(F.col("incident_date"))), feed,
                         keys=["blockchain", "quote_token"], probe_pos="day_n", event_pos="day_n",
                         payload=["price"], probe_key=["blockchain", "address", "quote_token"],
                         bucket_width=64, out="e")
    priced = priced.select("blockchain", "address", "quote_token", F.col("e.price").alias("p"))
    return (tq.join(priced, ["blockchain", "address", "quote_token"], "left")
            .select("blockchain", "address", "quote_token", "quote_role",
                    F.when(F.col("quote_role") == "stable", F.lit(1.0))
                    .otherwise(F.col("p")).alias("quote_usd")))


def _state_at_block(pab: DataFrame, updates: DataFrame, kind: str, payload: list[str],
                    bucket_width: int) -> DataFrame:
    ev = updates.where(F.col("kind") == kind)
    return asof_latest(pab, ev, keys=["blockchain", "pool"], probe_pos="block_number",
                       event_pos="block_number", tie="evt_index", payload=payload,
                       probe_key=["blockchain", "address", "pool"],
                       bucket_width=bucket_width, out="s")


def v2_value_at_block(pab: DataFrame, updates: DataFrame, tokens: DataFrame,
                      qprice: DataFrame, bucket_width: int = 10_000) -> DataFrame:
    """USD value of each target's constant-product quote pools as of its block:
    ``2 x quote reserve / 10^decimals x quote_usd``; 0 when anything is missing."""
    p = _state_at_block(pab.where(F.col("version") == "2"), updates, "sync",
                        ["reserve0", "reserve1"], bucket_width)
    dec = token_decimals(tokens).withColumnRenamed("token", "quote_token")
    p = (p.join(dec, ["blockchain", "quote_token"], "left")
         .join(qprice.select("blockchain", "address", "quote_token", "quote_usd"),
               ["blockchain", "address", "quote_token"], "left"))
    reserve = raw_to_double(F.when(F.col("token_is_0"), F.col("s.reserve1"))
                            .otherwise(F.col("s.reserve0")))
    value = F.lit(2.0) * reserve / F.pow(F.lit(10.0), F.col("decimals")) * F.col("quote_usd")
    return p.select("blockchain", "address", "pool",
                    F.coalesce(value, F.lit(0.0)).alias("liquidity_usd"))


def v3_value_at_block(pab: DataFrame, updates: DataFrame, tokens: DataFrame,
                      qprice: DataFrame, bucket_width: int = 10_000) -> DataFrame:
    """USD value of each target's concentrated-liquidity quote pools as of its block.

    With ``p = (sqrt_price_x96 / 2^96)^2 x 10^(d0 - d1)`` (token1 per token0),
    the target is worth ``p`` quote units as token0 and ``1/p`` as token1;
    value = (quote balance + target balance x that price) x quote_usd, 0 when
    the state, decimals, quote price or ``p`` is missing or zero.
    """
    p = _state_at_block(pab.where(F.col("version") == "3"), updates, "state",
                        ["reserve0", "reserve1", "sqrt_price_x96"], bucket_width)
    dec = token_decimals(tokens)
    d0 = dec.select("blockchain", F.col("token").alias("t0"), F.col("decimals").alias("d0"))
    d1 = dec.select("blockchain", F.col("token").alias("t1"), F.col("decimals").alias("d1"))
    p = (p.withColumn("t0", F.when(F.col("token_is_0"), F.col("address")).otherwise(F.col("quote_token")))
         .withColumn("t1", F.when(F.col("token_is_0"), F.col("quote_token")).otherwise(F.col("address")))
         .join(d0, ["blockchain", "t0"], "left").join(d1, ["blockchain", "t1"], "left")
         .join(qprice.select("blockchain", "address", "quote_token", "quote_usd"),
               ["blockchain", "address", "quote_token"], "left"))
    ratio = raw_to_double(F.col("s.sqrt_price_x96")) / F.lit(TWO_POW_96)
    price01 = ratio * ratio * F.pow(F.lit(10.0), F.col("d0") - F.col("d1"))
    bal0 = raw_to_double(F.col("s.reserve0")) / F.pow(F.lit(10.0), F.col("d0"))
    bal1 = raw_to_double(F.col("s.reserve1")) / F.pow(F.lit(10.0), F.col("d1"))
    target_bal = F.when(F.col("token_is_0"), bal0).otherwise(bal1)
    quote_bal = F.when(F.col("token_is_0"), bal1).otherwise(bal0)
    target_px = F.when(F.col("token_is_0"), price01).otherwise(F.try_divide(F.lit(1.0), price01))
    value = F.when(price01 > 0, (quote_bal + target_bal * target_px) * F.col("quote_usd"))
    return p.select("blockchain", "address", "pool",
                    F.coalesce(value, F.lit(0.0)).alias("liquidity_usd"))


POOL_STRUCT = "array<struct<pool:string,dex:string,kind:string,fee:int,quote:string,liquidity_usd:double>>"


def liquidity_profile(targets: DataFrame, pab: DataFrame, v2: DataFrame, v3: DataFrame,
                      quotes: DataFrame) -> DataFrame:
    """Per target: total direct quote-pool liquidity at its block, its splits and its pools.

    Pools are listed by value descending, then pool; a target without pools
    gets zeros and an empty list. Stable + native = v2 + v3 = total.
    """
    vals = (v2.unionByName(v3)
            .join(pab.select("blockchain", "address", "pool", "project", "version", "fee",
                             "quote_token"), ["blockchain", "address", "pool"])
            .join(broadcast_if_small(quotes.select("blockchain", "quote_token", "quote_role")),
                  ["blockchain", "quote_token"], "left"))
    liq = F.col("liquidity_usd")
    entry = F.struct((-liq).alias("k"), F.col("pool"), F.col("project").alias("dex"),
                     F.concat(F.lit("v"), F.col("version")).alias("kind"),
                     F.when(F.col("version") == "3", F.col("fee")).alias("fee"),
                     F.col("quote_token").alias("quote"), liq.alias("liquidity_usd"))
    agg = vals.groupBy(*KEYS).agg(
        F.sum(liq).alias("major_quote_liquidity_usd"),
        F.sum(F.when(F.col("quote_role") == "stable", liq).otherwise(0.0)).alias("stable_quote_liquidity_usd"),
        F.sum(F.when(F.col("quote_role") == "native", liq).otherwise(0.0)).alias("native_quote_liquidity_usd"),
        F.sum(F.when(F.col("version") == "2", liq).otherwise(0.0)).alias("v2_liquidity_usd"),
        F.sum(F.when(F.col("version") == "3", liq).otherwise(0.0)).alias("v3_liquidity_usd"),
        F.count("*").cast("int").alias("pool_count"),
        F.max(liq).alias("max_pool_liquidity_usd"),
        F.count_distinct("project", "version").cast("int").alias("factory_count"),
        F.sort_array(F.collect_list(entry)).alias("_pools"))
    pools = F.transform(F.col("_pools"), lambda e: F.struct(
        e["pool"].alias("pool"), e["dex"].alias("dex"), e["kind"].alias("kind"),
        e["fee"].alias("fee"), e["quote"].alias("quote"),
        e["liquidity_usd"].alias("liquidity_usd")))
    zero = F.lit(0.0)
    return (targets.select(*KEYS, "block_number").join(agg, KEYS, "left")
            .select(*KEYS, "block_number",
                    *[F.coalesce(c, zero).alias(c) for c in (
                        "major_quote_liquidity_usd", "stable_quote_liquidity_usd",
                        "native_quote_liquidity_usd", "v2_liquidity_usd", "v3_liquidity_usd")],
                    F.coalesce("pool_count", F.lit(0)).alias("pool_count"),
                    F.coalesce("max_pool_liquidity_usd", zero).alias("max_pool_liquidity_usd"),
                    F.coalesce("factory_count", F.lit(0)).alias("factory_count"),
                    F.coalesce(pools, F.array().cast(POOL_STRUCT)).alias("pools")))


def v3_tick_liquidity(pools: DataFrame, events: DataFrame, updates: DataFrame, quotes: DataFrame,
                      prices: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """In-range liquidity of each concentrated-liquidity pool with one quote side, and its USD value.

    Positions are added up per tick range from events before ``cutoff``; a range
    is active if the pool's last price lies in it. Active ranges hold
    ``L (1/s - 1/b)`` of token0 and ``L (s - a)`` of token1, with ``s`` the root of
    the price and ``a``, ``b`` those of the range's ends. A pool without a price
    has no row; one whose quote has no USD price or decimals has a null value.
    """
    q = broadcast_if_small(quotes.select("blockchain", F.col("quote_token"), "decimals"))
    sides = (oriented_pools(pools.where(F.col("version") == "3"))
             .select("blockchain", "pool", F.col("token").alias("quote_token"), "token_is_0").distinct()
             .join(q, ["blockchain", "quote_token"]))
    own = (sides.groupBy("blockchain", "pool")
           .agg(F.count("*").alias("n"), F.first(F.struct("quote_token", "token_is_0", "decimals")).alias("q"))
           .where("n = 1").select("blockchain", "pool", "q.*"))
    last = F.max(F.struct("block_number", "evt_index", "sqrt_price_x96")).alias("last")
    state = (updates.where((F.col("kind") == "state") & (F.col("block_time") < F.lit(cutoff)))
             .groupBy("blockchain", "pool").agg(last)
             .select("blockchain", "pool", (raw_to_double("last.sqrt_price_x96") / F.lit(TWO_POW_96)).alias("s"))
             .where("s > 0"))
    amount = F.col("liquidity").cast("decimal(38,0)")
    ranges = (events.where(F.col("block_time") < F.lit(cutoff))
              .select("blockchain", "pool", "block_number", "evt_index", "kind", "tick_lower", "tick_upper", "liquidity")
              .distinct().groupBy("blockchain", "pool", "tick_lower", "tick_upper")
              .agg(F.sum(F.when(F.col("kind") == "mint", amount).otherwise(-amount)).cast("decimal(38,0)").alias("net")))
    root = lambda tick: F.pow(F.lit(1.0001), F.col(tick) / 2)
    s, net = F.col("s"), F.col("net").cast("double")
    active = (ranges.join(state, ["blockchain", "pool"])
              .where((root("tick_lower") <= s) & (s < root("tick_upper")))
              .groupBy("blockchain", "pool")
              .agg(F.sum("net").cast("decimal(38,0)").alias("active"),
                   F.sum(net * (1 / s - 1 / root("tick_upper"))).alias("x"),
                   F.sum(net * (s - root("tick_lower"))).alias("y")))
    x, y = F.coalesce("x", F.lit(0.0)), F.coalesce("y", F.lit(0.0))
    value = F.when(F.col("token_is_0"), x + y / s / s).otherwise(y + x * s * s)
    return (own.join(state, ["blockchain", "pool"]).join(active, ["blockchain", "pool"], "left")
            .join(prices, ["blockchain", "quote_token"], "left")
            .select("blockchain", "pool", "quote_token",
                    F.coalesce("active", F.lit(0)).cast("decimal(38,0)").alias("active_liquidity"),
                    (value / F.pow(F.lit(10.0), F.col("decimals")) * F.col("price")).alias("in_range_usd")))

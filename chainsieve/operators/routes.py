"""Prices of tokens without a quote pool of their own, through chains of pools."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.columns import raw_to_double
from chainsieve.operators.liquidity import TWO_POW_96, token_decimals
from chainsieve.session import materialize


def pool_sides(pools: DataFrame, updates: DataFrame, tokens: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each usable pool from both sides: ``blockchain, pool, token, other, amount, other_amount, factor``.

    Amounts are whole tokens at the pool's last update before ``cutoff``. One token
    is worth ``factor`` of the other. Pools without update, with a zero reserve
    or rate, or with a token of unknown decimals are left out.
    """
    last = (updates.where(F.col("block_time") < F.lit(cutoff)).groupBy("blockchain", "pool")
            .agg(F.max(F.struct("block_number", "evt_index", "reserve0", "reserve1", "sqrt_price_x96")).alias("s")))
    pool = pools.groupBy("blockchain", "pool").agg(F.min(F.struct("version", "token0", "token1")).alias("p")).select("blockchain", "pool", "p.*")
    decimals = token_decimals(tokens).where("decimals is not null")
    for side in ("0", "1"):
        own = decimals.select("blockchain", F.col("token").alias(f"token{side}"), F.pow(F.lit(10.0), F.col("decimals")).alias(f"unit{side}"))
        pool = pool.join(own, ["blockchain", f"token{side}"])
    r0, r1, root = raw_to_double("s.reserve0"), raw_to_double("s.reserve1"), raw_to_double("s.sqrt_price_x96") / TWO_POW_96
    found = (pool.join(last, ["blockchain", "pool"]).where((r0 > 0) & (r1 > 0))
             .withColumn("rate", F.when(F.col("version") == "3", root * root).otherwise(r1 / r0) * F.col("unit0") / F.col("unit1"))
             .where(F.col("rate") > 0))
    a0, a1 = r0 / F.col("unit0"), r1 / F.col("unit1")
    side = lambda token, other, amount, rest, factor: F.struct(F.col(token).alias("token"), F.col(other).alias("other"), amount.alias("amount"),
                                                               rest.alias("other_amount"), factor.alias("factor"))
    return found.select("blockchain", "pool", F.inline(F.array(side("token0", "token1", a0, a1, F.col("rate")),
                                                               side("token1", "token0", a1, a0, 1 / F.col("rate")))))


def routed_prices(sides: DataFrame, quotes: DataFrame) -> DataFrame:
    """``blockchain, token, price, hops`` of every token that pools link to a priced one of ``quotes(blockchain, token, price)``.

    Each round prices the neighbours of the tokens priced in the round before, by
    the pool whose priced side is worth most; ties go to the smallest pool.
    """
    priced = fresh = materialize(quotes.where("price is not null").select("blockchain", "token", "price", F.lit(0).alias("hops")))
    while not fresh.isEmpty():
        known = fresh.select("blockchain", F.col("token").alias("other"), F.col("price").alias("known"), F.col("hops").alias("before"))
        best = F.min(F.struct((-F.col("other_amount") * F.col("known")).alias("worth"), "pool", (F.col("factor") * F.col("known")).alias("price")))
        fresh = materialize(sides.join(known, ["blockchain", "other"]).join(priced, ["blockchain", "token"], "left_anti")
                            .groupBy("blockchain", "token").agg(best.alias("best"), (F.max("before") + 1).alias("hops"))
                            .select("blockchain", "token", "best.price", "hops"))
        priced = priced.unionByName(fresh)
    return priced


def routed_liquidity(sides: DataFrame, priced: DataFrame, candidates: DataFrame) -> DataFrame:
    """Price and pool value of each token that was priced through others, and whether it is one of ``candidates``."""
    price = priced.select("blockchain", F.col("token").alias("other"), F.col("price").alias("other_price"))
    worth = F.sum(F.col("amount") * F.col("price") + F.col("other_amount") * F.col("other_price"))
    found = (sides.join(priced.where("hops > 0"), ["blockchain", "token"]).join(price, ["blockchain", "other"])
             .groupBy("blockchain", F.col("token").alias("address"), "hops", F.col("price").alias("price_usd")).agg(worth.alias("liquidity_usd")))
    own = candidates.select("blockchain", "address").distinct().withColumn("own", F.lit(True))
    return found.join(own, ["blockchain", "address"], "left").select(
        "blockchain", "address", "hops", "price_usd", "liquidity_usd", F.coalesce("own", F.lit(False)).alias("is_candidate"))

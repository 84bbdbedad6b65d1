"""What contracts still hold, and who still calls exploited ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.columns import day_start
from chainsieve.operators.joins import KEYS, broadcast_if_small, only, sent_to
from chainsieve.operators.liquidity import token_decimals

# Amounts have up to 78 digits, more than a decimal holds. They are summed in three parts of 26 digits.
PART_DIGITS = 26
PARTS = 3


def _part(amount: Column, number: int) -> Column:
    """Digits of an integer's text, part 0 being the last ones."""
    return F.substring(F.lpad(amount, PARTS * PART_DIGITS, "0"), (PARTS - 1 - number) * PART_DIGITS + 1, PART_DIGITS).cast(
        f"decimal({PART_DIGITS},0)")


def token_balances(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """``blockchain, address, token, balance`` of each balance above zero that a listed contract holds.

    The balance is what it received minus what it sent. Sums are exact, so the test
    for zero is too; ``balance`` itself is a double. Copies of a transfer count once.
    """
    sides = F.array(F.struct(F.col("to").alias("who"), F.lit(1).alias("sign")), F.struct(F.col("from").alias("who"), F.lit(-1).alias("sign")))
    moved = (transfers.select("blockchain", "tx_hash", "evt_index", F.col("contract_address").alias("token"), "amount_raw", F.inline(sides))
             .withColumnRenamed("who", "to"))
    moved, unsure = sent_to(moved, registry)
    sums = moved.distinct().groupBy("blockchain", F.col("to").alias("address"), "token").agg(
        *(F.sum(_part(F.col("amount_raw"), n) * F.col("sign")).cast("decimal(38,0)").alias(f"part{n}") for n in range(PARTS)))
    whole = F.lit(f"1{'0' * PART_DIGITS}").cast("decimal(27,0)")
    for n in range(PARTS - 1):  # carry over, so that all parts but the first are from 0 to below 10^26
        rest = F.pmod(f"part{n}", whole).cast("decimal(38,0)")
        carry = F.call_function("div", F.col(f"part{n}") - rest, whole).cast("decimal(38,0)")
        sums = sums.withColumns({f"part{n + 1}": (F.col(f"part{n + 1}") + carry).cast("decimal(38,0)"), f"part{n}": rest})
    balance = sum(F.col(f"part{n}").cast("double") * 10.0 ** (n * PART_DIGITS) for n in range(PARTS))
    return only(sums.where(F.col(f"part{PARTS - 1}") >= 0).select(*KEYS, "token", balance.alias("balance")).where("balance > 0"), unsure)


def held_value(balances: DataFrame, tokens: DataFrame, prices: DataFrame, day: dt.date) -> DataFrame:
    """``held_usd, token_count, unpriced_count, top_token`` of each holder, at the prices of ``day``.

    A token without price or decimals is unpriced and worth nothing here.
    """
    price = (prices.where(F.col("timestamp") == day_start(day)).groupBy("blockchain", F.col("contract_address").alias("token"))
             .agg(F.max("price").alias("price")))
    worth = F.col("balance") / F.pow(F.lit(10.0), F.col("decimals")) * F.col("price")
    priced = (balances.join(token_decimals(tokens), ["blockchain", "token"], "left").join(price, ["blockchain", "token"], "left")
              .withColumn("worth", worth))
    top = F.min(F.when(F.col("worth").isNotNull(), F.struct((-F.col("worth")).alias("least"), "token")))
    return priced.groupBy(*KEYS).agg(
        F.coalesce(F.sum("worth"), F.lit(0.0)).alias("held_usd"), F.count("*").alias("token_count"),
        F.count_if(F.col("worth").isNull()).alias("unpriced_count"), top["token"].alias("top_token"))


def exposed_callers(traces: DataFrame, labels: DataFrame, registry: DataFrame, held: DataFrame) -> DataFrame:
    """Listed contracts that called an exploited one in a block after its incident, with what they hold.

    ``labels`` has ``blockchain, address, block_number`` of the exploited ones. Failed calls and
    creations don't count, copies of a call count once.
    """
    targets = broadcast_if_small(labels.select("blockchain", F.col("address").alias("target_address"), F.col("block_number").alias("since")))
    calls = (traces.where(F.col("success") & (F.col("call_type") != "create"))
             .select("blockchain", "tx_hash", "trace_address", F.col("from").alias("address"), F.col("to").alias("target_address"),
                     "block_number", "block_time", "call_type")
             .join(targets, ["blockchain", "target_address"])
             .where((F.col("block_number") > F.col("since")) & (F.col("address") != F.col("target_address"))).distinct())
    found = calls.groupBy(*KEYS, "target_address").agg(
        F.count("*").alias("call_count"), F.bool_or(F.col("call_type") == "delegatecall").alias("runs_its_code"),
        F.max("block_time").alias("last_call_time"))
    return (found.join(registry.select(*KEYS), KEYS, "left_semi").join(held.select(*KEYS, "held_usd"), KEYS, "left")
            .withColumn("held_usd", F.coalesce("held_usd", F.lit(0.0))))

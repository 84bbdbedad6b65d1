"""Exploit labels, contract flags and the labelled table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsieve.config import ERC20_PROBES, TRADE_WINDOW, Window
from chainsieve.functions.columns import is_address, normalize_address, normalize_chain
from chainsieve.operators.joins import KEYS
from chainsieve.operators.universe import traded_tokens

LABEL_COLUMNS = ["blockchain", "address", "block_number", "incident_date", "incident_name",
                 "incident_count"]


def normalize_incidents(incidents: DataFrame) -> DataFrame:
    """Normalized incident rows with a ``reason`` that is NULL for readable rows.

    Addresses are trimmed and lower-cased; chain spellings map to
    ``ethereum`` / ``bnb``. A row is unreadable when its chain maps to nothing,
    its address is not ``0x`` + 40 hex digits, or its block is missing.
    """
    df = incidents.select(
        normalize_chain("chain").alias("blockchain"),
        normalize_address("address").alias("address"),
        "block_number", "incident_date", "incident_name",
        F.col("chain").alias("raw_chain"), F.col("address").alias("raw_address"),
        "loss_usd", "source")
    reason = (F.when(F.col("blockchain").isNull(), F.lit("unknown chain"))
              .when(~is_address("address"), F.lit("malformed address"))
              .when(F.col("block_number").isNull(), F.lit("missing block")))
    return df.withColumn("reason", reason)


def labels_from_normalized(good: DataFrame) -> DataFrame:
    """One label per ``(blockchain, address)``: the earliest incident and the incident count.

    The earliest block wins, ties go to the smallest name; repeated rows
    count once in ``incident_count`` (distinct block and name pairs).
    """
    first = F.min(F.struct("block_number", "incident_name", "incident_date")).alias("first")
    return (good.groupBy(*KEYS)
            .agg(first, F.count_distinct("block_number", "incident_name").alias("incident_count"))
            .select(*KEYS, F.col("first.block_number").alias("block_number"),
                    F.col("first.incident_date").alias("incident_date"),
                    F.col("first.incident_name").alias("incident_name"),
                    F.col("incident_count").cast("long")))


def label_set(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean exploit labels and the quarantined rows (with their reason)."""
    norm = normalize_incidents(incidents)
    quarantine = norm.where(F.col("reason").isNotNull())
    return labels_from_normalized(norm.where(F.col("reason").isNull())), quarantine


_ABI_SCHEMA = T.ArrayType(T.StructType([T.StructField("type", T.StringType()),
                                        T.StructField("name", T.StringType())]))


def interface_function_count(abi: str, probes: Sequence[str] = ERC20_PROBES) -> F.Column:
    """How many of ``probes`` are names of ``function`` entries of a JSON ABI (0 if unreadable)."""
    entries = F.from_json(F.col(abi), _ABI_SCHEMA)
    names = F.transform(F.filter(entries, lambda e: e["type"] == F.lit("function")),
                        lambda e: e["name"])
    probe_arr = F.array(*[F.lit(p) for p in probes])
    return F.coalesce(F.size(F.array_intersect(names, probe_arr)), F.lit(0)).cast("int")


def token_interface_flags(registry: DataFrame, probes: Sequence[str] = ERC20_PROBES) -> DataFrame:
    """Whether each listed contract's published interface has the core token functions.

    The latest listing by ``verified_at`` decides; ties go to the larger count.
    """
    best = F.max(F.struct("verified_at", "n")).alias("best")
    return (registry.select(*KEYS, "verified_at", interface_function_count("abi", probes).alias("n"))
            .groupBy(*KEYS).agg(best)
            .select(*KEYS, F.col("best.n").alias("erc20_funcs"),
                    (F.col("best.n") == len(probes)).alias("is_erc20")))


def contract_flags(creations: DataFrame, registry: DataFrame, iface: DataFrame,
                   trades: DataFrame, trade_window: Window = TRADE_WINDOW) -> DataFrame:
    """``is_verified``, ``is_erc20``, ``was_traded`` for every deployed contract; never NULL."""
    keys = creations.select(*KEYS).distinct()
    ver = registry.select(*KEYS).distinct().withColumn("is_verified", F.lit(True))
    erc = iface.select(*KEYS, "is_erc20")
    trd = (traded_tokens(trades, trade_window).withColumnRenamed("token_address", "address")
           .withColumn("was_traded", F.lit(True)))
    return (keys.join(ver, KEYS, "left").join(erc, KEYS, "left").join(trd, KEYS, "left")
            .select(*KEYS,
                    F.coalesce("is_verified", F.lit(False)).alias("is_verified"),
                    F.coalesce("is_erc20", F.lit(False)).alias("is_erc20"),
                    F.coalesce("was_traded", F.lit(False)).alias("was_traded")))


def token_positives(labels: DataFrame, iface: DataFrame) -> DataFrame:
    """Labels whose contract has the full token interface."""
    return labels.join(iface.where("is_erc20").select(*KEYS), KEYS, "left_semi")


def labelled_universe(positives: DataFrame, negatives: DataFrame, flags: DataFrame,
                      profile: DataFrame) -> DataFrame:
    """Positives (label 1, at their incident block) plus negatives (label 0).

    Flags come from ``contract_flags`` (false when absent). Liquidity comes
    from ``liquidity_profile`` for token positives only; every other row gets
    0, so it fails the liquidity filters.
    """
    pos = positives.withColumn("label", F.lit(1))
    neg = (negatives.withColumn("label", F.lit(0))
           .withColumn("block_number", F.lit(None).cast("long")))
    u = pos.unionByName(neg)
    liq = profile.select(*KEYS, "major_quote_liquidity_usd", "pool_count", "factory_count")
    u = (u.join(flags.select(*KEYS, "is_erc20", "is_verified", "was_traded"), KEYS, "left")
         .join(liq, KEYS, "left"))
    token_pos = (F.col("label") == 1) & F.coalesce("is_erc20", F.lit(False))

    def liq_col(name: str, typ: str) -> F.Column:
        return (F.when(token_pos, F.coalesce(F.col(name), F.lit(0)))
                .otherwise(F.lit(0)).cast(typ).alias(name))

    return u.select(
        *KEYS, F.col("label").cast("int").alias("label"), "block_number",
        "bytecode_len", "unique_byte_pairs", "tx_count", "unique_callers", "avg_gas",
        "token_transfer_count", "distinct_tokens", "total_tvl_usd", "log_tvl",
        F.coalesce("is_erc20", F.lit(False)).alias("is_erc20"),
        F.coalesce("is_verified", F.lit(False)).alias("is_verified"),
        F.coalesce("was_traded", F.lit(False)).alias("was_traded"),
        liq_col("major_quote_liquidity_usd", "double"), liq_col("pool_count", "int"),
        liq_col("factory_count", "int"))

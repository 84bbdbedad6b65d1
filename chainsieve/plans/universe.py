"""Universe counts and activity filters as jobs over a folder of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.config import DEFAULT_NATIVE_PRICE_USD
from chainsieve.operators import features as feat
from chainsieve.operators import universe as uni
from chainsieve.operators.joins import KEYS
from chainsieve.session import materialize
from chainsieve.sources.tables import Tables


def _verified_len(t: Tables) -> DataFrame:
    return uni.verified_contracts(uni.deployed_code_len(t.creations), t.source_registry)


def _verified_activity(t: Tables, approx: bool = False) -> DataFrame:
    return feat.tx_activity(t.transactions, approx=approx, contracts=t.source_registry)


def deployed_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contracts with code length created in the deployment window."""
    return uni.deployed_contracts(Tables(spark, root).creations)


def verified_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts deployed in the window whose source is verified."""
    t = Tables(spark, root)
    keys = uni.deployed_code_len(t.creations).select(*KEYS)
    return uni.verified_contracts(keys, t.source_registry)


def verified_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Verified contracts deployed in the window that have token metadata."""
    t = Tables(spark, root)
    return uni.verified_tokens(verified_contracts(spark, root), t.tokens)


def traded_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens bought or sold during the trade window."""
    return uni.traded_tokens(Tables(spark, root).dex_trades)


def candidate_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Verified tokens deployed in the window that traded in the trade window."""
    t = Tables(spark, root)
    return uni.candidate_tokens(verified_tokens(spark, root), uni.traded_tokens(t.dex_trades))


def tight_activity_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Verified contracts with >= 2,000 code bytes, >= 5 transactions and >= 5 callers."""
    t = Tables(spark, root)
    return uni.tight_activity_filter(_verified_len(t), _verified_activity(t))


def middle_activity_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Verified contracts with >= 5 transactions and >= 5 callers, any code size."""
    t = Tables(spark, root)
    return uni.middle_activity_filter(_verified_len(t), _verified_activity(t))


def broad_activity_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Verified contracts with >= 5 transactions: the broad high-recall queue."""
    t = Tables(spark, root)
    return uni.broad_activity_filter(_verified_len(t), _verified_activity(t))


def tight_activity_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Tight-filter candidate count per chain with callers counted by a sketch."""
    t = Tables(spark, root)
    cand = uni.tight_activity_filter(_verified_len(t), _verified_activity(t, approx=True))
    counts = uni.count_per_chain(cand)
    chains = uni.deployed_code_len(t.creations).select("blockchain").distinct()
    return (chains.join(counts, "blockchain", "left")
            .select("blockchain", F.coalesce("candidate_contracts", F.lit(0)).cast("long")
                    .alias("candidate_contracts")))


def window_facts(spark: SparkSession, root: str) -> feat.WindowFacts:
    """What each deployed or verified contract received and did in the window, from one pass over each event table."""
    t = Tables(spark, root)
    deployed = materialize(uni.deployed_code_len(t.creations))
    contracts = materialize(deployed.select(*KEYS).union(t.source_registry.select(*KEYS)).distinct())
    return feat.WindowFacts(deployed, materialize(feat.token_inflow(t.token_transfers, contracts=contracts)),
                            materialize(feat.tx_activity(t.transactions, contracts=contracts)),
                            materialize(feat.native_inflow(t.traces, contracts=contracts)))


def _tvl_without_gate(t: Tables, native_price_usd: Mapping[str, float],
                      contracts: DataFrame | None = None, facts: feat.WindowFacts | None = None) -> DataFrame:
    """Cumulative inflow value of every recipient (or of ``contracts``, or those of ``facts``), with no funding gate."""
    inflow = feat.token_inflow(t.token_transfers, contracts=contracts) if facts is None else facts.inflow
    native = feat.native_inflow(t.traces, contracts=contracts) if facts is None else facts.native
    both = inflow.select(*KEYS, "token_inflow_usd").join(native, KEYS, "full")
    return feat.with_inflow_value(both, native_price_usd).select(*KEYS, "total_tvl_usd")


def inflow_proxy_filter(spark: SparkSession, root: str,
                        native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD
                        ) -> DataFrame:
    """Verified token contracts that traded and received at least 1,000 USD of inflow."""
    t = Tables(spark, root)
    candidates = materialize(candidate_tokens(spark, root))
    return uni.inflow_proxy_filter(candidates, _tvl_without_gate(t, native_price_usd, candidates))


# Predicates of the universe count table, in report order.
FUNNEL_PREDICATES = [
    ("deployed", "true"),
    ("verified", "verified"),
    ("erc20", "erc20"),
    ("traded", "traded"),
    ("tx5", "tx5"),
    ("callers5", "callers5"),
    ("broad", "verified AND tx5"),
    ("broad_callers2", "verified AND tx5 AND callers >= 2"),
    ("middle", "verified AND tx5 AND callers5"),
    ("tight", "verified AND tx5 AND callers5 AND code >= 2000"),
    ("verified_traded_or_tvl1k", "verified AND (traded OR tvl >= 1000)"),
    ("verified_traded_or_tvl1k_tx5", "verified AND (traded OR tvl >= 1000) AND tx5"),
    ("verified_traded_or_tvl1k_callers5", "verified AND (traded OR tvl >= 1000) AND callers5"),
    ("verified_erc20", "verified AND erc20"),
    ("verified_traded", "verified AND traded"),
    ("erc20_traded", "erc20 AND traded"),
    ("inflow_proxy", "verified AND erc20 AND traded AND tvl >= 1000"),
]


def universe_funnel(spark: SparkSession, root: str,
                    native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD,
                    facts: feat.WindowFacts | None = None) -> DataFrame:
    """How many deployed contracts pass each universe predicate, per chain.

    All flags are left-joined onto the deployed universe once and all 17
    counts come out of one aggregation, then are unpivoted to rows. Events of
    other recipients, such as wallets, leave before they are aggregated. With
    ``facts`` the events aren't read again.
    """
    t = Tables(spark, root)
    u = materialize(uni.deployed_code_len(t.creations)) if facts is None else facts.deployed
    u = u.withColumnRenamed("bytecode_len", "code")
    reg = t.source_registry.select(*KEYS).distinct().withColumn("verified", F.lit(True))
    tok = (t.tokens.select("blockchain", F.col("contract_address").alias("address")).distinct()
           .withColumn("erc20", F.lit(True)))
    trd = (uni.traded_tokens(t.dex_trades).withColumnRenamed("token_address", "address")
           .withColumn("traded", F.lit(True)))
    act = feat.tx_activity(t.transactions, contracts=u) if facts is None else facts.activity
    act = act.select(*KEYS, "tx_count", "unique_callers")
    tvl = _tvl_without_gate(t, native_price_usd, u, facts)
    df = (u.join(reg, KEYS, "left").join(tok, KEYS, "left").join(trd, KEYS, "left")
          .join(act, KEYS, "left").join(tvl, KEYS, "left")
          .select(*KEYS, "code",
                  F.coalesce("verified", F.lit(False)).alias("verified"),
                  F.coalesce("erc20", F.lit(False)).alias("erc20"),
                  F.coalesce("traded", F.lit(False)).alias("traded"),
                  (F.coalesce("tx_count", F.lit(0)) >= 5).alias("tx5"),
                  F.coalesce("unique_callers", F.lit(0)).alias("callers"),
                  (F.coalesce("unique_callers", F.lit(0)) >= 5).alias("callers5"),
                  F.coalesce("total_tvl_usd", F.lit(0.0)).alias("tvl")))
    aggs = [F.count_if(F.expr(pred)).alias(name) for name, pred in FUNNEL_PREDICATES]
    counts = df.groupBy("blockchain").agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in FUNNEL_PREDICATES)
    return counts.selectExpr(
        "blockchain", f"stack({len(FUNNEL_PREDICATES)}, {stack}) as (predicate, contracts)")

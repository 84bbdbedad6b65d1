"""Feature tables as jobs over a folder of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chainsieve.config import DEFAULT_NATIVE_PRICE_USD, NEGATIVE_SAMPLE_SIZE, UNIVERSE_MIN_CODE_LEN
from chainsieve.operators import features as feat
from chainsieve.operators import labels as lab
from chainsieve.sources.tables import Tables


def bytecode_features(spark: SparkSession, root: str,
                      min_len: int | None = UNIVERSE_MIN_CODE_LEN) -> DataFrame:
    """Code size and byte diversity of each contract's latest deployment."""
    return feat.bytecode_features(Tables(spark, root).creations, min_len=min_len)


def tx_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per recipient in the window: transaction count, distinct callers, mean gas."""
    return feat.tx_activity(Tables(spark, root).transactions)


def tx_activity_approx(spark: SparkSession, root: str) -> DataFrame:
    """``tx_activity`` with the distinct callers estimated by a sketch."""
    return feat.tx_activity(Tables(spark, root).transactions, approx=True)


def token_inflow(spark: SparkSession, root: str) -> DataFrame:
    """Per recipient in the window: USD value, count and distinct tokens of transfers in."""
    return feat.token_inflow(Tables(spark, root).token_transfers)


def token_inflow_approx(spark: SparkSession, root: str) -> DataFrame:
    """``token_inflow`` with the distinct tokens estimated by a sketch."""
    return feat.token_inflow(Tables(spark, root).token_transfers, approx=True)


def funded_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Verified recipients with more than 1,000 USD of token inflow in the window."""
    t = Tables(spark, root)
    inflow = feat.token_inflow(t.token_transfers, contracts=t.source_registry)
    return feat.funded_contracts(inflow, t.source_registry)


def native_inflow(spark: SparkSession, root: str) -> DataFrame:
    """Per recipient: native coins received by successful internal calls in the window."""
    return feat.native_inflow(Tables(spark, root).traces)


def window_features(spark: SparkSession, root: str,
                    native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD,
                    facts: feat.WindowFacts | None = None) -> DataFrame:
    """The nine ranking features of every funded, verified contract with real code."""
    t = Tables(spark, root)
    return feat.window_features_from_tables(t.creations, t.source_registry, t.transactions,
                                            t.token_transfers, t.traces, native_price_usd, facts=facts)


def point_in_time_features(spark: SparkSession, root: str,
                           native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD
                           ) -> DataFrame:
    """The nine features of each labelled target from events up to its incident block."""
    t = Tables(spark, root)
    labels, _ = lab.label_set(t.incidents)
    return feat.point_in_time_features(labels, t.creations, t.transactions,
                                       t.token_transfers, t.traces, native_price_usd)


def negative_sample(spark: SparkSession, root: str,
                    native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD,
                    n: int = NEGATIVE_SAMPLE_SIZE) -> DataFrame:
    """The first 2,000 funded contracts per chain by address that are not labelled."""
    t = Tables(spark, root)
    labels, _ = lab.label_set(t.incidents)
    return feat.negative_sample(window_features(spark, root, native_price_usd), labels, n)

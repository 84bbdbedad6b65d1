"""Label and flag jobs over a folder of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chainsieve.config import DEFAULT_NATIVE_PRICE_USD, NEGATIVE_SAMPLE_SIZE
from chainsieve.operators import features as feat
from chainsieve.operators import labels as lab
from chainsieve.plans import features as pf
from chainsieve.plans import liquidity as pl
from chainsieve.session import materialize
from chainsieve.sources.tables import Tables


def label_set(spark: SparkSession, root: str) -> DataFrame:
    """One clean exploit label per chain and address."""
    labels, _ = lab.label_set(Tables(spark, root).incidents)
    return labels


def label_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Incident rows that cannot be read, with the reason."""
    _, quarantine = lab.label_set(Tables(spark, root).incidents)
    return quarantine


def token_interface_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each listed contract's interface has the three core token functions."""
    return lab.token_interface_flags(Tables(spark, root).source_registry)


def contract_flags(spark: SparkSession, root: str) -> DataFrame:
    """Verified, token-interface and traded flags of every deployed contract."""
    t = Tables(spark, root)
    return lab.contract_flags(t.creations, t.source_registry,
                              lab.token_interface_flags(t.source_registry), t.dex_trades)


def token_positives(spark: SparkSession, root: str) -> DataFrame:
    """Exploit labels whose contract has the full token interface."""
    t = Tables(spark, root)
    labels, _ = lab.label_set(t.incidents)
    return lab.token_positives(labels, lab.token_interface_flags(t.source_registry))


def labelled_universe(spark: SparkSession, root: str,
                      native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD,
                      n_negatives: int = NEGATIVE_SAMPLE_SIZE,
                      facts: feat.WindowFacts | None = None) -> DataFrame:
    """Positives at their incident block plus sampled negatives, with flags and liquidity."""
    t = Tables(spark, root)
    labels = materialize(lab.label_set(t.incidents)[0])
    pos = feat.point_in_time_features(labels, t.creations, t.transactions, t.token_transfers,
                                      t.traces, native_price_usd)
    neg = feat.negative_sample(pf.window_features(spark, root, native_price_usd, facts), labels,
                               n_negatives)
    return lab.labelled_universe(pos, neg, contract_flags(spark, root),
                                 pl.liquidity_profile_of(labels, t))

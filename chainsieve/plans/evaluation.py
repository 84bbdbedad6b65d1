"""Evaluation jobs over a folder of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.config import FALSE_NEGATIVE_CUTOFF, QUEUE_SIZE, RECALL_KS
from chainsieve.operators import evaluation as ev
from chainsieve.operators import features as feat
from chainsieve.operators import frontier
from chainsieve.operators import models as mdl
from chainsieve.operators.joins import KEYS
from chainsieve.operators.labels import label_set
from chainsieve.operators.universe import deployed_code_len, verified_contracts
from chainsieve.plans import labels as pl
from chainsieve.plans import liquidity as pliq
from chainsieve.plans import models as pm
from chainsieve.plans import universe as pu
from chainsieve.session import materialize
from chainsieve.sources.tables import Tables


def _labelled(spark: SparkSession, root: str, facts: feat.WindowFacts | None = None) -> DataFrame:
    return pl.labelled_universe(spark, root, facts=facts)


def single_filter_recall(spark: SparkSession, root: str) -> DataFrame:
    """Recall of the 38 single-feature filters on the labelled table."""
    return ev.single_filter_recall(_labelled(spark, root))


def combined_filter_recall(spark: SparkSession, root: str) -> DataFrame:
    """Recall of the 31 AND/OR filter combinations on the labelled table."""
    return ev.combined_filter_recall(_labelled(spark, root))


def filter_recall_report(spark: SparkSession, root: str, facts: feat.WindowFacts | None = None) -> DataFrame:
    """All 69 filters per chain in report order.

    The labelled table, a bounded sample, is written first. Otherwise Spark puts the table's
    formulas into each filter and optimizes them all again after every stage.
    """
    return ev.filter_recall_report(materialize(_labelled(spark, root, facts)))


def run_filter_recall_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write a headered CSV per chain in report order and one JSON record per chain."""
    report = materialize(filter_recall_report(spark, root))
    (report.repartition(1).sortWithinPartitions("blockchain", "report_rank")
     .write.mode("overwrite").partitionBy("blockchain").option("header", True).csv(f"{out}/csv"))
    ev.recall_report_records(report).write.mode("overwrite").json(f"{out}/json")
    return report


def _ranked(spark: SparkSession, root: str, k: int) -> DataFrame:
    scored = pm.score_universe(spark, root)
    feats = scored.select("blockchain", "address", "exploit_score")
    return mdl.rank_by_score(feats, k=k)


def recall_at_k(spark: SparkSession, root: str, ks: Sequence[int] = RECALL_KS) -> DataFrame:
    """Share of all known targets per chain that the review queue ranks within k places."""
    return ev.recall_at_k(_ranked(spark, root, max(ks)), pl.label_set(spark, root), ks)


def found_positives(spark: SparkSession, root: str, k: int = QUEUE_SIZE) -> DataFrame:
    """Rank and address of each known target inside the review queue."""
    return ev.found_positives(_ranked(spark, root, k), pl.label_set(spark, root), k)


def false_negatives(spark: SparkSession, root: str, cutoff: int = FALSE_NEGATIVE_CUTOFF) -> DataFrame:
    """Labelled exploits the composite score ranks past the cutoff in the labelled table."""
    return ev.false_negatives(mdl.score_universe(_labelled(spark, root)), cutoff)


def cohort_recall(spark: SparkSession, root: str) -> DataFrame:
    """Inflow proxy against pool liquidity per chain, all positives and token positives."""
    return ev.cohort_recall(_labelled(spark, root))


def filter_recall_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Recall of each headline filter per chain and incident month, to see drift."""
    return ev.filter_recall_by_month(_labelled(spark, root), pl.label_set(spark, root))


def headline_candidate_counts(spark: SparkSession, root: str, facts: feat.WindowFacts | None = None) -> DataFrame:
    """Universe candidate count per chain of each headline filter.

    The universe funnel counts all but the liquidity filter in one pass over the events.
    """
    funnel = pu.universe_funnel(spark, root, facts=facts)
    funnel = funnel.where(F.col("predicate").isin("tight", "middle", "broad", "inflow_proxy"))
    liquid = pliq.liquidity_filter(spark, root).groupBy("blockchain").agg(F.count("*").alias("candidates"))
    return (funnel.select("blockchain", F.col("predicate").alias("filter_name"), F.col("contracts").alias("candidates"))
            .unionByName(liquid.withColumn("filter_name", F.lit("liquidity"))))


def filter_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each headline filter's labelled recall beside its universe candidate count.

    The sampled negatives and the funnel look at the same window, so its events are added up once for both.
    The counts, a few rows, are written first: one plan for everything takes too much memory to optimize.
    """
    facts = pu.window_facts(spark, root)
    counts = materialize(headline_candidate_counts(spark, root, facts))
    comp = ev.filter_comparison(filter_recall_report(spark, root, facts), counts)
    return comp.withColumn("candidates", F.coalesce("candidates", F.lit(0)).cast("long"))


def recommend_filter(spark: SparkSession, root: str, lo: int = 30_000, hi: int = 100_000) -> DataFrame:
    """Per chain, the highest-recall headline filter whose queue size is within the band."""
    return ev.recommend_filter(filter_comparison(spark, root), lo, hi)


def _target_activity(t: Tables, labels: DataFrame) -> DataFrame:
    return feat.activity_at_block(materialize(labels), t.creations, t.transactions, t.source_registry)


def missed_exploits(spark: SparkSession, root: str, labels: DataFrame | None = None) -> DataFrame:
    """Known exploits that the tight filter misses, why, and the looser filter that keeps them.

    ``labels`` (see ``read_labels_csv``) replaces the labels of the incident table.
    """
    t = Tables(spark, root)
    return frontier.missed_exploits(_target_activity(t, label_set(t.incidents)[0] if labels is None else labels))


def read_labels_csv(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Labels from headered CSV files ``address,block,name``, one for each chain."""
    rows = [spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .schema("address string, block bigint, name string").csv(path)
            .select("address", F.lit(chain).alias("chain"), F.col("block").alias("block_number"),
                    F.lit(None).cast("date").alias("incident_date"), F.col("name").alias("incident_name"),
                    F.lit(None).cast("double").alias("loss_usd"), F.lit(None).cast("string").alias("source"))
            for chain, path in files.items()]
    return label_set(reduce(DataFrame.unionByName, rows))[0]


def run_missed_exploits(spark: SparkSession, root: str, out: str, labels: DataFrame | None = None) -> DataFrame:
    """Write the missed exploits as headered CSV, one folder for each chain; a rerun replaces it."""
    missed = materialize(missed_exploits(spark, root, labels))
    missed.write.mode("overwrite").partitionBy("blockchain").option("header", True).option("escape", '"').csv(out)
    return missed


def filter_frontier(spark: SparkSession, root: str) -> DataFrame:
    """150 activity filters per chain: queue size, caught exploits, and which of them are worth it."""
    t = Tables(spark, root)
    verified = verified_contracts(deployed_code_len(t.creations), t.source_registry)
    activity = feat.tx_activity(t.transactions, contracts=t.source_registry)
    universe = verified.join(activity.select(*KEYS, "tx_count", "unique_callers"), KEYS, "left")
    return frontier.filter_frontier(t.creations, universe, materialize(_target_activity(t, label_set(t.incidents)[0])))


def run_recall_at_k(spark: SparkSession, root: str, out: str, ks: Sequence[int] = RECALL_KS) -> DataFrame:
    """Write the recall report: the shares within each k, and the rank of every exploit found."""
    ranked, labels = materialize(_ranked(spark, root, max(ks))), materialize(pl.label_set(spark, root))
    ev.recall_at_k(ranked, labels, ks).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/recall")
    ev.found_positives(ranked, labels, max(ks)).write.mode("overwrite").option("header", True).csv(f"{out}/found")
    return spark.read.schema("blockchain string, k int, hits bigint, total bigint, recall double").option(
        "header", True).csv(f"{out}/recall")

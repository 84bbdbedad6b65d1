"""Jobs that find copies of contracts by their bytecode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.config import HISTORY_FLOOR
from chainsieve.operators import code_similarity as sim
from chainsieve.operators import features as feat
from chainsieve.operators import labels as lab
from chainsieve.operators.joins import KEYS
from chainsieve.plans import universe as pu
from chainsieve.session import materialize, scratch_folder
from chainsieve.sources.tables import Tables


def exploit_code_matches(spark: SparkSession, root: str, threshold: float = sim.THRESHOLD) -> DataFrame:
    """Every deployed contract whose code nearly equals that of a known exploited one, for review.

    Exploited contracts themselves are left out. Each row names the most similar
    target, on either chain, and the exact similarity.
    """
    t = Tables(spark, root)
    creations = t.creations.where(F.col("block_time") >= F.lit(HISTORY_FLOOR))
    return sim.code_matches(creations, materialize(lab.label_set(t.incidents)[0]), threshold)


def audit_groups(spark: SparkSession, root: str, out: str | None = None, threshold: float = sim.THRESHOLD) -> DataFrame:
    """The tight review queue grouped by nearly equal code, so that each distinct contract is audited once.

    ``is_lead`` marks the member with most transactions, which stands for its
    group. The leads are written to ``out`` as CSV, by default in the shared
    work folder; a rerun replaces them.
    """
    t = Tables(spark, root)
    queue = materialize(pu.tight_activity_candidates(spark, root).select(*KEYS))
    creations = t.creations.where(F.col("block_time") >= F.lit(HISTORY_FLOOR))
    groups = sim.code_groups(sim.latest_code(creations, queue), threshold)
    busy = feat.tx_activity(t.transactions, contracts=queue).select(*KEYS, "tx_count")
    members = materialize(groups.join(busy, KEYS))
    # One row for each group: a count and its lead, found without sorting the group.
    lead = F.min(F.struct((-F.col("tx_count")).alias("rest"), *KEYS)).alias("lead")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"), lead)
    found = materialize(members.join(sizes, "group_id").select(
        *KEYS, "group_id", "group_size",
        ((F.col("blockchain") == F.col("lead.blockchain")) & (F.col("address") == F.col("lead.address"))).alias("is_lead")))
    (found.where("is_lead").drop("is_lead").write.mode("overwrite").option("header", True)
     .csv(out or f"{scratch_folder(spark, 'audit')}/leads"))
    return found

"""Back-test: would scores learned up to a date have foreseen the exploits after it?"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.config import DEFAULT_NATIVE_PRICE_USD, HISTORY_FLOOR, RECALL_KS, Window
from chainsieve.operators import features as feat
from chainsieve.operators import labels as lab
from chainsieve.operators import models as mdl
from chainsieve.operators.joins import KEYS, broadcast_if_small
from chainsieve.operators.universe import traded_tokens
from chainsieve.session import materialize, scratch_folder
from chainsieve.sources.tables import Tables

CUT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Counts and sums spread over many powers of ten, so the model sees their logarithms.
LOG_FEATURES = ("bytecode_len", "tx_count", "unique_callers", "avg_gas", "token_transfer_count", "distinct_tokens",
                "total_tvl_usd")
FEATURES = (*(f"log_{f}" for f in LOG_FEATURES), "unique_byte_pairs", "is_erc20", "was_traded")


def features_until(t: Tables, cut: dt.datetime, native_price_usd: Mapping[str, float]) -> DataFrame:
    """The model's features of every contract deployed and verified before ``cut``, from earlier rows only."""
    window = Window(HISTORY_FLOOR, cut)
    creations = t.creations.where(F.col("block_time") < F.lit(cut))
    registry = t.source_registry.where(F.col("verified_at") < F.lit(cut))
    known = materialize(creations.select(*KEYS).join(registry.select(*KEYS), KEYS, "left_semi").distinct())
    tokens = lab.token_interface_flags(registry).select(*KEYS, "is_erc20")
    traded = (traded_tokens(t.dex_trades, window).withColumnRenamed("token_address", "address")
              .withColumn("was_traded", F.lit(True)))
    facts = (feat.bytecode_features(creations, keys=known), feat.tx_activity(t.transactions, window, contracts=known),
             feat.token_inflow(t.token_transfers, window, contracts=known),
             feat.native_inflow(t.traces, window, contracts=known), tokens, traded)
    for fact in facts:
        known = known.join(fact, KEYS, "left")
    valued = feat.with_inflow_value(known, native_price_usd)
    logs = {f"log_{f}": F.log1p(F.greatest(mdl.numeric(f), F.lit(0.0))) for f in LOG_FEATURES}
    return valued.withColumns(logs).select(*KEYS, *FEATURES)


def recall_of_later(scored: DataFrame, ks: Sequence[int] = RECALL_KS) -> DataFrame:
    """Per chain and ``k``: the share of later exploits among the ``k`` best-scored contracts not exploited before.

    Chains without scores have no rows.
    """
    open_ = scored.where("exploited <> 'before' and score is not null")
    later = open_.groupBy("blockchain").agg(F.count_if(F.col("exploited") == "after").alias("later_exploits"))
    ranked = mdl.rank_by_score(open_, "score", max(ks)).where("exploited = 'after'")
    found = ranked.groupBy("blockchain").agg(*(F.count_if(F.col("rank") <= k).alias(f"k{k}") for k in ks))
    rows = F.inline(F.array(*(F.struct(F.lit(k).alias("k"), F.coalesce(f"k{k}", F.lit(0)).alias("found")) for k in ks)))
    return (later.join(found, "blockchain", "left").select("blockchain", "later_exploits", rows)
            .withColumn("recall", F.try_divide("found", "later_exploits")))


def later_exploit_backtest(spark: SparkSession, root: str, out: str | None = None, cut: dt.datetime = CUT,
                           native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """Score every contract known at ``cut`` by a model of that date, beside when it was exploited.

    A logistic model for each chain separates contracts exploited before ``cut``
    from all others known then, both weighing the same in total. Neither it nor
    the features read a row dated later. ``exploited`` is ``before``, ``after`` or
    ``never``; a chain without an earlier exploit has null scores. Writes the
    model with its date to ``out/model`` and the share of later exploits among
    the best-scored contracts to ``out/recall``, by default in the shared work folder.
    """
    t = Tables(spark, root)
    out = out or scratch_folder(spark, "backtest")
    earlier = lab.label_set(t.incidents.where(F.col("incident_date") < F.lit(cut.date())))[0]
    marks = broadcast_if_small(materialize(earlier.select(*KEYS, F.lit(1).alias("label"))))
    rows = materialize(features_until(t, cut, native_price_usd).join(marks, KEYS, "left").fillna(0, ["label"]))
    counts = {r["blockchain"]: (r["n"], r["bad"]) for r in rows.groupBy("blockchain").agg(
        F.count("*").alias("n"), F.sum("label").alias("bad")).collect()}
    weights = [(c, label, n / 2 / size) for c, (n, bad) in counts.items() if 0 < bad < n
               for label, size in ((1, bad), (0, n - bad))]
    weights += [(c, 1, 1.0) for c, (n, bad) in counts.items() if bad == n]
    weighed = rows.join(F.broadcast(spark.createDataFrame(weights, "blockchain string, label int, weight double")),
                        ["blockchain", "label"])  # two rows for each chain
    model = materialize(mdl.train_logistic(weighed, FEATURES, weight="weight"))
    (model.withColumn("trained_until", F.lit(cut)).groupBy("blockchain", "trained_until")
     .agg(F.sort_array(F.collect_list(F.struct("position", "feature", "mean", "scale", "weight"))).alias("logistic"))
     .write.mode("overwrite").json(f"{out}/model"))

    labels = lab.label_set(t.incidents)[0].select(*KEYS, "incident_date")
    when = (F.when(F.col("incident_date") < F.lit(cut.date()), "before")
            .when(F.col("incident_date").isNotNull(), "after").otherwise("never"))
    scored = materialize(mdl.logistic_score(rows, model).join(broadcast_if_small(materialize(labels)), KEYS, "left")
                         .select(*KEYS, F.col("probability").alias("score"), when.alias("exploited")))
    recall_of_later(scored).write.mode("overwrite").json(f"{out}/recall")
    return scored

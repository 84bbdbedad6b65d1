"""Model training, scoring and ranking jobs over a folder of tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window as W

from chainsieve.config import DEFAULT_NATIVE_PRICE_USD, MODEL_FEATURES, QUEUE_SIZE
from chainsieve.operators import features as feat
from chainsieve.operators import models as mdl
from chainsieve.operators.joins import KEYS
from chainsieve.plans import features as pf
from chainsieve.plans import labels as pl
from chainsieve.session import materialize, scratch_folder

FEATURE_COLUMNS = feat.FEATURE_COLUMNS


def _labelled(spark: SparkSession, root: str,
              native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    return materialize(pl.labelled_universe(spark, root, native_price_usd))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of the twelve model features per chain."""
    return mdl.standardize_features(pl.labelled_universe(spark, root))


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: logistic weights on standardized features, beside the scaler."""
    return mdl.train_logistic(_labelled(spark, root))


def train_tree(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """Per chain: a depth-3 tree with balanced class weights, as a node table."""
    return mdl.train_tree(_labelled(spark, root), scratch_folder(spark, "trees"), depth=depth)


def tree_depth_selection(spark: SparkSession, root: str, depths: Sequence[int] = (1, 2, 3, 4, 5, 6),
                         folds: int = 5) -> DataFrame:
    """Cross-validated AUC of balanced trees per chain and depth; the best is marked, of equal ones the shallowest."""
    aucs = materialize(mdl.depth_aucs(_labelled(spark, root), scratch_folder(spark, "trees"), depths, folds))
    first = W.partitionBy("blockchain").orderBy(F.desc_nulls_last("cv_auc"), "max_depth")
    return aucs.select("blockchain", "max_depth", "cv_auc", (F.row_number().over(first) == 1).alias("selected"))


def train_models(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """Scale, fit both models per chain and record their in-sample pooled AUCs.

    One row per chain holds the counts, both AUCs and the whole model record
    as JSON (scaler, weights and tree nodes).
    """
    lab = _labelled(spark, root)
    logistic = materialize(mdl.train_logistic(lab))
    tree = materialize(mdl.train_tree(lab, scratch_folder(spark, "trees"), depth=depth))
    scored = mdl.tree_score_per_chain(mdl.logistic_score(lab, logistic), tree)
    auc = (mdl.roc_auc(scored, {"tree": "tree_score", "logistic": "probability"})
           .groupBy("blockchain").pivot("score_name", ["tree", "logistic"]).agg(F.first("auc")))
    counts = lab.groupBy("blockchain").agg(F.count("*").alias("n_rows"),
                                          F.sum("label").cast("long").alias("n_positives"))
    params = {}
    for r in logistic.collect():
        params.setdefault(r["blockchain"], {"logistic": [], "tree": []})["logistic"].append(r.asDict())
    for r in tree.collect():
        params.setdefault(r["blockchain"], {"logistic": [], "tree": []})["tree"].append(r.asDict())
    recs = spark.createDataFrame(
        [(c, json.dumps({"features": list(MODEL_FEATURES), "tree_depth": depth, **p}, sort_keys=True))
         for c, p in params.items()], "blockchain string, model string")
    return (counts.join(auc, "blockchain").join(recs, "blockchain")
            .select("blockchain", "n_rows", "n_positives", F.lit(depth).alias("tree_depth"),
                    F.col("tree").alias("tree_auc"), F.col("logistic").alias("logistic_auc"),
                    "model"))


def run_train_models(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write one model record per chain as JSON under ``out`` (replacing a previous run).

    The records are materialized first, so writing and returning them train once.
    """
    models = materialize(train_models(spark, root))
    models.write.mode("overwrite").partitionBy("blockchain").json(out)
    return models


def read_model_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the model records written by ``run_train_models`` back as tables.

    Returns the per-chain logistic parameters (``mean``, ``scale``,
    ``weight`` per feature plus the intercept) and the per-chain tree nodes,
    in the shapes ``logistic_score`` and ``tree_score_per_chain`` take.
    """
    item_schema = T.StructType([
        T.StructField("logistic", T.ArrayType(mdl.LOGISTIC_SCHEMA)),
        T.StructField("tree", T.ArrayType(T.StructType(
            [T.StructField("blockchain", T.StringType())] + mdl.TREE_SCHEMA.fields)))])
    recs = (spark.read.json(path)
            .select(F.from_json("model", item_schema).alias("m")))
    logistic = recs.select(F.explode("m.logistic").alias("r")).select("r.*")
    tree = recs.select(F.explode("m.tree").alias("r")).select("r.*")
    return logistic, tree


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Pooled AUC per chain of the composite score and of each feature alone."""
    lab = mdl.score_universe(pl.labelled_universe(spark, root))
    scores = {"exploit_score": "exploit_score"}
    scores.update({f: mdl.numeric(f) for f in MODEL_FEATURES})
    return mdl.roc_auc(lab, scores)


def _features_flags(spark: SparkSession, root: str, native_price_usd: Mapping[str, float]
                    ) -> DataFrame:
    return mdl.with_flags(pf.window_features(spark, root, native_price_usd),
                          pl.contract_flags(spark, root))


def tree_score(spark: SparkSession, root: str,
               native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """The stored tree applied to every window-feature row."""
    return (mdl.tree_score(_features_flags(spark, root, native_price_usd))
            .select(*KEYS, "tree_score"))


def logistic_score(spark: SparkSession, root: str,
                   native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """The stored per-chain logistic model applied to every window-feature row."""
    df = mdl.logistic_score(_features_flags(spark, root, native_price_usd),
                            mdl.stored_logistic(spark))
    return df.select(*KEYS, "probability")


def score_universe(spark: SparkSession, root: str,
                   native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """Composite exploit score of every funded verified contract in the window."""
    return (mdl.score_universe(_features_flags(spark, root, native_price_usd))
            .select(*KEYS, "tree_score", "exploit_score"))


QUEUE_COLUMNS = ["blockchain", "rank", "address", "exploit_score", *FEATURE_COLUMNS]


def top_candidates(spark: SparkSession, root: str, k: int = QUEUE_SIZE,
                   native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """The review queue: the k best-scored contracts per chain with their features."""
    scored = mdl.score_universe(_features_flags(spark, root, native_price_usd))
    return mdl.rank_by_score(scored, k=k).select(*QUEUE_COLUMNS)


def exploit_score_queue(spark: SparkSession, root: str, k: int = QUEUE_SIZE,
                        native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD,
                        nodes=mdl.STORED_TREE) -> DataFrame:
    """From raw tables to the top-k review queue per chain, scored by the stored tree
    plus the five weighted terms. Fails clearly if the tree names a missing feature."""
    scored = mdl.score_universe(_features_flags(spark, root, native_price_usd), nodes)
    return mdl.rank_by_score(scored, k=k).select(*QUEUE_COLUMNS)


def run_exploit_score_queue(spark: SparkSession, root: str, out: str, k: int = QUEUE_SIZE,
                            native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD
                            ) -> DataFrame:
    """Write the queue under ``out``, one folder per chain; a rerun replaces it."""
    q = exploit_score_queue(spark, root, k, native_price_usd)
    q.write.mode("overwrite").partitionBy("blockchain").parquet(out)
    return q


def run_score_universe(spark: SparkSession, root: str, out: str,
                       native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """Write the scores of every funded contract, one folder per chain; a rerun replaces it."""
    score_universe(spark, root, native_price_usd).write.mode("overwrite").partitionBy("blockchain").parquet(out)
    return spark.read.parquet(out)


def trained_score_queue(spark: SparkSession, root: str, out: str | None = None, k: int = QUEUE_SIZE,
                        native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """Train a tree per chain on the labelled table, then score and rank every funded contract with it.

    Writes the trees to ``out/model`` (one JSON record for each chain), scores
    from what was written, and writes the ``k`` best of each chain to
    ``out/queue``. Without ``out`` both go to the shared work folder. A chain
    without exploited or without other contracts has no tree and no rows.
    """
    out = out or scratch_folder(spark, "trained-queue")
    labelled = _labelled(spark, root, native_price_usd)
    both = [r["blockchain"] for r in labelled.groupBy("blockchain").agg(F.count_distinct("label").alias("n"))
            .where("n = 2").collect()]
    trees = mdl.train_tree(labelled.where(F.col("blockchain").isin(both)), scratch_folder(spark, "trees"))
    node = F.struct("node_id", "feature", "threshold", "probability")
    (trees.groupBy("blockchain").agg(F.sort_array(F.collect_list(node)).alias("tree"))
     .write.mode("overwrite").json(f"{out}/model"))
    written = (spark.read.schema(T.StructType([T.StructField("blockchain", T.StringType()),
                                               T.StructField("tree", T.ArrayType(mdl.TREE_SCHEMA))]))
               .json(f"{out}/model").select("blockchain", F.inline("tree")))
    scored = (mdl.tree_score_per_chain(_features_flags(spark, root, native_price_usd), written)
              .where(F.col("leaf").isNotNull())
              .select(*KEYS, "leaf", "tree_score", mdl.composite_score().alias("exploit_score")))
    ranked = materialize(mdl.rank_all(scored).select(*KEYS, "rank", "leaf", "tree_score", "exploit_score"))
    ranked.where(F.col("rank") <= k).write.mode("overwrite").partitionBy("blockchain").parquet(f"{out}/queue")
    return ranked


def labelled_table(spark: SparkSession, root: str, path: str,
                   native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """The labelled table stored at ``path``; it is built from the raw tables and written there if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    pl.labelled_universe(spark, root, native_price_usd).write.parquet(path)
    return spark.read.parquet(path)


LOGISTIC_RECORD = T.StructType([T.StructField("blockchain", T.StringType()), T.StructField("auc", T.DoubleType()),
                                T.StructField("parameters", T.ArrayType(T.StructType(mdl.LOGISTIC_SCHEMA.fields[1:])))])


def write_logistic_records(labelled: DataFrame, path: str) -> None:
    """Fit a logistic model per chain and write one JSON record for each: parameters with scaler, and its AUC.

    A chain without exploited or without other contracts gets no record.
    """
    both = [r["blockchain"] for r in labelled.groupBy("blockchain").agg(F.count_distinct("label").alias("n")).where("n = 2").collect()]
    rows = labelled.where(F.col("blockchain").isin(both))
    model = materialize(mdl.train_logistic(rows))
    auc = mdl.roc_auc(mdl.logistic_score(rows, model), {"logistic": "log_odds"}).select("blockchain", "auc")
    parameters = F.sort_array(F.collect_list(F.struct("position", "feature", "mean", "scale", "weight")))
    (model.groupBy("blockchain").agg(parameters.alias("parameters")).join(auc, "blockchain")
     .write.mode("overwrite").json(path))


def logistic_score_queue(spark: SparkSession, root: str, labelled: str | None = None, records: str | None = None,
                         out: str | None = None, k: int = QUEUE_SIZE,
                         native_price_usd: Mapping[str, float] = DEFAULT_NATIVE_PRICE_USD) -> DataFrame:
    """Rank every funded contract by a logistic model of your own instead of the published one.

    ``records`` names model records to score with, in the form that
    ``write_logistic_records`` writes. Without it models are trained on the table
    stored at ``labelled`` (see ``labelled_table``) and written to ``out/model``. The ``k`` best
    of each chain go to ``out/queue``. What isn't named goes to the shared work folder.
    """
    out = out or scratch_folder(spark, "logistic-queue")
    known = labelled_table(spark, root, labelled or f"{out}/labelled", native_price_usd)
    if records is None:
        records = f"{out}/model"
        write_logistic_records(known, records)
    model = spark.read.schema(LOGISTIC_RECORD).json(records).select("blockchain", F.inline("parameters"))
    scored = (mdl.logistic_score(_features_flags(spark, root, native_price_usd), model).where(F.col("log_odds").isNotNull())
              .join(known.select(*KEYS, F.col("label").cast("int")), KEYS, "left"))
    ranked = materialize(mdl.rank_all(scored.select(*KEYS, "log_odds", "probability", "label"), "log_odds"))
    ranked = ranked.select(*KEYS, "rank", "log_odds", "probability", "label")
    ranked.where(F.col("rank") <= k).write.mode("overwrite").partitionBy("blockchain").parquet(f"{out}/queue")
    return ranked

"""Ranking models: feature scaling, MLlib training, scoring and pooled AUC.

Models are small (a tree of at most 15 nodes, 12 weights), so their
parameters travel as tiny DataFrames and become Column expressions that run
inside whole-stage code generation; scoring never calls Python per row.
Training fits MLlib on the labelled sample, which is bounded by design
(positives plus a fixed-size negative sample per chain).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from chainsieve.config import MODEL_FEATURES, QUEUE_SIZE
from chainsieve.operators.joins import KEYS, leading_per_chain
from chainsieve.session import materialize

# The stored decision tree, as a node table: children of node i are 2i+1
# (feature <= threshold) and 2i+2 (otherwise). These are the thresholds and
# leaf probabilities of the published Ethereum model.
STORED_TREE = [
    (0, "was_traded", 0.5, None),
    (1, None, None, 0.0),
    (2, "is_erc20", 0.5, None),
    (5, "avg_gas", 59392.35, None),
    (6, "unique_callers", 8045.5, None),
    (11, None, None, 0.995565),
    (12, None, None, 1.0),
    (13, None, None, 0.985423),
    (14, None, None, 0.0),
]

# Published logistic models per chain, in MODEL_FEATURES order:
# scaler means, scaler deviations, weights, and the intercept.
STORED_LOGISTIC = {
    "ethereum": {
        "mean": [9324.932149362478, 214.25956284153006, 20557.765027322403, 3563.5364298724953,
                 118414.84613426212, 28266.234972677597, 7.88023679417122, 389149471.17661715,
                 4.486240565875565, 0.6261384335154827, 1.0, 0.09744990892531877],
        "scale": [5872.550932350136, 63.45259855066988, 339929.1027092924, 44328.15689787551,
                  500787.56222452776, 482400.4262205875, 79.55403790124006, 9941793995.323471,
                  1.518712237300938, 0.48382754736605543, 1.0, 0.2965694255579313],
        "weight": [0.3377941709112201, -0.03465096938959679, -0.3824595413917592,
                   -1.3017785092220369, -0.02383230717925007, -0.026524682434441494,
                   0.40090363215217617, -0.13547720459604481, -0.29691353719109764,
                   -1.3330024311793982, 0.0, 3.627746474098641],
        "intercept": -6.539509840586058,
    },
    "bnb": {
        "mean": [13210.869584837545, 230.11958483754512, 25190.412454873647, 3274.793772563177,
                 70485.4756523684, 17827.623646209388, 1.753158844765343, 13626427.646532217,
                 4.087603510834989, 0.8375451263537906, 1.0, 0.10424187725631769],
        "scale": [4922.512304665243, 50.21880513311059, 518931.5980182387, 63381.37234891456,
                  212497.75476111137, 383637.5789456798, 7.9283791406482775, 369028464.92247236,
                  1.2414742577012008, 0.36886757471320086, 1.0, 0.30557406349753735],
        "weight": [0.4982079265276809, 0.28710813763879506, -1.248228083944248,
                   0.25106303389998125, -0.17717718549755174, -0.24524110017630144,
                   0.23301612472486843, 0.41943017795748594, -0.5138128107772252,
                   -1.140093689011813, 0.0, 3.770340098665228],
        "intercept": -6.182967050482085,
    },
}

# Composite score: tree score plus these weighted terms, (weight, divisor).
SCORE_TERMS = {
    "log_avg_gas": (0.20, 6.0),
    "unique_byte_pairs": (0.10, 256.0),
    "log_callers": (0.08, 6.0),
    "log_tvl": (0.05, 12.0),
    "log_tx": (-0.03, 8.0),
}

TREE_SCHEMA = T.StructType([
    T.StructField("node_id", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("probability", T.DoubleType())])


def stored_logistic(spark: SparkSession) -> DataFrame:
    rows = []
    for chain, m in STORED_LOGISTIC.items():
        for i, f in enumerate(MODEL_FEATURES):
            rows.append((chain, f, i, m["mean"][i], m["scale"][i], m["weight"][i]))
        rows.append((chain, "(intercept)", -1, 0.0, 1.0, m["intercept"]))
    return spark.createDataFrame(rows, LOGISTIC_SCHEMA)


LOGISTIC_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()), T.StructField("weight", T.DoubleType())])


def numeric(name: str) -> Column:
    """A model input as a double: flags as 1/0, NULL as 0."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"model needs features the input lacks: {missing}")


def tree_expression(nodes: Sequence[Mapping | tuple], leaf: bool = False) -> Column:
    """Nested ``when`` of a node table; ``<=`` goes to the first branch.

    Gives the probability of the leaf reached, or with ``leaf`` its node number.
    """
    table = {}
    for n in nodes:
        d = n if isinstance(n, Mapping) else dict(zip(("node_id", "feature", "threshold",
                                                      "probability"), n))
        table[int(d["node_id"])] = d

    def build(i: int) -> Column:
        d = table[i]
        if d["feature"] is None:
            return F.lit(i) if leaf else F.lit(float(d["probability"]))
        return (F.when(numeric(d["feature"]) <= F.lit(float(d["threshold"])), build(2 * i + 1))
                .otherwise(build(2 * i + 2)))

    return build(0)


def tree_features(nodes: Sequence[Mapping | tuple]) -> list[str]:
    out = []
    for n in nodes:
        f = n["feature"] if isinstance(n, Mapping) else n[1]
        if f is not None and f not in out:
            out.append(f)
    return out


def tree_score(df: DataFrame, nodes: Sequence[Mapping | tuple] = STORED_TREE) -> DataFrame:
    """``df`` with ``tree_score``; raises if the tree names a missing feature."""
    require_features(df, tree_features(nodes))
    return df.withColumn("tree_score", tree_expression(nodes))


def composite_score(tree: Column | str = "tree_score") -> Column:
    """Tree score plus five weighted terms. NULL when ``avg_gas`` is 0 (its log is undefined)."""
    tree = F.col(tree) if isinstance(tree, str) else tree
    t = SCORE_TERMS
    return (tree
            + F.lit(t["log_avg_gas"][0]) * F.log10(F.col("avg_gas")) / t["log_avg_gas"][1]
            + F.lit(t["unique_byte_pairs"][0]) * F.col("unique_byte_pairs") / t["unique_byte_pairs"][1]
            + F.lit(t["log_callers"][0]) * F.log10(F.col("unique_callers") + 1) / t["log_callers"][1]
            + F.lit(t["log_tvl"][0]) * F.col("log_tvl") / t["log_tvl"][1]
            + F.lit(t["log_tx"][0]) * F.log10(F.col("tx_count") + 1) / t["log_tx"][1])


def with_flags(features: DataFrame, flags: DataFrame) -> DataFrame:
    """Features joined with the contract flags; absent flags are false."""
    f = flags.select(*KEYS, "is_verified", "is_erc20", "was_traded")
    return (features.join(f, KEYS, "left")
            .withColumns({c: F.coalesce(c, F.lit(False))
                          for c in ("is_verified", "is_erc20", "was_traded")}))


def score_universe(features_flags: DataFrame, nodes: Sequence[Mapping | tuple] = STORED_TREE
                   ) -> DataFrame:
    """``tree_score`` and ``exploit_score`` of every feature row."""
    return tree_score(features_flags, nodes).withColumn("exploit_score", composite_score())


def rank_by_score(df: DataFrame, score: str = "exploit_score", k: int | None = QUEUE_SIZE
                  ) -> DataFrame:
    """Rank per chain by score descending (NULL last), ties by address; keep ``rank <= k``.

    With a limit, hashed parts of each chain are ranked first and only their
    best ``k`` rows are ranked again, so no task sorts a whole chain.
    """
    order = [F.desc_nulls_last(score), F.asc("address")]
    w = W.partitionBy("blockchain").orderBy(*order)
    ranked = (df if k is None else leading_per_chain(df, order, k)).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def rank_all(df: DataFrame, score: str = "exploit_score") -> DataFrame:
    """``df`` with every row's ``rank`` per chain, in the order of ``rank_by_score``.

    Rows are dealt out by ranges of chain, score and address, so neither a large
    chain nor a common score meets in one task. A range's ranks start after the
    rows of the ranges before it.
    """
    order = [F.desc_nulls_last(score), F.asc("address")]
    dealt = materialize(df.repartitionByRange(F.asc("blockchain"), *order).withColumn("_range", F.spark_partition_id()))
    earlier = W.partitionBy("blockchain").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    first = (dealt.groupBy("blockchain", "_range").count()
             .select("blockchain", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(W.partitionBy("blockchain", "_range").orderBy(*order))
    return (dealt.withColumn("_place", place).join(F.broadcast(first), ["blockchain", "_range"])  # a row for each range
            .withColumn("rank", (F.col("_before") + F.col("_place")).cast("int")).drop("_range", "_before", "_place"))


# ------------------------------------------------------------ standardize

def standardize_features(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per chain and feature: mean and population deviation (1 for a constant feature).

    A feature is constant if its least and greatest values are equal; its
    computed deviation may differ from 0 by rounding.
    """
    aggs = []
    for f in features:
        spread = F.when(F.min(numeric(f)) < F.max(numeric(f)), F.stddev_pop(numeric(f)))
        aggs += [F.avg(numeric(f)).alias(f"m_{f}"), spread.alias(f"s_{f}")]
    stats = df.groupBy("blockchain").agg(*aggs)
    stack = ", ".join(f"'{f}', {i}, `m_{f}`, `s_{f}`" for i, f in enumerate(features))
    return (stats.selectExpr("blockchain", f"stack({len(features)}, {stack}) "
                             "as (feature, position, mean, scale)")
            .select("blockchain", "feature", F.col("position").cast("int"), "mean",
                    F.when(F.col("scale") > 0, F.col("scale")).otherwise(F.lit(1.0)).alias("scale")))


def standardized(df: DataFrame, stats: DataFrame, features: Sequence[str] = MODEL_FEATURES
                 ) -> DataFrame:
    """Add ``z_<feature>`` = (x - mean) / scale, with the chain's statistics broadcast."""
    wide = stats.groupBy("blockchain").pivot("feature", list(features)).agg(
        F.first(F.struct("mean", "scale")))
    out = df.join(F.broadcast(wide.select("blockchain", *[F.col(f).alias(f"_st_{f}")
                                                           for f in features])), "blockchain")
    for f in features:
        out = out.withColumn(f"z_{f}", (numeric(f) - F.col(f"_st_{f}.mean")) / F.col(f"_st_{f}.scale"))
    return out.drop(*[f"_st_{f}" for f in features])


# ---------------------------------------------------------------- training

def balanced_weights(df: DataFrame) -> DataFrame:
    """Add ``w``: each class's rows share equal total weight within a chain."""
    w = W.partitionBy("blockchain")
    n = F.count("*").over(w)
    pos = F.sum(F.col("label")).over(w)
    return df.withColumn("w", F.when(F.col("label") == 1, n / (2.0 * pos))
                         .otherwise(n / (2.0 * (n - pos))))


def _chains(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select("blockchain").distinct().collect())


def train_logistic(df: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                   reg_param: float = 1e-3, max_iter: int = 100, weight: str | None = None) -> DataFrame:
    """Per chain: a logistic model on standardized features, stored beside the scaler.

    A light L2 penalty keeps the weights finite when the classes separate.
    ``weight`` names a column of row weights; without it all rows weigh the same.
    """
    stats = standardize_features(df, features)
    z = standardized(df, stats, features)
    vec = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="x")
    spark = df.sparkSession
    rows = []
    for chain in _chains(df):
        part = vec.transform(z.where(F.col("blockchain") == chain)).select(
            "x", F.col("label").cast("double"), (F.col(weight) if weight else F.lit(1.0)).alias("w"))
        m = LogisticRegression(featuresCol="x", labelCol="label", weightCol="w", regParam=reg_param,
                               standardization=False, maxIter=max_iter).fit(part)
        for i, f in enumerate(features):
            rows.append((chain, f, i, float(m.coefficients[i])))
        rows.append((chain, "(intercept)", -1, float(m.intercept)))
    weights = spark.createDataFrame(rows, "blockchain string, feature string, position int, weight double")
    scaler = stats.unionByName(spark.createDataFrame(
        [(c, "(intercept)", -1, 0.0, 1.0) for c in _chains(df)],
        "blockchain string, feature string, position int, mean double, scale double"))
    return (scaler.join(weights, ["blockchain", "feature", "position"])
            .select("blockchain", "feature", "position", "mean", "scale", "weight"))


def log_odds_expression(model_rows: Sequence[Mapping]) -> Column:
    """Intercept and weighted standardized features of per-chain logistic models; null on a chain without one."""
    by_chain: dict[str, Column] = {}
    for r in model_rows:
        weight = F.lit(float(r["weight"]))
        term = (weight if r["feature"] == "(intercept)"
                else weight * (numeric(r["feature"]) - F.lit(float(r["mean"]))) / F.lit(float(r["scale"])))
        by_chain[r["blockchain"]] = by_chain.get(r["blockchain"], F.lit(0.0)) + term
    own = [F.when(F.col("blockchain") == chain, odds) for chain, odds in by_chain.items()]
    return F.coalesce(*own, F.lit(None)).cast("double")


def logistic_score(df: DataFrame, model: DataFrame) -> DataFrame:
    """``df`` with ``log_odds`` and ``probability`` from per-chain logistic parameter rows.

    The model has at most a few dozen rows, so it is collected and compiled
    into one expression. A model naming a feature the input lacks raises.
    """
    rows = [r.asDict() for r in model.collect()]
    require_features(df, sorted({r["feature"] for r in rows if r["feature"] != "(intercept)"}))
    odds = df.withColumn("log_odds", log_odds_expression(rows))
    return odds.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds"))))


class FittedTree:
    """A fitted MLlib tree that can be cut back to fewer levels.

    The model is saved to ``path`` and its node data read back. A tree grows level
    by level, so its first levels are those of a tree fitted with fewer.
    """

    def __init__(self, model, features: Sequence[str], path: str):
        model.write().overwrite().save(path)
        self.features = features
        self.data = {r["id"]: r for r in SparkSession.active().read.parquet(f"{path}/data").collect()}

    def nodes(self, depth: int | None = None) -> list[dict]:
        """The node table (ids 0, 2i+1, 2i+2) of the first ``depth`` levels of splits, or of all.

        Leaf probabilities are the weighted class shares of the training rows that
        reach the leaf. As in fitted trees, two leaves that predict the same class become one.
        """
        def walk(mid: int, nid: int, left: int | None) -> tuple[list[dict], float | None]:
            """The nodes below ``mid``, and the class it predicts if it is a leaf."""
            r = self.data[mid]
            if r["leftChild"] >= 0 and left != 0:
                less = None if left is None else left - 1
                low, a = walk(r["leftChild"], 2 * nid + 1, less)
                high, b = walk(r["rightChild"], 2 * nid + 2, less)
                if a is None or a != b:
                    split = r["split"]
                    return [{"node_id": nid, "feature": self.features[split["featureIndex"]],
                             "threshold": float(split["leftCategoriesOrThreshold"][0]), "probability": None}, *low, *high], None
            stats = r["impurityStats"]
            total = float(sum(stats))
            return [{"node_id": nid, "feature": None, "threshold": None,
                     "probability": float(stats[1]) / total if total > 0 else 0.0}], r["prediction"]

        return walk(min(self.data), 0, depth)[0]


def fit_tree(df: DataFrame, features: Sequence[str], depth: int, max_bins: int = 256):
    vec = VectorAssembler(inputCols=[f"_n_{f}" for f in features], outputCol="x")
    x = vec.transform(df.select("label", "w", *[numeric(f).alias(f"_n_{f}") for f in features]))
    clf = DecisionTreeClassifier(featuresCol="x", labelCol="label", weightCol="w",
                                 maxDepth=depth, maxBins=max_bins, seed=7)
    return clf.fit(x.withColumn("label", F.col("label").cast("double")))


def train_tree(df: DataFrame, work_path: str, features: Sequence[str] = MODEL_FEATURES,
               depth: int = 3) -> DataFrame:
    """Per chain: a decision tree with balanced class weights, as a node table."""
    spark = df.sparkSession
    wdf = balanced_weights(df)
    rows = []
    for chain in _chains(df):
        m = fit_tree(wdf.where(F.col("blockchain") == chain), features, depth)
        for n in FittedTree(m, features, f"{work_path}/tree-{chain}").nodes():
            rows.append((chain, n["node_id"], n["feature"], n["threshold"], n["probability"]))
    return spark.createDataFrame(rows, "blockchain string, node_id int, feature string, "
                                       "threshold double, probability double")


def depth_aucs(df: DataFrame, work_path: str, depths: Sequence[int], folds: int = 5,
               features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``blockchain, max_depth, cv_auc``: how well trees of each depth rank rows they were not fitted on.

    Each chain and fold gets one tree of the greatest depth, cut back to the others.
    Folds are a hash of the address, so reruns give the same split. A fold
    without exploited or without other contracts has no AUC and counts for nothing.
    """
    df = balanced_weights(df).withColumn("fold", F.pmod(F.xxhash64("address"), F.lit(folds)).cast("int"))
    scores = {d: F.lit(None).cast("double") for d in depths}
    for chain in _chains(df):
        for fold in range(folds):
            own = (F.col("blockchain") == chain) & (F.col("fold") == fold)
            rows = df.where((F.col("blockchain") == chain) & (F.col("fold") != fold))
            if rows.isEmpty():
                continue
            tree = FittedTree(fit_tree(rows, features, max(depths)), features, f"{work_path}/{chain}-{fold}")
            scores = {d: F.when(own, tree_expression(tree.nodes(d))).otherwise(s) for d, s in scores.items()}
    part = F.to_json(F.struct("blockchain", "fold"))
    scored = materialize(df.select(part.alias("blockchain"), "label", *(s.alias(f"depth_{d}") for d, s in scores.items())))
    aucs = roc_auc(scored, {str(d): f"depth_{d}" for d in depths})
    return (aucs.groupBy(F.get_json_object("blockchain", "$.blockchain").alias("blockchain"),
                         F.col("score_name").cast("int").alias("max_depth")).agg(F.avg("auc").alias("cv_auc")))


def tree_score_per_chain(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """``df`` with ``tree_score`` and ``leaf`` from per-chain node tables; null on a chain without a tree.

    A tree that names a feature the input lacks raises an error.
    """
    rows = [r.asDict() for r in nodes.collect()]
    by_chain: dict[str, list[dict]] = {}
    for r in rows:
        by_chain.setdefault(r["blockchain"], []).append(r)
    for ns in by_chain.values():
        require_features(df, tree_features(ns))

    def per_chain(leaf: bool, kind: str) -> Column:
        own = [F.when(F.col("blockchain") == chain, tree_expression(ns, leaf)) for chain, ns in by_chain.items()]
        return F.coalesce(*own, F.lit(None)).cast(kind)

    return df.withColumns({"tree_score": per_chain(False, "double"), "leaf": per_chain(True, "int")})


# ---------------------------------------------------------------- AUC

def roc_auc(df: DataFrame, scores: Mapping[str, Column | str], label: str = "label") -> DataFrame:
    """Pooled ROC AUC per chain and score: the share of (positive, negative) pairs
    ranked correctly, ties worth one half, NULL scores lowest.

    Rows are reduced to counts per distinct score value first; a running sum
    over those values (per chain and score) gives the negatives below each
    value. NULL when a chain lacks either class.
    """
    items = [(name, F.col(c) if isinstance(c, str) else c) for name, c in scores.items()]
    long = df.select("blockchain", F.col(label).alias("_y"),
                     F.inline(F.array(*[F.struct(F.lit(n).alias("score_name"),
                                                  c.cast("double").alias("s")) for n, c in items])))
    g = (long.groupBy("blockchain", "score_name", "s")
         .agg(F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("pos"),
              F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).alias("neg")))
    w = (W.partitionBy("blockchain", "score_name").orderBy(F.asc_nulls_first("s"))
         .rowsBetween(W.unboundedPreceding, -1))
    g = g.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return (g.groupBy("blockchain", "score_name")
            .agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("num"),
                 F.sum("pos").alias("P"), F.sum("neg").alias("N"))
            .select("blockchain", "score_name",
                    F.when((F.col("P") > 0) & (F.col("N") > 0),
                           F.col("num") / (F.col("P") * F.col("N"))).alias("auc")))

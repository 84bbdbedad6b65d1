"""Scaling, pooled AUC, trained logistic and tree models against brute-force checks."""

import math

import pytest
from pyspark.sql import functions as F

from chainsieve.config import MODEL_FEATURES
from chainsieve.operators import models as mdl
from chainsieve.plans import labels as pl
from chainsieve.session import materialize, scratch_folder
from tests.rows import addr


def brute_force_auc(pairs):
    """Share of (positive, negative) pairs ranked right, ties one half, NULL lowest."""
    low = -math.inf
    pos = [low if s is None else s for s, y in pairs if y == 1]
    neg = [low if s is None else s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def test_auc_counts_ties_as_half_and_nulls_lowest(spark):
    data = {"ethereum": [(3.0, 1), (3.0, 0), (None, 1), (None, 0), (1.0, 0), (5.0, 1), (2.0, 0)],
            "bnb": [(1.0, 1), (2.0, 1)],
            "flat": [(7.0, 1), (7.0, 0), (7.0, 0)]}
    rows = [(c, addr(i), s, y) for c, ps in data.items() for i, (s, y) in enumerate(ps)]
    df = spark.createDataFrame(rows, "blockchain string, address string, s double, label int")
    got = {r.blockchain: r.auc for r in mdl.roc_auc(df, {"s": "s"}).collect()}
    assert got.keys() == data.keys()
    for chain, pairs in data.items():
        want = brute_force_auc(pairs)
        assert (got[chain] is None and want is None) or math.isclose(got[chain], want), chain
    assert got["flat"] == 0.5 and got["bnb"] is None


def test_standardize_uses_population_deviation_and_unit_scale_for_constants(spark):
    rows = [("ethereum", addr(1), 0, 7, True), ("ethereum", addr(2), 1, 7, False)]
    df = spark.createDataFrame(rows, "blockchain string, address string, tx_count bigint, "
                                     "bytecode_len bigint, is_verified boolean")
    stats = {r.feature: (r.position, r.mean, r.scale)
             for r in mdl.standardize_features(df, ("bytecode_len", "tx_count", "is_verified"))
             .collect()}
    assert stats == {"bytecode_len": (0, 7.0, 1.0), "tx_count": (1, 0.5, 0.5),
                     "is_verified": (2, 0.5, 0.5)}


def test_logistic_score_follows_the_formula_and_rejects_missing_features(spark):
    model = spark.createDataFrame(
        [("ethereum", "tx_count", 0, 2.0, 4.0, 1.5), ("ethereum", "(intercept)", -1, 0.0, 1.0, -0.5)],
        "blockchain string, feature string, position int, mean double, scale double, weight double")
    df = spark.createDataFrame([("ethereum", addr(1), 10), ("ethereum", addr(2), None)],
                               "blockchain string, address string, tx_count bigint")
    got = {r.address: r.probability for r in mdl.logistic_score(df, model).collect()}
    for a, x in ((addr(1), 10.0), (addr(2), 0.0)):
        assert math.isclose(got[a], 1 / (1 + math.exp(-(-0.5 + 1.5 * (x - 2.0) / 4.0))))
    with pytest.raises(ValueError):
        mdl.logistic_score(df.drop("tx_count"), model)


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return materialize(pl.labelled_universe(spark, f"{data_dir}/sf0.01"))


def single_feature_aucs(df):
    return mdl.roc_auc(df, {f: mdl.numeric(f) for f in MODEL_FEATURES})


def test_logistic_model_is_scaled_finite_and_beats_single_features(spark, labelled):
    model = materialize(mdl.train_logistic(labelled))
    stats = {(r.blockchain, r.feature): (r.mean, r.scale)
             for r in mdl.standardize_features(labelled).collect()}
    rows = model.collect()
    for r in rows:
        assert math.isfinite(r.weight)
        if r.feature == "(intercept)":
            assert (r.position, r.mean, r.scale) == (-1, 0.0, 1.0)
        else:
            assert (r.mean, r.scale) == stats[(r.blockchain, r.feature)]
    chains = {r.blockchain for r in rows}
    assert len(rows) == len(chains) * (len(MODEL_FEATURES) + 1)
    scored = mdl.logistic_score(labelled, model)
    model_auc = {r.blockchain: r.auc for r in mdl.roc_auc(scored, {"m": "probability"}).collect()}
    best = {}
    for r in single_feature_aucs(labelled).collect():
        if r.auc is not None:
            best[r.blockchain] = max(best.get(r.blockchain, 0.0), r.auc)
    for chain, b in best.items():
        assert model_auc[chain] >= b - 0.01, chain


def tree_auc(labelled, nodes):
    scored = mdl.tree_score_per_chain(labelled, nodes)
    return {r.blockchain: r.auc for r in mdl.roc_auc(scored, {"t": "tree_score"}).collect()}


def test_tree_is_complete_with_balanced_leaf_shares(spark, labelled):
    nodes = materialize(mdl.train_tree(labelled, scratch_folder(spark, "trees-test"), depth=3))
    by_chain = {}
    for r in nodes.collect():
        by_chain.setdefault(r.blockchain, {})[r.node_id] = r
    rows = labelled.select("blockchain", "label",
                           *[mdl.numeric(f).alias(f) for f in MODEL_FEATURES]).collect()
    for chain, table in by_chain.items():
        mine = [r for r in rows if r.blockchain == chain]
        n, npos = len(mine), sum(r.label for r in mine)
        weight = {1: n / (2.0 * npos), 0: n / (2.0 * (n - npos))}
        reach = {}
        for r in mine:
            i = 0
            while table[i].feature is not None:
                i = 2 * i + 1 if r[table[i].feature] <= table[i].threshold else 2 * i + 2
            reach.setdefault(i, []).append(r.label)
        for i, t in table.items():
            assert math.floor(math.log2(i + 1)) <= 3
            if t.feature is None:
                assert t.threshold is None
                labels = reach.get(i, [])
                total = sum(weight[y] for y in labels)
                if total:
                    assert math.isclose(t.probability, sum(weight[y] for y in labels if y) / total)
            else:
                assert 2 * i + 1 in table and 2 * i + 2 in table and t.probability is None
    stump = materialize(mdl.train_tree(labelled, scratch_folder(spark, "stump-test"), depth=1))
    deep, shallow = tree_auc(labelled, nodes), tree_auc(labelled, stump)
    for chain in by_chain:
        assert deep[chain] >= shallow[chain] - 1e-12, chain


def test_balanced_weights_give_each_class_equal_total(spark, labelled):
    totals = (mdl.balanced_weights(labelled).groupBy("blockchain", "label")
              .agg(F.sum("w").alias("w")).collect())
    per_chain = {}
    for r in totals:
        per_chain.setdefault(r.blockchain, []).append(r.w)
    for chain, ws in per_chain.items():
        if len(ws) == 2:
            assert math.isclose(ws[0], ws[1]), chain


def test_model_records_round_trip_through_json(spark, data_dir, tmp_path):
    from chainsieve.plans import models as pm
    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "models")
    written = pm.run_train_models(spark, root, out).collect()
    chains = {r.blockchain for r in written}
    logistic, tree = pm.read_model_records(spark, out)
    assert {r.blockchain for r in logistic.select("blockchain").distinct().collect()} == chains
    labelled = materialize(pl.labelled_universe(spark, root))
    scored = mdl.tree_score_per_chain(mdl.logistic_score(labelled, logistic), tree)
    auc = mdl.roc_auc(scored, {"tree": "tree_score", "logistic": "probability"}).collect()
    recorded = {(r.blockchain, "tree"): r.tree_auc for r in written}
    recorded.update({(r.blockchain, "logistic"): r.logistic_auc for r in written})
    for r in auc:
        assert math.isclose(r.auc, recorded[(r.blockchain, r.score_name)], rel_tol=1e-12)

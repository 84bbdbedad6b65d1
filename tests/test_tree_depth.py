"""Trees cut back to fewer levels, compared with trees fitted with fewer."""

import random

import pytest
from pyspark.sql import functions as F

from chainsieve.operators import models as mdl
from chainsieve.plans import models as pm
from chainsieve.session import materialize, scratch_folder
from tests.rows import addr

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on all three features, with some noise."""
    rng, made = random.Random(2), []
    for i in range(600):
        a, b, c = (rng.randrange(30) for _ in FEATURES)
        made.append(("bnb", addr(i), a, b, c, int((a > 14) ^ (b > 20) or c == 3 or rng.random() < 0.1)))
    return materialize(spark.createDataFrame(made, "blockchain string, address string, a int, b int, c int, label int"))


def test_cut_trees_equal_fitted_ones(spark, rows):
    weighted, work = mdl.balanced_weights(rows), scratch_folder(spark, "trees-test")
    deep = mdl.FittedTree(mdl.fit_tree(weighted, FEATURES, 6), FEATURES, f"{work}/deep")
    for depth in range(1, 7):
        fitted = mdl.FittedTree(mdl.fit_tree(weighted, FEATURES, depth), FEATURES, f"{work}/{depth}").nodes()
        assert deep.nodes(depth) == fitted, depth


def test_each_row_is_scored_by_a_tree_that_never_saw_it(spark, rows):
    work = scratch_folder(spark, "trees-test")
    got = {r.max_depth: r.cv_auc for r in mdl.depth_aucs(rows, f"{work}/cv", (1, 3), folds=2, features=FEATURES).collect()}
    weighted = mdl.balanced_weights(rows).withColumn("fold", F.pmod(F.xxhash64("address"), F.lit(2)))
    for depth in (1, 3):
        aucs = []
        for fold in (0, 1):
            tree = mdl.FittedTree(mdl.fit_tree(weighted.where(F.col("fold") != fold), FEATURES, depth), FEATURES, f"{work}/{depth}-{fold}")
            own = weighted.where(F.col("fold") == fold)
            aucs.append(mdl.roc_auc(own, {"t": mdl.tree_expression(tree.nodes())}).first()["auc"])
        assert got[depth] == pytest.approx(sum(aucs) / 2)


def test_one_depth_per_chain_is_selected(spark, data_dir):
    found = pm.tree_depth_selection(spark, f"{data_dir}/sf0.01").collect()
    for chain in {r.blockchain for r in found}:
        own = [r for r in found if r.blockchain == chain]
        assert sorted(r.max_depth for r in own) == [1, 2, 3, 4, 5, 6]
        (best,) = (r for r in own if r.selected)
        assert (best.cv_auc, -best.max_depth) == max((r.cv_auc, -r.max_depth) for r in own if r.cv_auc is not None)

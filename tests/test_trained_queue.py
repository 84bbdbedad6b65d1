"""Ranking of all rows, the queue of a trained tree, and written reports."""

import math

import pytest
from pyspark.sql import functions as F

from chainsieve.operators.models import rank_all, tree_score_per_chain
from chainsieve.plans import evaluation as pe
from chainsieve.plans import models as pm


def test_ranks_count_through_all_ranges(spark):
    rows = [(c, f"0x{i:04d}", None if i % 5 == 0 else float(i % 7)) for c in ("bnb", "ethereum") for i in range(900)]
    got = rank_all(spark.createDataFrame(rows, "blockchain string, address string, exploit_score double")).collect()
    for chain in ("bnb", "ethereum"):
        own = sorted((r for r in rows if r[0] == chain), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        assert {r["address"]: r["rank"] for r in got if r["blockchain"] == chain} == {r[1]: i for i, r in enumerate(own, 1)}


def test_trees_need_their_features(spark):
    nodes = spark.createDataFrame([("bnb", 0, "tx_count", 1.0, None), ("bnb", 1, None, None, 0.25), ("bnb", 2, None, None, 0.75)],
                                  "blockchain string, node_id int, feature string, threshold double, probability double")
    rows = spark.createDataFrame([("bnb", 1), ("bnb", 2), ("bnb", None), ("ethereum", 5)], "blockchain string, tx_count long")
    got = [(r["leaf"], r["tree_score"]) for r in tree_score_per_chain(rows, nodes).collect()]
    assert got == [(1, 0.25), (2, 0.75), (1, 0.25), (None, None)]
    with pytest.raises(ValueError, match="tx_count"):
        tree_score_per_chain(rows.drop("tx_count"), nodes)


def test_trained_queue_scores_like_the_stored_terms_and_is_written(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.01", str(tmp_path / "queue")
    got = {(r["blockchain"], r["address"]): r for r in pm.trained_score_queue(spark, root, out, k=3).collect()}
    stored = {(r["blockchain"], r["address"]): r for r in pm.score_universe(spark, root).collect()}
    assert got.keys() == stored.keys()
    for key, r in got.items():
        assert (r["exploit_score"] is None) == (stored[key]["exploit_score"] is None)
        if r["exploit_score"] is not None:
            assert math.isclose(r["exploit_score"] - r["tree_score"],
                                stored[key]["exploit_score"] - stored[key]["tree_score"], abs_tol=1e-9)
    assert len({(k[0], r["leaf"], r["tree_score"]) for k, r in got.items()}) == len({(k[0], r["leaf"]) for k, r in got.items()})
    queue = spark.read.parquet(f"{out}/queue")
    assert queue.count() == sum(r["rank"] <= 3 for r in got.values()) and queue.agg(F.max("rank")).first()[0] == 3


def test_missed_exploits_accept_labels_as_csv(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    labels = pe.pl.label_set(spark, root).collect()
    files = {}
    for chain in ("bnb", "ethereum"):
        files[chain] = str(tmp_path / f"{chain}.csv")
        lines = [f'{r["address"]},{r["block_number"]},"{r["incident_name"]}"' for r in labels if r["blockchain"] == chain]
        with open(files[chain], "w", newline="") as f:
            f.write(("\r\n" if chain == "bnb" else "\n").join(["address,block,name", *lines, ""]))
    want = sorted(map(tuple, pe.missed_exploits(spark, root).collect()))
    got = pe.run_missed_exploits(spark, root, str(tmp_path / "missed"), pe.read_labels_csv(spark, files))
    assert want and sorted(map(tuple, got.collect())) == want
    assert spark.read.option("header", True).csv(str(tmp_path / "missed")).count() == len(want)


def test_written_recall_report_equals_the_query(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    written = pe.run_recall_at_k(spark, root, str(tmp_path / "report")).collect()
    assert sorted(map(tuple, written)) == sorted(map(tuple, pe.recall_at_k(spark, root).collect()))


def test_logistic_queue_trains_once_and_accepts_records(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.01", str(tmp_path / "own")
    got = {(r["blockchain"], r["address"]): r for r in pm.logistic_score_queue(spark, root, out=out, k=3).collect()}
    labelled = {(r["blockchain"], r["address"]): r["label"] for r in spark.read.parquet(f"{out}/labelled").collect()}
    for chain in ("bnb", "ethereum"):
        own = sorted((r for r in got.values() if r["blockchain"] == chain), key=lambda r: (-r["log_odds"], r["address"]))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
    for key, r in got.items():
        assert r["label"] == labelled.get(key) and math.isclose(r["probability"], 1 / (1 + math.exp(-r["log_odds"])))
    records = spark.read.json(f"{out}/model").collect()
    assert len(records) == 2 and all(0.5 < r["auc"] <= 1 and len(r["parameters"]) == 13 for r in records)
    assert spark.read.parquet(f"{out}/queue").count() == 6

    # Records made up for this test: the fewest code bytes first, on one chain only.
    spark.createDataFrame([("bnb", 1.0, [(0, "bytecode_len", 100.0, 10.0, -1.0), (-1, "(intercept)", 0.0, 1.0, 2.0)])],
                          "blockchain string, auc double, parameters array<struct<position: int, feature: string, mean: double, "
                          "scale: double, weight: double>>").write.json(str(tmp_path / "given"))
    mine = pm.logistic_score_queue(spark, root, labelled=f"{out}/labelled", records=str(tmp_path / "given"), out=str(tmp_path / "mine"))
    lengths = {(r["blockchain"], r["address"]): r["bytecode_len"] for r in pm.pf.window_features(spark, root).collect()}
    rows = mine.collect()
    assert {(r["blockchain"], r["address"]) for r in rows} == {k for k in got if k[0] == "bnb"}
    assert all(math.isclose(r["log_odds"], 2 - (lengths[r["blockchain"], r["address"]] - 100) / 10) for r in rows)

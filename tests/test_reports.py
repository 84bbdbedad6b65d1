"""Headline reports, the labelled table and sketch counts checked against direct counts."""

import math

import pytest
from pyspark.sql import functions as F

from chainsieve.operators import evaluation as ev
from chainsieve.plans import evaluation as pe
from chainsieve.plans import features as pf
from chainsieve.plans import labels as pl
from chainsieve.plans import liquidity as pq
from chainsieve.plans import universe as pu
from chainsieve.session import materialize


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def labelled(spark, root):
    return materialize(pl.labelled_universe(spark, root))


def test_labelled_table_joins_positives_negatives_flags_and_liquidity(spark, root, labelled):
    rows = labelled.collect()
    keys = [(r.blockchain, r.address) for r in rows]
    assert len(keys) == len(set(keys))
    pos = {(r.blockchain, r.address): r for r in rows if r.label == 1}
    neg = {(r.blockchain, r.address): r for r in rows if r.label == 0}
    assert len(pos) + len(neg) == len(rows)
    pit = {(r.blockchain, r.address): r.block_number
           for r in pf.point_in_time_features(spark, root).collect()}
    assert {k: r.block_number for k, r in pos.items()} == pit
    sample = {(r.blockchain, r.address) for r in pf.negative_sample(spark, root).collect()}
    assert set(neg) == sample
    assert all(r.block_number is None for r in neg.values())
    for r in rows:
        assert None not in (r.is_verified, r.is_erc20, r.was_traded)
        if r.label == 0 or not r.is_erc20:
            assert (r.major_quote_liquidity_usd, r.pool_count, r.factory_count) == (0.0, 0, 0)


def test_cohort_recall_matches_direct_counts(spark, labelled):
    rows = labelled.where(F.col("label") == 1).collect()
    chains = {r.blockchain for r in labelled.select("blockchain").distinct().collect()}
    filters = {
        "inflow_proxy": lambda r: bool(r.is_verified and r.is_erc20 and r.was_traded
                                       and (r.total_tvl_usd or 0) >= 1000),
        "liquidity_1k": lambda r: (r.major_quote_liquidity_usd or 0) >= 1000,
        "liquidity_10k": lambda r: (r.major_quote_liquidity_usd or 0) >= 10000,
        "any_pool": lambda r: (r.pool_count or 0) >= 1,
    }
    want = {}
    for chain in chains:
        for cohort, keep in (("all_positives", lambda r: True), ("erc20_positives", lambda r: r.is_erc20)):
            members = [r for r in rows if r.blockchain == chain and keep(r)]
            for name, f in filters.items():
                hits = sum(f(r) for r in members)
                want[(chain, cohort, name)] = (hits, len(members),
                                               hits / len(members) if members else None)
    got = {(r.blockchain, r.cohort, r.filter_name): (r.hits, r.total, r.recall)
           for r in ev.cohort_recall(labelled).collect()}
    assert got == want


def test_filter_comparison_counts_each_named_queue(spark, root):
    comp = {(r.blockchain, r.filter_name): r for r in pe.filter_comparison(spark, root).collect()}
    queues = {"liquidity": pq.liquidity_filter, "tight": pu.tight_activity_candidates,
              "middle": pu.middle_activity_candidates, "broad": pu.broad_activity_candidates,
              "inflow_proxy": pu.inflow_proxy_filter}
    report = {(r.blockchain, r.feature): r for r in pe.filter_recall_report(spark, root).collect()}
    chains = {c for c, _ in report}
    assert set(comp) == {(c, n) for c in chains for n in queues}
    for name, query in queues.items():
        counts = {r.blockchain: r["count"] for r in query(spark, root).groupBy("blockchain").count().collect()}
        for chain in chains:
            row = comp[(chain, name)]
            assert row.candidates == counts.get(chain, 0), (chain, name)
            rep = report[(chain, row.predicate)]
            assert (row.positive_hits, row.positive_total) == (rep.positive_hits, rep.positive_total)


def test_recommendation_keeps_the_band_inclusive_and_breaks_ties(spark):
    rows = [("ethereum", "tight", "p1", 1, 2, 0.5, 30_000), ("ethereum", "middle", "p2", 1, 2, 0.5, 29_999),
            ("ethereum", "broad", "p3", 1, 2, 0.5, 100_000), ("ethereum", "liquidity", "p4", 1, 2, 0.5, 30_000),
            ("bnb", "tight", "p1", 1, 2, 0.9, 100_001), ("bnb", "middle", "p2", 0, 0, None, 50_000),
            ("polygon", "broad", "p3", 2, 2, 1.0, 10)]
    comp = spark.createDataFrame(rows, "blockchain string, filter_name string, predicate string, "
                                       "positive_hits bigint, positive_total bigint, recall double, "
                                       "candidates bigint")
    got = {tuple(r) for r in ev.recommend_filter(comp).collect()}
    assert got == {("ethereum", "liquidity", 0.5, 30_000), ("bnb", "middle", None, 50_000)}


def sketch_check(exact, approx, key_cols, count_col, exact_cols, bound_col):
    e = {tuple(r[k] for k in key_cols): r for r in exact.collect()}
    a = {tuple(r[k] for k in key_cols): r for r in approx.collect()}
    assert e.keys() == a.keys()
    close = 0
    for k, er in e.items():
        ar = a[k]
        for c in exact_cols:
            x, y = er[c], ar[c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9), (k, c)
        assert ar[count_col] <= ar[bound_col]
        if er[count_col] <= 1:
            assert ar[count_col] == er[count_col], k
        close += abs(ar[count_col] - er[count_col]) <= 0.1 * er[count_col]
    assert close >= 0.99 * len(e)


def test_sketched_callers_stay_within_the_allowed_error(spark, root):
    sketch_check(pf.tx_activity(spark, root), pf.tx_activity_approx(spark, root),
                 ["blockchain", "address"], "unique_callers", ["tx_count", "avg_gas"], "tx_count")


def test_sketched_tokens_stay_within_the_allowed_error(spark, root):
    sketch_check(pf.token_inflow(spark, root), pf.token_inflow_approx(spark, root),
                 ["blockchain", "address"], "distinct_tokens",
                 ["token_inflow_usd", "token_transfer_count"], "token_transfer_count")


def test_recall_by_month_adds_up_to_the_headline_recall(spark, root, labelled):
    by_month = ev.filter_recall_by_month(labelled, pl.label_set(spark, root)).collect()
    months = {r.incident_date.replace(day=1) if r.incident_date else None: None
              for r in pl.label_set(spark, root).collect()}
    totals, hits = {}, {}
    for r in by_month:
        assert r.incident_month in months
        assert r.recall is None or math.isclose(r.recall, r.hits / r.total)
        totals[(r.blockchain, r.filter_name)] = totals.get((r.blockchain, r.filter_name), 0) + r.total
        hits[(r.blockchain, r.filter_name)] = hits.get((r.blockchain, r.filter_name), 0) + r.hits
    comp = {(r.blockchain, r.filter_name): r for r in pe.filter_comparison(spark, root).collect()}
    assert set(comp) == set(totals)
    for key, row in comp.items():
        assert (hits[key], totals[key]) == (row.positive_hits, row.positive_total), key

"""Filter recall, recall at k, found positives and misses against brute-force counts."""

import math
import re

from pyspark.sql import functions as F

from chainsieve.operators import evaluation as ev
from chainsieve.operators import models as mdl
from chainsieve.plans import evaluation as pe
from chainsieve.plans import labels as pl
from chainsieve.plans import models as pm
from tests.rows import addr

LABELLED = ("blockchain string, address string, label int, is_verified boolean, is_erc20 boolean, "
            "was_traded boolean, bytecode_len bigint, tx_count bigint, unique_byte_pairs bigint, "
            "unique_callers bigint, avg_gas double, distinct_tokens bigint, "
            "token_transfer_count bigint, total_tvl_usd double, factory_count bigint, "
            "pool_count bigint, major_quote_liquidity_usd double")
FIELDS = [f.split()[0] for f in LABELLED.split(", ")]

# Report names of the single filters and the labelled column each one reads.
NAME_TO_COLUMN = {"bytecode_len": "bytecode_len", "tx_count": "tx_count",
                  "opcode_diversity": "unique_byte_pairs", "unique_callers": "unique_callers",
                  "avg_gas": "avg_gas", "distinct_tokens": "distinct_tokens",
                  "token_transfers": "token_transfer_count",
                  "total_transfer_in_usd": "total_tvl_usd",
                  "historical_dex_factories": "factory_count", "historical_dex_pools": "pool_count",
                  "historical_dex_liquidity": "major_quote_liquidity_usd"}


def threshold(text):
    mult = {"k": 1_000, "m": 1_000_000}
    return float(text[:-1]) * mult[text[-1]] if text[-1] in mult else float(text)


def passes(row, name):
    """Brute-force reading of a single filter name on one labelled row (NULL fails)."""
    if "=" not in name:
        return bool(row[name])
    feature, value = name.split(">=")
    v = row[NAME_TO_COLUMN[feature]]
    return v is not None and v >= threshold(value)


def brute_force_recall(rows, names):
    out = {}
    for chain in {r["blockchain"] for r in rows}:
        mine = [r for r in rows if r["blockchain"] == chain]
        pos = [r for r in mine if r["label"] == 1]
        for n in names:
            ph = sum(passes(r, n) for r in pos)
            uh = sum(passes(r, n) for r in mine)
            out[(chain, n)] = (ph, len(pos), ph / len(pos) if pos else None, uh, len(mine),
                               uh / len(mine))
    return out


def as_result(df):
    return {(r.blockchain, r.feature): (r.positive_hits, r.positive_total, r.recall,
                                        r.local_universe_hits, r.local_universe_total,
                                        r.local_pass_rate) for r in df.collect()}


def labelled_rows(spark, rows):
    full = [tuple(r.get(f) for f in FIELDS) for r in rows]
    return spark.createDataFrame(full, LABELLED)


def test_single_filters_count_nulls_as_failing_and_chains_without_positives(spark):
    rows = [
        dict(blockchain="ethereum", address=addr(1), label=1, is_verified=True, is_erc20=None,
             was_traded=True, bytecode_len=2000, tx_count=5, unique_byte_pairs=200,
             unique_callers=None, avg_gas=50_000.0, total_tvl_usd=999.99,
             major_quote_liquidity_usd=1000.0, pool_count=2),
        dict(blockchain="ethereum", address=addr(2), label=0, is_verified=False,
             bytecode_len=1999, tx_count=1000, unique_callers=100, total_tvl_usd=1_000_000.0),
        dict(blockchain="ethereum", address=addr(3), label=1),
        dict(blockchain="bnb", address=addr(4), label=0, is_verified=True, tx_count=20),
    ]
    rows = [{f: r.get(f) for f in FIELDS} for r in rows]
    got = as_result(ev.single_filter_recall(labelled_rows(spark, rows)))
    names = [n for n, _ in ev.single_filters()]
    assert len(names) == 38 and len(got) == 76
    assert got == brute_force_recall(rows, names)
    assert got[("bnb", "is_verified")][2] is None


def test_report_ranks_by_recall_then_queue_size_then_name(spark):
    rows = [dict(blockchain="ethereum", address=addr(i), label=int(i < 3), is_verified=True,
                 tx_count=i, unique_callers=10 - i, bytecode_len=3000) for i in range(8)]
    report = ev.filter_recall_report(labelled_rows(spark, rows)).collect()
    assert len(report) == 69
    order = sorted(report, key=lambda r: r.report_rank)
    assert [r.report_rank for r in order] == list(range(1, 70))
    keys = [(-(r.recall if r.recall is not None else -1), r.local_universe_hits, r.feature)
            for r in order]
    assert keys == sorted(keys)
    kinds = {r.feature: r.kind for r in report}
    assert kinds["is_verified"] == "single" and kinds["verified&tx>=5"] == "intersection"


def ranked_rows(spark, scores):
    df = spark.createDataFrame(scores, "blockchain string, address string, exploit_score double")
    return mdl.rank_by_score(df, k=None)


def test_recall_at_k_counts_unscored_and_repeated_labels_once(spark):
    scores = [("ethereum", addr(i), float(100 - i)) for i in range(10)]
    scores += [("ethereum", addr(50), None), ("bnb", addr(60), 1.0)]
    ranked = ranked_rows(spark, scores)
    labels = spark.createDataFrame(
        [("ethereum", addr(0)), ("ethereum", addr(0)), ("ethereum", addr(4)),
         ("ethereum", addr(50)), ("ethereum", addr(99)), ("bnb", addr(61))],
        "blockchain string, address string")
    got = {(r.blockchain, r.k): (r.hits, r.total, r.recall)
           for r in ev.recall_at_k(ranked, labels, (1, 5, 11)).collect()}
    assert got == {("ethereum", 1): (1, 4, 0.25), ("ethereum", 5): (2, 4, 0.5),
                   ("ethereum", 11): (3, 4, 0.75), ("bnb", 1): (0, 1, 0.0),
                   ("bnb", 5): (0, 1, 0.0), ("bnb", 11): (0, 1, 0.0)}
    found = {tuple(r) for r in ev.found_positives(ranked, labels, 5).collect()}
    assert found == {("ethereum", 1, addr(0)), ("ethereum", 5, addr(4))}


def test_false_negatives_rank_within_the_labelled_table(spark):
    rows = spark.createDataFrame(
        [("ethereum", addr(i), float(i), int(i % 3 == 0)) for i in range(10)]
        + [("ethereum", addr(20), None, 1)],
        "blockchain string, address string, exploit_score double, label int")
    got = {tuple(r) for r in ev.false_negatives(rows, cutoff=7).collect()}
    assert got == {("ethereum", 10, addr(0), 0.0, 1), ("ethereum", 11, addr(20), None, 1)}


def test_single_filter_recall_on_tables_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labelled = pl.labelled_universe(spark, root)
    rows = [r.asDict() for r in labelled.select(*FIELDS).collect()]
    got = as_result(ev.single_filter_recall(spark.createDataFrame(rows, LABELLED)))
    want = brute_force_recall(rows, [n for n, _ in ev.single_filters()])
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None and b is None) or math.isclose(a, b), key


def test_recall_at_k_agrees_with_found_positives_on_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    at_k = {(r.blockchain, r.k): r for r in pe.recall_at_k(spark, root).collect()}
    found = pe.found_positives(spark, root).groupBy("blockchain").count().collect()
    for r in found:
        assert at_k[(r.blockchain, 5000)].hits == r["count"]
    for chain in {c for c, _ in at_k}:
        hits = [at_k[(chain, k)].hits for k in (100, 500, 1000, 2000, 5000)]
        assert hits == sorted(hits)
    labels = pl.label_set(spark, root).groupBy("blockchain").count().collect()
    for r in labels:
        assert at_k[(r.blockchain, 100)].total == r["count"]


def test_found_positives_rank_is_the_queue_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    queue = pm.top_candidates(spark, root)
    found = pe.found_positives(spark, root)
    joined = found.join(queue.select("blockchain", "address", F.col("rank").alias("queue_rank")),
                        ["blockchain", "address"], "left")
    assert joined.where(F.col("queue_rank").isNull() | (F.col("queue_rank") != F.col("rank"))
                        ).count() == 0


def test_filter_names_read_as_thresholds():
    for name, _ in ev.single_filters():
        assert "=" not in name or re.fullmatch(r"[a-z_]+>=\d+[km]?", name), name

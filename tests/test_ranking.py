"""Constant features, long rankings and malformed text that ends in a line break."""

import pytest

from chainsieve.functions.columns import is_address
from chainsieve.operators.models import rank_by_score, standardize_features


@pytest.mark.parametrize("n, parts", [(98, 2), (147, 3), (196, 4)])
def test_constant_features_have_scale_one(spark, n, parts):
    rows = spark.createDataFrame([("ethereum", True, 21000.7, float(i)) for i in range(n)],
                                 "blockchain string, flag boolean, gas double, other double").repartition(parts)
    scale = {r["feature"]: r["scale"] for r in standardize_features(rows, ["flag", "gas", "other"]).collect()}
    assert scale["flag"] == scale["gas"] == 1.0 and scale["other"] > 1


def test_rank_over_a_thousand_with_ties_and_nulls(spark):
    rows = [(c, f"0x{i:040x}", None if i % 7 == 0 else float(i % 50)) for c in ("ethereum", "bnb") for i in range(3000)]
    got = rank_by_score(spark.createDataFrame(rows, "blockchain string, address string, exploit_score double"), k=1500)
    for chain in ("ethereum", "bnb"):
        want = sorted((r[1:] for r in rows if r[0] == chain), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:1500]
        found = got.where(got.blockchain == chain).orderBy("rank").collect()
        assert [(r["address"], r["exploit_score"]) for r in found] == want
        assert [r["rank"] for r in found] == list(range(1, 1501))


def test_address_with_line_break_is_malformed(spark):
    good = "0x" + "a" * 40
    df = spark.createDataFrame([(good,), (good + "\n",), (None,)], "address string")
    assert [r[0] for r in df.select(is_address("address")).collect()] == [True, False, False]

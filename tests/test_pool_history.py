"""Pool states found in single spans of blocks equal those found in the whole log."""

import random

import pytest

from chainsieve.operators import pool_history as ph
from chainsieve.plans import liquidity as pq
from tests.compare import assert_same, rows_of_spark
from tests.rows import addr, table, ts


def test_each_lookup_finds_the_last_update_in_its_span(spark, tmp_path):
    rng = random.Random(6)
    rows = [dict(pool=addr(rng.randrange(5)), blockchain=rng.choice(["bnb", "ethereum"]), block_number=rng.randrange(400), evt_index=i,
                 block_time=ts(2025, 1, 1), kind=rng.choice(["sync", "state"]), reserve0=str(i)) for i in range(120)]
    ph.write_pool_history(table(spark, "pool_updates", rows + rows[:20]), str(tmp_path), blocks=50)
    for chain, block in [("bnb", 0), ("bnb", 49), ("bnb", 50), ("ethereum", 137), ("ethereum", 399), ("bnb", 5000), ("other", 7)]:
        found = ph.updates_for(spark, str(tmp_path), spark.createDataFrame([(chain, block)], "blockchain string, block_number long"))
        last = lambda updates: {(r["pool"], r["kind"]): r["reserve0"] for r in sorted(
            (r for r in updates if r["blockchain"] == chain and r["block_number"] <= block), key=lambda r: (r["block_number"], r["evt_index"]))}
        got = found.collect()
        assert last(got) == last(rows), (chain, block)
        assert len(got) <= 10 + sum(r["blockchain"] == chain and r["block_number"] // 50 == block // 50 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_is_the_same_from_stored_spans(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    pq.run_pool_history(spark, root, str(tmp_path), blocks=500_000)
    want, got = pq.liquidity_profile(spark, root), pq.liquidity_profile(spark, root, str(tmp_path))
    columns = [c for c in want.columns if c != "pools"]
    assert_same(rows_of_spark(got, columns), rows_of_spark(want, columns))

"""Facts of the deployment window that several jobs share."""

import random

from chainsieve.plans import features as pf
from chainsieve.plans import universe as pu
from tests.compare import assert_same, rows_of_spark
from tests.rows import addr, h, table, ts
from tests.test_feature_store import made_up_events


def test_jobs_with_shared_facts_give_the_same_without_reading_events(spark, tmp_path):
    rows = made_up_events(random.Random(4))
    for name in ("transactions", "token_transfers", "traces"):
        rows[name] += [dict(r, to=None) for r in rows[name][:9]]
    rows["creations"] = [r for r in rows["creations"] if r["address"] != addr(3)]  # 3 is verified, but not deployed
    rows["source_registry"] = [r for r in rows["source_registry"] if r["address"] != addr(4)]
    rows["tokens"] = [dict(blockchain="bnb", contract_address=addr(i), name="t", symbol="t") for i in range(9)]
    rows["dex_trades"] = [dict(blockchain="bnb", tx_hash=h(i), block_time=ts(2025, 9, 2), token_bought_address=addr(i)) for i in range(2, 12)]
    root = str(tmp_path)
    for name, of in rows.items():
        table(spark, name, of).write.parquet(f"{root}/{name}.parquet")
    facts = pu.window_facts(spark, root)
    for job in (pu.universe_funnel, pf.window_features):
        want, got = job(spark, root), job(spark, root, facts=facts)
        expected = rows_of_spark(want, want.columns)
        assert len(expected) > 5
        assert_same(rows_of_spark(got, want.columns), expected)
        read = {path.split("/")[-2] for path in got.inputFiles()}
        assert not read & {"transactions.parquet", "token_transfers.parquet", "traces.parquet"}

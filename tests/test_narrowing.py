"""Events narrowed to a contract list that is too large to broadcast."""

import random

import pytest

from chainsieve.config import DEFAULT_NATIVE_PRICE_USD
from chainsieve.operators import features as feat
from chainsieve.operators import joins
from chainsieve.plans import features as pf
from chainsieve.plans import universe as pu
from tests.compare import assert_same, rows_of_spark
from tests.rows import addr, h, table, ts
from tests.test_feature_store import PRICES, TABLES, made_up_events


@pytest.fixture
def large_lists(monkeypatch):
    """Every list of more than 10 contracts counts as large."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)


def test_filter_keeps_every_event_of_the_contracts_and_few_others(spark):
    contracts = spark.range(20_000).selectExpr("if(id % 2 = 0, 'bnb', 'ethereum') as blockchain", "concat('0x', hex(id)) as address")
    events = spark.range(100_000).selectExpr("'bnb' as blockchain", "concat('0x', hex(id)) as to", "id")
    likely = joins.likely_sent_to(events, contracts, 20_000)
    assert likely.columns == events.columns
    assert likely.where("id < 20000 and id % 2 = 0").count() == 10_000
    assert likely.count() < 10_000 + 0.005 * 90_000
    plan = likely._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1  # only the filter is shuffled


def test_rows_equal_those_of_a_broadcast_list(spark, large_lists):
    rng = random.Random(5)
    rows = [dict(hash=h(i), blockchain=rng.choice(["bnb", "ethereum"]), block_number=i, block_time=ts(2021, 1, 1), gas_used=i,
                 value="0", success=True, **{"from": addr(rng.randrange(9)), "to": rng.choice([None, addr(rng.randrange(400))])})
            for i in range(3000)]
    tx = table(spark, "transactions", rows + rows[:50])
    contracts = spark.createDataFrame([("bnb", addr(i), "x") for i in range(0, 600, 3)] * 2, "blockchain string, address string, name string")
    want = {(r["blockchain"], r["to"]) for r in rows if r["blockchain"] == "bnb" and r["to"] and int(r["to"], 16) % 3 == 0}
    got = feat.tx_activity(tx, contracts=contracts)
    every = {(r.blockchain, r.address): r for r in feat.tx_activity(tx).collect()}
    assert {(r.blockchain, r.address): r for r in got.collect()} == {k: every[k] for k in want}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_do_not_depend_on_the_size_of_the_registry(spark, data_dir, monkeypatch, folder):
    root = f"{data_dir}/{folder}"
    jobs = [pu.tight_activity_candidates, pu.tight_activity_count_approx, pu.inflow_proxy_filter, pu.universe_funnel,
            pf.funded_contracts, lambda s, r: pf.window_features(s, r, DEFAULT_NATIVE_PRICE_USD)]
    small = [(df.columns, rows_of_spark(df, df.columns)) for df in (job(spark, root) for job in jobs)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for job, (columns, want) in zip(jobs, small):
        assert_same(rows_of_spark(job(spark, root), columns), want)


def test_funded_contracts_are_sent_to_every_table_they_narrow(spark):
    rows = made_up_events(random.Random(2))
    df = feat.window_features_from_tables(*(table(spark, n, rows[n]) for n in TABLES), PRICES)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    joins_by_list = [line for line in plan.splitlines() if "Join LeftSemi" in line]
    assert len(joins_by_list) == 3 and all("strategy=broadcast" in line for line in joins_by_list)

import random

import pytest
from pyspark.sql import functions as F

from chainsieve.operators import liquidity as liq
from chainsieve.operators.asof import asof_latest
from chainsieve.plans import liquidity as pq
from tests.rows import addr, table, ts


def _brute_asof(events, probes):
    out = {}
    for (k, pos, pid) in probes:
        best = None
        for (ek, epos, tie, val) in events:
            if ek == k and epos <= pos and (best is None or (epos, tie) > best[:2]):
                best = (epos, tie, val)
        out[pid] = best
    return out


def test_asof_matches_brute_force_on_both_paths(spark):
    rnd = random.Random(5)
    events = [(f"k{rnd.randint(0, 3)}", rnd.randint(0, 300), rnd.randint(0, 3), float(i))
              for i in range(400)]
    events = list({(k, p, t): (k, p, t, v) for k, p, t, v in events}.values())
    probes = [(f"k{rnd.randint(0, 4)}", rnd.randint(-5, 320), f"p{i}") for i in range(60)]
    ev = spark.createDataFrame(events, "k string, pos long, tie long, val double")
    pr = spark.createDataFrame(probes, "k string, at long, pid string")
    want = _brute_asof(events, probes)
    for limit in (10_000, 0):
        got = asof_latest(pr, ev, keys=["k"], probe_pos="at", event_pos="pos", payload=["val"],
                          probe_key=["pid"], tie="tie", bucket_width=37, broadcast_probes=limit)
        rows = {r.pid: (None if r.event is None else (r.event.pos, r.event.tie, r.event.val))
                for r in got.collect()}
        assert rows == want, f"path with broadcast limit {limit}"


def test_v3_value_example(spark):
    target, quote, pool = addr(1), addr(2), addr(3)
    pab = spark.createDataFrame([("ethereum", target, 100, pool, "3", quote, True)],
                                "blockchain string, address string, block_number long, pool string, "
                                "version string, quote_token string, token_is_0 boolean")
    updates = table(spark, "pool_updates", [
        dict(pool=pool, blockchain="ethereum", block_number=90, evt_index=1, block_time=ts(2024, 1, 1),
             kind="state", reserve0=str(10 * 10 ** 6), reserve1=str(60 * 10 ** 6), sqrt_price_x96=str(2 ** 97)),
        dict(pool=pool, blockchain="ethereum", block_number=101, evt_index=1, block_time=ts(2024, 1, 2),
             kind="state", reserve0="1", reserve1="1", sqrt_price_x96=str(2 ** 96))])
    tokens = table(spark, "tokens", [
        dict(contract_address=target, blockchain="ethereum", symbol="T", name="T", decimals=6),
        dict(contract_address=quote, blockchain="ethereum", symbol="S", name="S", decimals=6,
             quote_role="stable")])
    qprice = spark.createDataFrame([("ethereum", target, quote, 1.0)],
                                   "blockchain string, address string, quote_token string, quote_usd double")
    (row,) = liq.v3_value_at_block(pab, updates, tokens, qprice).collect()
    assert abs(row.liquidity_usd - 100.0) < 1e-9


def test_v2_value_is_symmetric_in_pool_sides(spark):
    target, quote, pool = addr(1), addr(2), addr(3)
    tokens = table(spark, "tokens", [
        dict(contract_address=target, blockchain="ethereum", symbol="T", name="T", decimals=18),
        dict(contract_address=quote, blockchain="ethereum", symbol="S", name="S", decimals=6,
             quote_role="stable")])
    qprice = spark.createDataFrame([("ethereum", target, quote, 1.0)],
                                   "blockchain string, address string, quote_token string, quote_usd double")
    values = []
    for target_is_0, r0, r1 in ((True, str(5 * 10 ** 18), str(7 * 10 ** 6)),
                                (False, str(7 * 10 ** 6), str(5 * 10 ** 18))):
        pab = spark.createDataFrame([("ethereum", target, 100, pool, "2", quote, target_is_0)],
                                    "blockchain string, address string, block_number long, pool string, "
                                    "version string, quote_token string, token_is_0 boolean")
        upd = table(spark, "pool_updates", [
            dict(pool=pool, blockchain="ethereum", block_number=100, evt_index=3, block_time=ts(2024, 1, 1),
                 kind="sync", reserve0=r0, reserve1=r1)])
        values.append(liq.v2_value_at_block(pab, upd, tokens, qprice).first().liquidity_usd)
    assert values[0] == values[1] == 14.0


def test_profile_splits_add_up(spark, data_dir):
    df = pq.liquidity_profile(spark, f"{data_dir}/sf0.1")
    for r in df.collect():
        total = r.major_quote_liquidity_usd
        assert abs(r.stable_quote_liquidity_usd + r.native_quote_liquidity_usd - total) <= 1e-6 * max(1, total)
        assert abs(r.v2_liquidity_usd + r.v3_liquidity_usd - total) <= 1e-6 * max(1, total)
        assert r.pool_count == len(r.pools)
        vals = [p.liquidity_usd for p in r.pools]
        assert vals == sorted(vals, reverse=True)


def test_quote_pool_plan_has_no_nested_loop_join(spark, data_dir):
    plan = pq.quote_pools(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_latest_reserves_excludes_the_cutoff(spark):
    pool = addr(3)
    upd = table(spark, "pool_updates", [
        dict(pool=pool, blockchain="ethereum", block_number=5, evt_index=1, block_time=ts(2025, 10, 3, 23),
             kind="sync", reserve0="1", reserve1="2"),
        dict(pool=pool, blockchain="ethereum", block_number=6, evt_index=0, block_time=ts(2025, 10, 4),
             kind="sync", reserve0="3", reserve1="4"),
        dict(pool=pool, blockchain="ethereum", block_number=5, evt_index=0, block_time=ts(2025, 10, 3, 23),
             kind="sync", reserve0="9", reserve1="9")])
    (row,) = liq.latest_reserves(upd, ts(2025, 10, 4)).collect()
    assert (row.block_number, row.evt_index, row.reserve0) == (5, 1, "1")
    assert liq.latest_reserves(upd.where(F.col("block_number") == 6), ts(2025, 10, 4)).count() == 0


def _rows_out_of_joins(df):
    """The most rows that any join of the executed plan gave out."""
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        plan = todo.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(plan.plan())
        children = plan.children()
        todo += [children.apply(i) for i in range(children.size())]
        if "Join" in name and plan.metrics().contains("numOutputRows"):
            found.append(plan.metrics().apply("numOutputRows").value())
    return max(found)


@pytest.mark.parametrize("limit", [10_000, 0])
def test_asof_joins_each_event_once(spark, limit):
    events = spark.range(300).selectExpr("'k' k", "id pos", "double(id) val")
    probes = spark.range(500).selectExpr("'k' k", "id at", "string(id) pid")
    got = asof_latest(probes, events, keys=["k"], probe_pos="at", event_pos="pos", payload=["val"],
                      probe_key=["pid"], bucket_width=64, broadcast_probes=limit)
    assert {r["at"]: r["event"]["val"] for r in got.collect()} == {i: min(i, 299) for i in range(500)}
    assert _rows_out_of_joins(got) <= 500

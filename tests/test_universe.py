from pyspark.sql import functions as F

from chainsieve.operators import features as feat
from chainsieve.operators import universe as uni
from chainsieve.plans import universe as pu
from tests.rows import addr, h, table, ts

A, B, C = addr(1), addr(2), addr(3)


def _creations(spark):
    return table(spark, "creations", [
        dict(address=A, blockchain="ethereum", tx_hash=h(1), block_number=1, block_time=ts(2020, 1, 1),
             code=bytearray(b"\x01" * 2500), creator=addr(9)),
        dict(address=A, blockchain="ethereum", tx_hash=h(2), block_number=5, block_time=ts(2021, 1, 1),
             code=bytearray(b"\x01" * 10), creator=addr(9)),
        dict(address=B, blockchain="ethereum", tx_hash=h(3), block_number=2, block_time=ts(2026, 4, 1),
             code=bytearray(b"\x01" * 3000), creator=addr(9)),
        dict(address=C, blockchain="bnb", tx_hash=h(4), block_number=2, block_time=ts(2022, 4, 1),
             code=bytearray(b""), creator=addr(9)),
        dict(address=C, blockchain="bnb", tx_hash=h(4), block_number=2, block_time=ts(2022, 4, 1),
             code=bytearray(b""), creator=addr(9)),
    ])


def test_deployed_keeps_window_start_and_drops_end(spark):
    rows = {tuple(r) for r in uni.deployed_contracts(_creations(spark)).collect()}
    assert rows == {("ethereum", A, 2500), ("ethereum", A, 10), ("bnb", C, 0)}


def test_tight_filter_uses_largest_code_and_counts_copies_once(spark):
    reg = table(spark, "source_registry", [
        dict(address=A, blockchain="ethereum", contract_name="x", compiler_version="v", verified_at=ts(2021, 1, 1)),
        dict(address=A, blockchain="ethereum", contract_name="x", compiler_version="v", verified_at=ts(2021, 1, 1)),
        dict(address=C, blockchain="ethereum", contract_name="y", compiler_version="v", verified_at=ts(2021, 1, 1)),
    ])
    txs = []
    for i in range(5):
        row = dict(hash=h(100 + i), blockchain="ethereum", block_number=10 + i, block_time=ts(2023, 1, 1),
                   **{"from": addr(50 + i), "to": A}, gas_used=21000, value="0", success=i != 0)
        txs += [row, row] if i == 0 else [row]
    tx = table(spark, "transactions", txs)
    vlen = uni.verified_contracts(uni.deployed_code_len(_creations(spark)), reg)
    act = feat.tx_activity(tx)
    tight = uni.tight_activity_filter(vlen, act).collect()
    assert [tuple(r) for r in tight] == [("ethereum", A, 2500, 5, 5)]
    # C is listed on the other chain only, so it is not verified
    assert vlen.where(F.col("address") == C).count() == 0
    assert uni.tight_activity_filter(vlen, act, min_callers=6).count() == 0


def test_filters_nest_on_real_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    keys = ["blockchain", "address"]
    tight = pu.tight_activity_candidates(spark, root).select(*keys)
    middle = pu.middle_activity_candidates(spark, root).select(*keys)
    broad = pu.broad_activity_candidates(spark, root).select(*keys)
    assert tight.subtract(middle).count() == 0
    assert middle.subtract(broad).count() == 0


def test_sketch_count_is_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = dict(pu.tight_activity_candidates(spark, root).groupBy("blockchain").count().collect())
    approx = dict(pu.tight_activity_count_approx(spark, root).collect())
    for chain, n in exact.items():
        assert abs(approx[chain] - n) <= 0.05 * n + 10


def test_funnel_has_all_predicates_per_chain(spark, data_dir):
    df = pu.universe_funnel(spark, f"{data_dir}/sf0.01")
    counts = {(r.blockchain, r.predicate): r.contracts for r in df.collect()}
    assert len(counts) == 2 * len(pu.FUNNEL_PREDICATES)
    for chain in ("ethereum", "bnb"):
        assert counts[(chain, "tight")] <= counts[(chain, "middle")] <= counts[(chain, "broad")]
        assert counts[(chain, "broad")] <= counts[(chain, "verified")] <= counts[(chain, "deployed")]

from pyspark.sql import functions as F

from chainsieve.config import ZERO_ADDRESS
from chainsieve.operators import features as feat
from tests.rows import addr, h, table, ts

A, B = addr(1), addr(2)
PRICES = {"ethereum": 2000.0, "bnb": 300.0}


def test_latest_deployment_wins_with_ties_by_length_then_diversity(spark):
    c = table(spark, "creations", [
        dict(address=A, blockchain="ethereum", tx_hash=h(1), block_number=7, block_time=ts(2021, 1, 1),
             code=bytearray(b"\x01\x02" * 100)),
        dict(address=A, blockchain="ethereum", tx_hash=h(2), block_number=7, block_time=ts(2021, 1, 1),
             code=bytearray(b"\x01\x02\x03\x04" * 50)),
        dict(address=A, blockchain="ethereum", tx_hash=h(3), block_number=3, block_time=ts(2020, 1, 1),
             code=bytearray(bytes(range(256)))),
        dict(address=B, blockchain="ethereum", tx_hash=h(4), block_number=3, block_time=ts(2020, 1, 1),
             code=bytearray(b"\x00" * 50)),
    ])
    got = {r.address: (r.bytecode_len, r.unique_byte_pairs) for r in feat.bytecode_features(c).collect()}
    assert got == {A: (200, 4), B: (50, 1)}
    floored = {r.address for r in feat.bytecode_features(c, min_len=100).collect()}
    assert floored == {A}


def test_token_inflow_drops_burns_zero_values_and_copies(spark):
    base = dict(blockchain="ethereum", block_number=1, block_time=ts(2022, 1, 1), amount_raw="1",
                contract_address=addr(7), **{"from": addr(8)})
    t = table(spark, "token_transfers", [
        dict(base, tx_hash=h(1), evt_index=0, to=A, amount_usd=600.0),
        dict(base, tx_hash=h(1), evt_index=0, to=A, amount_usd=600.0),
        dict(base, tx_hash=h(1), evt_index=1, to=A, amount_usd=0.0),
        dict(base, tx_hash=h(1), evt_index=2, to=A, amount_usd=None),
        dict(base, tx_hash=h(2), evt_index=0, to=A, amount_usd=401.0, contract_address=addr(6)),
        dict(base, tx_hash=h(3), evt_index=0, to=ZERO_ADDRESS, amount_usd=5.0),
    ])
    rows = [tuple(r) for r in feat.token_inflow(t).collect()]
    assert rows == [("ethereum", A, 1001.0, 2, 2)]


def test_native_inflow_counts_successful_positive_calls(spark):
    base = dict(blockchain="ethereum", block_number=1, block_time=ts(2022, 1, 1), call_type="call",
                **{"from": addr(8)}, to=A)
    t = table(spark, "traces", [
        dict(base, tx_hash=h(1), trace_address="0", value=str(10 ** 18), success=True),
        dict(base, tx_hash=h(1), trace_address="0", value=str(10 ** 18), success=True),
        dict(base, tx_hash=h(1), trace_address="1", value=str(2 ** 200), success=True),
        dict(base, tx_hash=h(2), trace_address="0", value=str(10 ** 18), success=False),
        dict(base, tx_hash=h(3), trace_address="0", value="0", success=True),
    ])
    (row,) = feat.native_inflow(t).collect()
    assert row.native_inflow == (1e18 + float(2 ** 200)) / 1e18


def _events(spark):
    tx = table(spark, "transactions", [
        dict(hash=h(i), blockchain="ethereum", block_number=b, block_time=ts(2021, 1, 1),
             **{"from": addr(20 + i), "to": A}, gas_used=100 * (i + 1), value="0", success=True)
        for i, b in enumerate([9, 10, 11])])
    tr = table(spark, "token_transfers", [
        dict(tx_hash=h(1), evt_index=0, blockchain="ethereum", block_number=10, block_time=ts(2021, 1, 1),
             contract_address=addr(7), **{"from": addr(8)}, to=A, amount_raw="1", amount_usd=50.0),
        dict(tx_hash=h(2), evt_index=0, blockchain="ethereum", block_number=11, block_time=ts(2021, 1, 1),
             contract_address=addr(7), **{"from": addr(8)}, to=A, amount_raw="1", amount_usd=70.0)])
    trc = table(spark, "traces", [
        dict(tx_hash=h(1), trace_address="0", blockchain="ethereum", block_number=10, block_time=ts(2021, 1, 1),
             **{"from": addr(8)}, to=A, value=str(10 ** 18), success=True, call_type="call")])
    cr = table(spark, "creations", [
        dict(address=A, blockchain="ethereum", tx_hash=h(50), block_number=1, block_time=ts(2020, 6, 1),
             code=bytearray(b"\x01\x02"))])
    return cr, tx, tr, trc


def test_point_in_time_counts_events_up_to_the_target_block(spark):
    cr, tx, tr, trc = _events(spark)
    targets = spark.createDataFrame([("ethereum", A, 10), ("bnb", B, 5)],
                                    "blockchain string, address string, block_number long")
    got = {r.address: r for r in feat.point_in_time_features(targets, cr, tx, tr, trc, PRICES).collect()}
    a = got[A]
    assert (a.tx_count, a.unique_callers, a.avg_gas) == (2, 2, 150.0)
    assert (a.token_transfer_count, a.distinct_tokens) == (1, 1)
    assert a.total_tvl_usd == 50.0 + 1.0 * 2000.0
    assert (a.bytecode_len, a.unique_byte_pairs, a.block_number) == (2, 2, 10)
    b = got[B]
    assert (b.tx_count, b.bytecode_len, b.total_tvl_usd, b.log_tvl) == (0, 0, 0.0, 0.0)


def test_negative_sample_is_first_n_by_address_without_labels(spark):
    rows = [("ethereum", addr(i)) for i in range(10)] + [("bnb", addr(i)) for i in range(3)]
    feats = spark.createDataFrame(rows, "blockchain string, address string")
    excl = spark.createDataFrame([("ethereum", addr(0)), (None, None), ("bnb", addr(9))],
                                 "blockchain string, address string")
    got = feat.negative_sample(feats, excl, n=4).orderBy("blockchain", "address").collect()
    assert [(r.blockchain, r.address) for r in got] == (
        [("bnb", addr(i)) for i in range(3)] + [("ethereum", addr(i)) for i in range(1, 5)])

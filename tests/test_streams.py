"""Streams: after a stop and restart, with late and repeated rows, they equal the batch result."""

import itertools

import pyarrow.parquet as pq

from chainsieve.operators import features as feat
from chainsieve.streaming import streams as st
from tests.rows import addr, h, table, ts

A, B, C = addr(1), addr(2), addr(3)


def write_file(spark, folder, name, table_name, rows):
    pq.write_table(table(spark, table_name, rows).toArrow(), f"{folder}/{name}.parquet")


def tx(i, to, sender, block, gas=100, when=None):
    return dict(hash=h(i), blockchain="ethereum", block_number=block,
                block_time=when or ts(2021, 1, 1), to=to, gas_used=gas, success=True,
                value="0", **{"from": sender})


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_activity_survives_restart_and_counts_repeats_once(spark, tmp_path):
    src, state = tmp_path / "src", str(tmp_path / "state")
    src.mkdir()
    first = [tx(1, A, B, 10, 100), tx(2, A, C, 11, 300), tx(3, B, A, 12)]
    later = [tx(1, A, B, 10, 100),                                   # repeated from the first file
             tx(4, A, B, 5, 200, when=ts(2020, 1, 1)),               # late, at the window start
             tx(5, A, C, 13, 50, when=ts(2026, 4, 1)),               # at the window end: out
             tx(6, None, C, 14), tx(7, C, B, 15, None)]
    write_file(spark, src, "f1", "transactions", first)
    st.activity_stream(spark, str(src), state, max_files_per_trigger=1)
    write_file(spark, src, "f2", "transactions", later)
    write_file(spark, src, "f3", "transactions", [tx(2, A, C, 11, 300)])
    got = as_set(st.activity_stream(spark, str(src), state, max_files_per_trigger=1))
    want = as_set(feat.tx_activity(table(spark, "transactions", first + later)))
    assert got == want
    assert ("ethereum", A, 3, 2, 200.0) in got
    again = as_set(st.activity_stream(spark, str(src), state))
    assert again == want


def update(pool, block, idx, kind="sync", r0="1", r1="2"):
    return dict(pool=pool, blockchain="ethereum", block_number=block, evt_index=idx,
                block_time=ts(2025, 1, 1), kind=kind, reserve0=r0, reserve1=r1,
                sqrt_price_x96=None)


def test_late_pool_updates_never_overwrite_newer_state(spark, tmp_path):
    src, state = tmp_path / "src", str(tmp_path / "state")
    src.mkdir()
    write_file(spark, src, "f1", "pool_updates", [update(A, 10, 2, r0="new"), update(B, 3, 0)])
    st.latest_reserves_stream(spark, str(src), state)
    write_file(spark, src, "f2", "pool_updates",
               [update(A, 10, 1, r0="late"), update(A, 9, 9, r0="older"), update(A, 10, 2, r0="new"),
                update(B, 3, 1, kind="mint", r0="b")])
    got = {(r.pool, r.block_number, r.evt_index, r.reserve0)
           for r in st.latest_reserves_stream(spark, str(src), state).collect()}
    assert got == {(A, 10, 2, "new"), (B, 3, 1, "b")}


def brute_force_alert(rows, min_tx=5, min_callers=5):
    """Smallest block at which a contract has min_tx distinct hashes from min_callers senders."""
    unique = {r["hash"]: r for r in rows}.values()
    out = {}
    for to in {r["to"] for r in unique}:
        mine = [r for r in unique if r["to"] == to]
        for b in sorted({r["block_number"] for r in mine}):
            upto = [r for r in mine if r["block_number"] <= b]
            if len(upto) >= min_tx and len({r["from"] for r in upto}) >= min_callers:
                out[to] = b
                break
    return out


def test_alerts_fire_once_at_the_first_qualifying_block_in_any_arrival_order(spark, tmp_path):
    senders = [addr(100 + i) for i in range(6)]
    rows = [tx(i, A, senders[i % 3], 10 + i) for i in range(6)]          # many tx, 3 senders
    rows += [tx(10 + i, A, senders[3 + i % 3], 30 + i) for i in range(3)]  # senders 4-6 later
    rows += [tx(20 + i, B, senders[i], 50 + 2 * i) for i in range(5)]      # exactly five and five
    rows += [tx(30 + i, C, senders[0], 5 + i) for i in range(9)]           # one sender only
    eligible = spark.createDataFrame([("ethereum", A), ("ethereum", B), ("ethereum", C)],
                                     "blockchain string, address string")
    want = brute_force_alert(rows)
    assert want == {A: 31, B: 58}
    for n, order in enumerate([rows, list(reversed(rows))]):
        src, state = tmp_path / f"src{n}", str(tmp_path / f"state{n}")
        src.mkdir()
        chunks = [order[i::3] for i in range(3)]
        for i, chunk in enumerate(itertools.chain(chunks, [chunks[0]])):
            write_file(spark, src, f"f{i}", "transactions", chunk)
            got = st.candidate_alerts_stream(spark, str(src), state, eligible)
        assert {(r.address, r.alert_block) for r in got.collect()} == set(want.items())

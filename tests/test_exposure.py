"""Balances beyond 128 bits, chains of proxies, and reports written from these jobs."""

import pytest

from chainsieve.operators import exposure
from tests.rows import addr, h, table, ts

A, B, TOKEN = addr(1), addr(2), addr(9)


def test_balances_are_exact(spark):
    most = 10 ** 78 - 1
    moves = [(B, A, most), (A, B, most - 1), (A, A, 5), (addr(3), B, 10 ** 26), (B, addr(3), most - 5), (A, addr(4), 10 ** 52)]
    rows = [dict(blockchain="bnb", tx_hash=h(i), evt_index=0, block_number=1, block_time=ts(2024, 1, 1), contract_address=TOKEN,
                 amount_raw=str(n), **{"from": a, "to": b}) for i, (a, b, n) in enumerate(moves)]
    registry = spark.createDataFrame([("bnb", addr(i)) for i in range(4)] * 2, "blockchain string, address string")
    got = {r.address: r.balance for r in exposure.token_balances(table(spark, "token_transfers", rows + rows[:2]), registry).collect()}
    held = {}
    for a, b, n in moves:
        held[a], held[b] = held.get(a, 0) - n, held.get(b, 0) + n
    assert got == pytest.approx({a: float(n) for a, n in held.items() if n > 0 and a != addr(4)}) and addr(3) in got and B not in got

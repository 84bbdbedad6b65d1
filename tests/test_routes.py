"""Prices through chains of pools, compared with a search in plain Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from chainsieve.plans import liquidity as pl
from chainsieve.plans import universe as pu


def brute_force(root, candidates):
    read = lambda name: pq.read_table(f"{root}/{name}.parquet").to_pylist()
    end, day = dt.datetime(2025, 10, 4), dt.datetime(2025, 10, 3)
    plain = lambda t: t.replace(tzinfo=None)
    tokens = {(r["blockchain"], r["contract_address"]): r for r in read("tokens")}
    price = {k: r["price"] for r in read("token_prices") if plain(r["timestamp"]) == day
             and tokens.get(k := (r["blockchain"], r["contract_address"]), {}).get("quote_role")}
    last = {}
    for r in read("pool_updates"):
        key = r["blockchain"], r["pool"]
        if plain(r["block_time"]) < end and (key not in last or (r["block_number"], r["evt_index"]) > (last[key]["block_number"], last[key]["evt_index"])):
            last[key] = r
    sides = []
    for (chain, pool), r in {(r["blockchain"], r["pool"]): r for r in read("dex_pools")}.items():
        s, ends = last.get((chain, pool)), [(chain, r["token0"]), (chain, r["token1"])]
        if not s or any(tokens.get(k, {}).get("decimals") is None for k in ends):
            continue
        raw = [int(s["reserve0"]), int(s["reserve1"])]
        rate = (int(s["sqrt_price_x96"] or 0) / 2 ** 96) ** 2 if r["version"] == "3" else raw[0] and raw[1] / raw[0]
        if all(raw) and rate:
            unit = [10.0 ** tokens[k]["decimals"] for k in ends]
            whole, rate = [raw[i] / unit[i] for i in (0, 1)], rate * unit[0] / unit[1]
            sides += [(pool, ends[0], ends[1], whole[0], whole[1], rate), (pool, ends[1], ends[0], whole[1], whole[0], 1 / rate)]
    hops, n = dict.fromkeys(price, 0), 0
    while True:
        n, best = n + 1, {}
        for pool, token, other, _, held, factor in sides:
            if token not in price and other in price:
                best[token] = min(best.get(token, (1,)), (-held * price[other], pool, factor * price[other]))
        if not best:
            break
        price |= {t: b[2] for t, b in best.items()}
        hops |= dict.fromkeys(best, n)
    return {t: (n, price[t], sum(a * price[t] + b * price[o] for _, s, o, a, b, _ in sides if s == t), t in candidates)
            for t, n in hops.items() if n}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routes_equal_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = brute_force(root, {tuple(r)[:2] for r in pu.candidate_tokens(spark, root).select("blockchain", "address").collect()})
    got = {tuple(r)[:2]: tuple(r)[2:] for r in pl.routed_liquidity(spark, root).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == (n, pytest.approx(p), pytest.approx(usd), own) for k, (n, p, usd, own) in want.items())

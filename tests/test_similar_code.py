"""Similar bytecode against brute force, on made-up codes with copies, variants and odd sizes."""

import random
from itertools import combinations

import numpy as np
import pytest

from chainsieve.operators import code_similarity as sim
from tests.rows import addr, table, ts


def resemblance(a, b):
    x, y = ({c[i:i + 4] for i in range(len(c) - 3)} for c in (a, b))
    return len(x & y) / len(x | y) if x and y else 0.0


@pytest.fixture(scope="module")
def codes():
    rng = random.Random(8)
    found = [b"", b"abc", b"abcd", b"abcd"]
    for _ in range(12):
        code = bytearray(rng.randbytes(600))
        for _ in range(6):  # each version changes the one before it, so the first and last differ more
            found.append(bytes(code))
            at = rng.randrange(540)
            code[at:at + 25] = rng.randbytes(25)
    return found


def creations(spark, codes):
    rows = [{"address": addr(i), "blockchain": ("bnb", "ethereum")[i % 2], "creator": addr(0), "tx_hash": str(i),
             "block_number": 5, "block_time": ts(2022, 1, 1), "code": c} for i, c in enumerate(codes)]
    old = {**rows[9], "block_number": 4, "tx_hash": "old", "code": codes[40]}
    return table(spark, "creations", rows + [rows[7], old])


@pytest.mark.parametrize("slice_bytes", [sim.SLICE_BYTES, 1000])
def test_matches_equal_brute_force(spark, codes, monkeypatch, slice_bytes):
    monkeypatch.setattr(sim, "SLICE_BYTES", slice_bytes)
    known = [1, 2, 6, 20, 40, 41]
    targets = spark.createDataFrame([(("bnb", "ethereum")[i % 2], addr(i)) for i in known] + [("bnb", addr(999))],
                                    "blockchain string, address string")
    got = {int(r["address"], 16): r for r in sim.code_matches(creations(spark, codes), targets).collect()}
    best = {i: max(resemblance(c, codes[k]) for k in known) for i, c in enumerate(codes) if i not in known}
    assert {i: r["similarity"] for i, r in got.items()} == {i: s for i, s in best.items() if s >= 0.8}
    assert all(resemblance(codes[i], codes[int(r["target_address"], 16)]) == r["similarity"] for i, r in got.items())


def test_near_copies_share_the_lists_of_their_common_code(spark):
    rng = random.Random(4)
    common = rng.randbytes(2000)
    copies = [common + rng.randbytes(20) for _ in range(50)]
    held = spark.createDataFrame([(int.from_bytes(c[i:i + 4], "big", signed=True), n)
                                  for n, c in enumerate(copies) for i in range(len(c) - 3)], "sequence int, owner long").distinct()
    lists, holders = (df.toArrow() for df in sim.holder_lists(held))
    assert len(holders) < 200  # one list of all copies and one or more for each copy's own end
    index = sim.CodeIndex(lists, holders, np.arange(50))
    for n, code in enumerate(copies):
        assert index.best(code, 0.8) == (n, 1.0)
    changed = copies[7][:1000] + rng.randbytes(30) + copies[7][1030:]
    assert index.best(changed, 0.8) == (7, resemblance(changed, copies[7]))


@pytest.mark.parametrize("block", [sim.BLOCK, 2])
def test_groups_equal_brute_force(spark, codes, monkeypatch, block):
    monkeypatch.setattr(sim, "BLOCK", block)
    made = creations(spark, codes)
    names = [f"{('bnb', 'ethereum')[i % 2]}:{addr(i)}" for i in range(len(codes))]
    least = list(names)
    near = [(a, b) for a, b in combinations(range(len(codes)), 2) if resemblance(codes[a], codes[b]) >= 0.8]
    for _ in codes:
        for a, b in near:
            least[a] = least[b] = min(least[a], least[b])
    got = sim.code_groups(sim.latest_code(made, made.select("blockchain", "address").distinct())).collect()
    assert {f"{r['blockchain']}:{r['address']}": r["group_id"] for r in got} == dict(zip(names, least))


def test_no_contracts(spark):
    none = table(spark, "creations", [])
    keys = none.select("blockchain", "address")
    assert sim.code_matches(none, keys).count() == 0 and sim.code_groups(sim.latest_code(none, keys)).count() == 0

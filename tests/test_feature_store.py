"""Feature tables merged from batches equal those worked out from all events at once."""

import random

from chainsieve.operators import features as feat
from chainsieve.streaming.incremental import FeatureStore
from tests.compare import assert_same, rows_of_spark
from tests.rows import addr, h, table, ts

PRICES = {"ethereum": 2000.0, "bnb": 300.0}
TABLES = ["creations", "source_registry", "transactions", "token_transfers", "traces"]


def made_up_events(rng):
    """Events of 12 contracts in three months, many of them repeated, some outside the window."""
    contract = lambda: dict(blockchain=rng.choice(["ethereum", "bnb"]), to=addr(rng.randrange(12)))
    when = lambda: rng.choice([ts(2019, 12, 31), ts(2021, 1, 1), ts(2021, 2, 3), ts(2021, 3, 5), ts(2026, 4, 1)])
    base = lambda i: dict(contract(), block_number=i, block_time=when(), **{"from": addr(50 + rng.randrange(5))})
    rows = {
        "transactions": [dict(base(i), hash=h(i), gas_used=rng.randrange(99), value="0", success=True) for i in range(150)],
        "token_transfers": [dict(base(i), tx_hash=h(i // 2), evt_index=i % 2, contract_address=addr(80 + i % 4), amount_raw="1",
                                 amount_usd=rng.choice([None, 0.0, 999.5, 4000.0])) for i in range(400)],
        "traces": [dict(base(i), tx_hash=h(i // 2), trace_address=str(i % 2), value=rng.choice(["0", str(10 ** 18), "x"]),
                        success=i % 7 > 0, call_type="call") for i in range(90)],
        "creations": [dict(blockchain=c["blockchain"], address=c["to"], tx_hash=h(i), block_number=rng.randrange(9), creator=addr(9),
                           block_time=ts(2021, 1, 1), code=bytearray(rng.randbytes(rng.choice([50, 101, 300, 400]))))
                      for i, c in enumerate(contract() for _ in range(30))],
        "source_registry": [dict(blockchain=c["blockchain"], address=c["to"], contract_name="x", compiler_version="v",
                                 verified_at=ts(2021, 1, 1)) for c in (contract() for _ in range(40))],
    }
    for name in ("transactions", "token_transfers", "traces"):
        rows[name] += rng.choices(rows[name], k=60)
        rng.shuffle(rows[name])
    return rows


def test_any_split_gives_the_features_of_all_events(spark, tmp_path):
    rng = random.Random(8)
    rows = made_up_events(rng)
    whole = feat.window_features_from_tables(*(table(spark, n, rows[n]) for n in TABLES), PRICES)
    want = rows_of_spark(whole, whole.columns)
    assert len(want) > 5
    store = FeatureStore(spark, str(tmp_path), PRICES, fold_every=2)
    late = {"token_transfers": table(spark, "token_transfers", rows["token_transfers"][2::4])}
    for number in range(4):
        batch = {n: table(spark, n, rows[n][number::4]) for n in TABLES}
        del batch["token_transfers" if number == 2 else "source_registry"]
        if number == 3:
            batch["source_registry"] = table(spark, "source_registry", rows["source_registry"])
        store.merge_batch(batch, number)
    store.merge_batch(late, 4)
    assert_same(rows_of_spark(store.current(), whole.columns), want)
    store.merge_batch(late, 4)
    assert_same(rows_of_spark(store.current(), whole.columns), want)
    store.merge_batch({}, 5)
    assert_same(rows_of_spark(FeatureStore(spark, str(tmp_path), PRICES).current(), whole.columns), want)
    kept = {p.name for p in (tmp_path / "features" / "data").iterdir()}
    assert kept == {"v=4", "v=5"}


def test_a_batch_reads_earlier_events_of_its_own_months_only(spark, tmp_path):
    tx = lambda i, month: dict(hash=h(i), blockchain="bnb", block_number=i, block_time=ts(2021, month, 1), gas_used=1, value="0",
                               success=True, **{"from": addr(1), "to": addr(2)})
    store = FeatureStore(spark, str(tmp_path), PRICES)
    store.merge_batch({"transactions": table(spark, "transactions", [tx(1, 1), tx(2, 2)])}, 0)
    for path in (tmp_path / "events" / "batch=0" / "month=2021-01").glob("*.parquet"):
        path.write_bytes(b"made unreadable for this test")
    new = store.new_events({"transactions": table(spark, "transactions", [tx(2, 2), tx(3, 2), tx(3, 2)])}, 1)
    assert [r["id"] for r in new.collect()] == [h(3)]


def test_each_row_of_a_batch_is_read_once(spark, tmp_path):
    rows, read = made_up_events(random.Random(3)), spark.sparkContext.accumulator(0)

    def counted(name, part):
        df = table(spark, name, part)
        return spark.createDataFrame(df.rdd.map(lambda r: read.add(1) or r), df.schema)

    store = FeatureStore(spark, str(tmp_path), PRICES)
    store.merge_batch({n: table(spark, n, rows[n][::2]) for n in TABLES}, 0)
    store.merge_batch({n: counted(n, rows[n][1::2]) for n in TABLES}, 1)
    assert read.value == sum(len(rows[n][1::2]) for n in TABLES)

"""Activity kept by month answers any run of months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainsieve.config import Window
from chainsieve.operators import features as feat
from chainsieve.operators import monthly
from chainsieve.plans import history
from chainsieve.sources.tables import Tables
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.rows import addr, h, table, ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queue_history_equals_exact_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = history.queue_history(spark, root)
    assert_same(rows_of_spark(got, got.columns), rows_of_duck(duck(root), history.QUEUE_HISTORY_SQL, got.columns))


def test_merged_months_are_close_to_exact_counts(spark, data_dir):
    tx = Tables(spark, f"{data_dir}/sf0.1").transactions
    exact = {(r.blockchain, r.address): r for r in feat.tx_activity(
        tx, Window(ts(2022, 3, 1), ts(2025, 7, 1))).collect()}
    months = monthly.monthly_activity(tx).where("month >= '2022-03-01' and month < '2025-07-01'")
    got = {(r.blockchain, r.address): r for r in monthly.merge_months(months, "blockchain", "address").collect()}
    assert got.keys() == exact.keys()
    far = 0
    for key, r in exact.items():
        assert got[key].tx_count == r.tx_count and got[key].avg_gas == pytest.approx(r.avg_gas)
        assert got[key].unique_callers <= r.tx_count
        far += abs(got[key].unique_callers - r.unique_callers) > 0.1 * r.unique_callers
    assert far <= 0.01 * len(exact) and max(r.unique_callers for r in exact.values()) > 500


def test_later_months_are_replaced_alone(spark, tmp_path):
    tx = lambda i, month: dict(hash=h(i), blockchain="bnb", block_number=i, block_time=ts(2021, month, 3), gas_used=i, value="0",
                               success=True, **{"from": addr(i), "to": addr(1)})
    out, counts = str(tmp_path / "months"), []
    for run, (rows, since) in enumerate([([tx(1, 1), tx(2, 2), tx(2, 2)], None), ([tx(3, 1), tx(2, 2), tx(4, 2), tx(5, 3)], dt.date(2021, 2, 1))]):
        table(spark, "transactions", rows).write.parquet(str(tmp_path / f"{run}" / "transactions.parquet"))
        written = history.write_monthly_activity(spark, str(tmp_path / f"{run}"), out, since)
        counts.append({r.month.month: r.tx_count for r in written.select(F.col("month").cast("date"), "tx_count").collect()})
    assert counts == [{1: 1, 2: 1}, {1: 1, 2: 2, 3: 1}]
    with pytest.raises(ValueError):
        history.write_monthly_activity(spark, str(tmp_path / "0"), out, dt.date(2021, 2, 2))

"""The back-test reads nothing dated after its cut, except to say what happened later."""

from pyspark.sql import functions as F

from chainsieve.plans import backtest
from chainsieve.sources.tables import read_table

DATES = {"creations": "block_time", "source_registry": "verified_at", "transactions": "block_time", "traces": "block_time",
         "token_transfers": "block_time", "dex_trades": "block_time", "incidents": "incident_date"}


def test_later_rows_change_no_score(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    for name, date in DATES.items():
        read_table(spark, root, name).where(F.col(date) < F.lit(backtest.CUT)).write.parquet(f"{tmp_path}/{name}.parquet")
    whole = backtest.later_exploit_backtest(spark, root, f"{tmp_path}/out").toPandas().set_index(["blockchain", "address"])
    past = backtest.later_exploit_backtest(spark, str(tmp_path)).toPandas().set_index(["blockchain", "address"])
    assert whole.index.is_unique and set(whole.index) == set(past.index)
    assert (whole["score"] - past["score"].reindex(whole.index)).abs().max() < 1e-6
    assert set(whole["exploited"]) == {"before", "after", "never"} and set(past["exploited"]) == {"before", "never"}
    for _, own in whole.groupby("blockchain"):
        assert own.groupby(own["exploited"] == "before")["score"].median().is_monotonic_increasing
    report = spark.read.json(f"{tmp_path}/out/recall").toPandas()
    assert report["recall"].between(0, 1).all() and sorted(set(report["k"])) == [100, 500, 1000, 2000, 5000]
    assert spark.read.json(f"{tmp_path}/out/model").where("trained_until like '2024-01-01%'").count() == 2


def test_no_earlier_exploit_gives_no_scores(spark, data_dir):
    rows = backtest.later_exploit_backtest(spark, f"{data_dir}/odd").collect()
    assert rows and all(r["score"] is None for r in rows)

"""Written curated tables hold what the summary counts."""

from chainsieve.plans.curation import run_curate_event_tables


def test_curated_and_quarantined_rows_are_written(spark, data_dir, tmp_path):
    stats = run_curate_event_tables(spark, f"{data_dir}/odd", str(tmp_path)).collect()
    for r in stats:
        curated = spark.read.parquet(f"{tmp_path}/curated/{r['table_name']}")
        assert curated.count() == r["rows_kept"] and {"blockchain", "month"} <= set(curated.columns)
        assert spark.read.parquet(f"{tmp_path}/quarantine/{r['table_name']}").count() == r["rows_malformed"]

"""How the review queue developed, from stored monthly activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.config import DEPLOYMENT_WINDOW, MIN_CODE_LEN
from chainsieve.functions.columns import day_start, in_window
from chainsieve.operators import monthly
from chainsieve.operators.joins import KEYS
from chainsieve.operators.universe import code_length
from chainsieve.session import materialize, scratch_folder
from chainsieve.sources.tables import Tables


def write_monthly_activity(spark: SparkSession, root: str, out: str, since: dt.date | None = None) -> DataFrame:
    """Write each recipient's activity by month to ``out``, one folder for each month.

    With ``since``, the first day of a month, only transactions from then on are
    read, and only the months in which there are any are replaced.
    """
    tx = Tables(spark, root).transactions
    if since is not None:
        if since.day != 1:
            raise ValueError(f"{since} doesn't begin a month")
        tx = tx.where(F.col("block_time") >= day_start(since))
    (monthly.monthly_activity(tx).hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if since is None else "dynamic").partitionBy("month").parquet(out))
    return spark.read.parquet(out)


def queue_history(spark: SparkSession, root: str, activity: str | None = None) -> DataFrame:
    """Size of the tight review queue at the start of each month, if only the last year's activity counts.

    ``activity`` names a folder of ``write_monthly_activity``; without it, one is
    written to the shared work folder first. A contract counts once it is deployed with
    enough code and its source is listed.
    """
    t = Tables(spark, root)
    months = (write_monthly_activity(spark, root, scratch_folder(spark, "monthly-activity")) if activity is None
              else spark.read.parquet(activity))
    deployed = (t.creations.where(in_window("block_time", DEPLOYMENT_WINDOW) & (code_length() >= MIN_CODE_LEN))
                .groupBy(*KEYS).agg(F.min("block_time").alias("deployed_at")))
    listed = t.source_registry.groupBy(*KEYS).agg(F.min("verified_at").alias("listed_at"))
    ready = materialize(deployed.join(listed, KEYS).select(*KEYS, F.greatest("deployed_at", "listed_at").alias("ready_at")))
    first = DEPLOYMENT_WINDOW.start.date()
    own = months.where(F.col("month") >= F.lit(first)).join(ready.select(*KEYS), KEYS, "left_semi")
    return monthly.queue_history(own, ready, str(DEPLOYMENT_WINDOW.end.date()))


QUEUE_HISTORY_SQL = """
WITH ready AS (
  SELECT c.blockchain, c.address, greatest(min(c.block_time), min(r.verified_at)) AS ready_at
  FROM creations c JOIN source_registry r ON r.blockchain = c.blockchain AND r.address = c.address
  WHERE c.block_time >= '2020-01-01' AND c.block_time < '2026-04-01' AND octet_length(c.code) >= 2000
  GROUP BY 1, 2),
active AS (
  SELECT t.blockchain, t."to" AS address, d.queue_date::DATE AS queue_date
  FROM transactions t JOIN generate_series(DATE '2020-02-01', DATE '2026-04-01', INTERVAL 1 MONTH) d(queue_date)
    ON t.block_time < d.queue_date AND t.block_time >= d.queue_date - INTERVAL 12 MONTH
  WHERE t.block_time >= '2020-01-01'
  GROUP BY 1, 2, 3 HAVING count(DISTINCT t.hash) >= 5 AND count(DISTINCT t."from") >= 5)
SELECT a.blockchain, a.queue_date, count(*) AS candidates
FROM active a JOIN ready r ON r.blockchain = a.blockchain AND r.address = a.address AND r.ready_at < a.queue_date
GROUP BY 1, 2"""

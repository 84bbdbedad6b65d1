"""Streaming maintenance of activity, inflow, pool state and candidate alerts.

Each stream is a ``readStream`` of an event table with its declared schema
and the batch filters of the matching batch query. Counts live in the state
store (RocksDB, see ``session.build_session``): a ``dropDuplicates`` on the
natural key with no watermark, since a repeated or late row may arrive at
any time, then a streaming aggregation in update mode. Each micro-batch
emits only the keys it changed, with their full new values, and
``foreachBatch`` appends them to a log. A micro-batch therefore costs what it
changed, not the size of the table. At the end of a run the changed keys are
upserted into the stored result table and the log is folded (``MergedLog``). Counts are kept per recipient and member
(caller or token), so sums and exact distinct counts come from one query and
always cover the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from chainsieve.config import (
    DEPLOYMENT_WINDOW,
    MIN_CALLERS,
    MIN_CODE_LEN,
    MIN_TX,
    ZERO_ADDRESS,
)
from chainsieve.functions.columns import in_window
from chainsieve.operators import universe as uni
from chainsieve.operators.joins import KEYS, broadcast_if_small
from chainsieve.session import materialize
from chainsieve.sources.schemas import NATURAL_KEYS, SCHEMAS
from chainsieve.streaming.state import BatchLog, MergedLog, VersionedTable, upsert


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` under ``path`` (a folder, or a glob of files)."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def run_stream(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Start ``df`` into ``foreachBatch(handler)``; with ``available_now`` run to the end."""
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


# ------------------------------------------------------------ keyed counts

def newest_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps each key's row of the last batch that wrote it."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*keys, "batch")]
        last = F.max(F.struct("batch", *others)).alias("last")
        return rows.groupBy(*keys).agg(last).select(*keys, *(F.col("last")[c].alias(c) for c in (*others, "batch")))
    return merge


def run_upserts(df: DataFrame, log: MergedLog, checkpoint: str, table: VersionedTable, keys: list[str],
                work_out: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run an aggregating stream in update mode to the end of the available files; returns ``table``.

    Each micro-batch appends its changed rows to ``log``; one replayed after a
    stop replaces what it wrote. At the end ``table`` is brought up to date:
    ``work_out`` turns the merged rows of the changed ``keys`` into theirs. Then the
    log is folded, so the next run reads new batches and one merged table.
    """
    q = (df.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: log.log.write(batch, batch_id))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    newest, stored = log.newest(), table.latest_version()
    if newest is not None and (stored is None or stored < newest):
        log.fold(newest)
        merged = log.merged.read(newest)
        changed = merged.where(F.col("batch") > (-1 if stored is None else stored)).select(*keys).distinct()
        upsert(table, changed, work_out(merged.join(changed, keys, "left_semi")), keys, newest)
    current = table.read()
    return df.sparkSession.createDataFrame([], table.schema) if current is None else current


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_KEY_FIELDS = (("blockchain", T.StringType()), ("address", T.StringType()))
MEMBERS_SCHEMA = _schema(*_KEY_FIELDS, ("member", T.StringType()), ("n", T.LongType()),
                         ("n_value", T.LongType()), ("total", T.DoubleType()))


COUNTS_SCHEMA = _schema(*_KEY_FIELDS, ("n", T.LongType()), ("n_value", T.LongType()), ("total", T.DoubleType()),
                        ("distinct", T.LongType()))


def keyed_counts(spark: SparkSession, events: DataFrame, natural_key: list[str], member: str,
                 value: str, state: str) -> DataFrame:
    """Per recipient: event count, non-NULL value count, value sum and distinct members.

    ``events`` carries ``blockchain, address`` (the recipient), ``member``,
    ``value`` and the ``natural_key`` columns. As in a batch ``avg`` and
    ``count(distinct)``, NULL values and NULL members are not counted. The
    result is the table stored in ``{state}/table``.
    """
    counts = (events.dropDuplicates(natural_key)
              .groupBy(*KEYS, F.col(member).alias("member"))
              .agg(F.count("*").alias("n"), F.count(value).alias("n_value"),
                   F.sum(value).cast("double").alias("total")))
    log = MergedLog(spark, f"{state}/members", MEMBERS_SCHEMA, newest_rows([*KEYS, "member"]))
    per_recipient = lambda rows: rows.groupBy(*KEYS).agg(
        F.sum("n").alias("n"), F.sum("n_value").alias("n_value"), F.sum("total").alias("total"), F.count("member").alias("distinct"))
    return run_upserts(counts, log, f"{state}/checkpoint", VersionedTable(spark, f"{state}/table", COUNTS_SCHEMA), KEYS, per_recipient)


def activity_events(tx: DataFrame, *extra: Column) -> DataFrame:
    """The transactions that count as activity of their recipient."""
    return (tx.where(F.col("to").isNotNull() & in_window("block_time", DEPLOYMENT_WINDOW))
            .select("blockchain", "hash", F.col("to").alias("address"),
                    F.col("from").alias("caller"), "gas_used", *extra))


def activity_stream(spark: SparkSession, source: str, state: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``tx_activity`` current from a stream of transaction files; returns the result."""
    events = activity_events(read_stream(spark, source, "transactions", max_files_per_trigger))
    counts = keyed_counts(spark, events, list(NATURAL_KEYS["transactions"]), "caller", "gas_used",
                          f"{state}/activity")
    return counts.select(*KEYS, F.col("n").alias("tx_count"),
                         F.col("distinct").alias("unique_callers"),
                         F.when(F.col("n_value") > 0, F.col("total") / F.col("n_value"))
                         .alias("avg_gas"))


def inflow_events(tr: DataFrame, *extra: Column) -> DataFrame:
    """The transfers that count as inflow of their recipient."""
    return (tr.where((F.col("amount_usd") > 0) & (F.col("to") != F.lit(ZERO_ADDRESS))
                     & in_window("block_time", DEPLOYMENT_WINDOW))
            .select("blockchain", "tx_hash", "evt_index", F.col("to").alias("address"),
                    F.col("contract_address").alias("token"), "amount_usd", *extra))


def inflow_stream(spark: SparkSession, source: str, state: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``token_inflow`` current from a stream of transfer files; returns the result."""
    events = inflow_events(read_stream(spark, source, "token_transfers", max_files_per_trigger))
    counts = keyed_counts(spark, events, list(NATURAL_KEYS["token_transfers"]), "token",
                          "amount_usd", f"{state}/inflow")
    return counts.select(*KEYS, F.col("total").alias("token_inflow_usd"),
                         F.col("n").alias("token_transfer_count"),
                         F.col("distinct").alias("distinct_tokens"))


# ------------------------------------------------------------ pool state

POOL_STATE_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()), T.StructField("pool", T.StringType()),
    T.StructField("block_number", T.LongType()), T.StructField("evt_index", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("reserve0", T.StringType()),
    T.StructField("reserve1", T.StringType()), T.StructField("sqrt_price_x96", T.StringType())])


def latest_reserves_stream(spark: SparkSession, source: str, state: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each pool's latest update by ``(block_number, evt_index)`` from a stream of updates.

    A streaming aggregation keeps the running maximum per pool in the state
    store and emits only pools it changed (update mode). They are upserted
    into the table stored in ``{state}/table``. A late, older update never wins a
    maximum, and a repeated row changes nothing.
    """
    latest = F.max(F.struct("block_number", "evt_index", "kind", "reserve0", "reserve1",
                            "sqrt_price_x96")).alias("s")
    ups = (read_stream(spark, source, "pool_updates", max_files_per_trigger)
           .groupBy("blockchain", "pool").agg(latest)
           .select("blockchain", "pool", "s.*"))
    keys = ["blockchain", "pool"]
    log = MergedLog(spark, f"{state}/pools", POOL_STATE_SCHEMA, newest_rows(keys))
    return run_upserts(ups, log, f"{state}/checkpoint", VersionedTable(spark, f"{state}/table", POOL_STATE_SCHEMA), keys, lambda rows: rows)


# ------------------------------------------------------------ alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("alert_block", T.LongType())])


def candidate_alerts_stream(spark: SparkSession, source: str, state: str, eligible: DataFrame,
                            min_tx: int = MIN_TX, min_callers: int = MIN_CALLERS,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per contract at the first block where it meets the activity floors.

    ``eligible`` holds verified contracts deployed in the window with enough
    code (a fixed lookup). The alert block is the larger of the block of the
    contract's ``min_tx``-th transaction and the first block of its
    ``min_callers``-th distinct sender, so only the ``min_tx`` earliest
    transactions and the ``min_callers`` earliest senders per contract are
    kept as state: bounded however hot the contract. A late row can only move
    an alert earlier and a repeated one changes nothing; the alert table holds one row per contract, and the
    emission log records each contract once, in the batch that first alerted it.
    """
    tx_state = VersionedTable(spark, f"{state}/first_tx", T.StructType([
        T.StructField("blockchain", T.StringType()), T.StructField("address", T.StringType()),
        T.StructField("block_number", T.LongType()), T.StructField("hash", T.StringType())]))
    snd_state = VersionedTable(spark, f"{state}/first_senders", T.StructType([
        T.StructField("blockchain", T.StringType()), T.StructField("address", T.StringType()),
        T.StructField("sender", T.StringType()), T.StructField("block_number", T.LongType())]))
    alerts = VersionedTable(spark, f"{state}/alerts", ALERT_SCHEMA)
    emitted = BatchLog(spark, f"{state}/emitted", ALERT_SCHEMA)
    # Written once, so that micro-batches don't work it out again.
    elig = broadcast_if_small(materialize(eligible.select(*KEYS).distinct()))
    tx = (read_stream(spark, source, "transactions", max_files_per_trigger)
          .where(F.col("to").isNotNull() & in_window("block_time", DEPLOYMENT_WINDOW))
          .select("blockchain", "hash", F.col("to").alias("address"), "from", "block_number")
          .join(elig, KEYS, "left_semi"))

    def keep_first(df: DataFrame, order: list[str], n: int) -> DataFrame:
        w = W.partitionBy(*KEYS).orderBy(*order)
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")

    def nth(df: DataFrame, order: list[str], n: int, name: str) -> DataFrame:
        w = W.partitionBy(*KEYS).orderBy(*order)
        return (df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == n)
                .select(*KEYS, F.col("block_number").alias(name)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new_tx = batch.select(*KEYS, "block_number", "hash")
        old_tx = tx_state.read_before(batch_id)
        all_tx = new_tx if old_tx is None else old_tx.unionByName(new_tx)
        first_tx = keep_first(all_tx.dropDuplicates(["blockchain", "hash"]),
                              ["block_number", "hash"], min_tx)
        new_snd = (batch.groupBy(*KEYS, F.col("from").alias("sender"))
                   .agg(F.min("block_number").alias("block_number")))
        old_snd = snd_state.read_before(batch_id)
        all_snd = new_snd if old_snd is None else old_snd.unionByName(new_snd)
        first_snd = keep_first(all_snd.groupBy(*KEYS, "sender")
                               .agg(F.min("block_number").alias("block_number")),
                               ["block_number", "sender"], min_callers)
        tx_state.commit(first_tx, batch_id)
        snd_state.commit(first_snd, batch_id)
        cur_tx, cur_snd = tx_state.read(batch_id), snd_state.read(batch_id)
        now = (nth(cur_tx, ["block_number", "hash"], min_tx, "b_tx")
               .join(nth(cur_snd, ["block_number", "sender"], min_callers, "b_snd"), KEYS)
               .select(*KEYS, F.greatest("b_tx", "b_snd").alias("alert_block")))
        old = alerts.read_before(batch_id)
        if old is None:
            alerts.commit(now, batch_id)
            emitted.write(now, batch_id)
            return
        alerts.commit(old.join(now.select(*KEYS), KEYS, "left_anti").unionByName(now), batch_id)
        emitted.write(now.join(old.select(*KEYS), KEYS, "left_anti"), batch_id)

    run_stream(tx, merge, f"{state}/checkpoint")
    cur = alerts.read()
    return cur if cur is not None else spark.createDataFrame([], ALERT_SCHEMA)


def eligible_for_alerts(creations: DataFrame, registry: DataFrame, min_len: int = MIN_CODE_LEN
                        ) -> DataFrame:
    """Verified contracts deployed in the window with at least ``min_len`` code bytes."""
    v = uni.verified_contracts(uni.deployed_code_len(creations), registry)
    return v.where(F.col("bytecode_len") >= min_len).select(*KEYS)

"""Incremental merges of newly arrived event batches into stored tables.

A batch of events is reduced to those that no earlier batch had. What they add to
each contract (counts, sums, members of distinct counts, the latest code) is
stored, and only the contracts that the batch touches are worked out again, from
these figures instead of their events. A batch replayed after a stop
adds nothing and rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsieve.config import DEPLOYMENT_WINDOW, MIN_FUNDING_USD, UNIVERSE_MIN_CODE_LEN
from chainsieve.functions.columns import in_window, raw_to_double
from chainsieve.operators import features as feat
from chainsieve.operators import labels as lab
from chainsieve.operators.joins import KEYS
from chainsieve.sources.schemas import SCHEMAS
from chainsieve.sources.workspace import Workspace
from chainsieve.streaming.state import BatchLog, MergedLog, VersionedTable, upsert
from chainsieve.streaming.streams import activity_events, inflow_events

FEATURE_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("bytecode_len", T.IntegerType()), T.StructField("unique_byte_pairs", T.IntegerType()),
    T.StructField("tx_count", T.LongType()), T.StructField("unique_callers", T.LongType()),
    T.StructField("avg_gas", T.DoubleType()), T.StructField("token_transfer_count", T.LongType()),
    T.StructField("distinct_tokens", T.LongType()), T.StructField("total_tvl_usd", T.DoubleType()),
    T.StructField("log_tvl", T.DoubleType())])

# Each event as the recipient sees it: ``kind`` says what ``member`` and ``value`` are. Copies of
# an event have the same time, so a batch looks for its events in the months it reaches only.
EVENT_SCHEMA = "month string, kind string, blockchain string, id string, address string, member string, value double"

# What a contract's events add up to, for each kind and member, and ``code`` as in ``latest_code``.
FIGURE_SCHEMA = ("part int, blockchain string, address string, kind string, member string, n long, n_value long, total double, "
                 "code struct<block_number: long, len: int, div: int>")

# Figures are stored in this many parts by contract. Small batches read some of them only.
PARTS = 32


def _schema(text: str) -> T.StructType:
    return T.StructType.fromDDL(text)


def _arrived(batch: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The events of a batch in the form of ``EVENT_SCHEMA``, each once."""
    month = F.date_format("block_time", "yyyy-MM")
    found = []
    if "transactions" in batch:
        found.append((activity_events(batch["transactions"], month.alias("month")), "caller", ["hash"], F.col("caller"), "gas_used"))
    if "token_transfers" in batch:
        found.append((inflow_events(batch["token_transfers"], month.alias("month")), "token", ["tx_hash", "evt_index"], F.col("token"), "amount_usd"))
    if "traces" in batch:
        value = raw_to_double("value")
        calls = batch["traces"].where(F.col("success") & (value > 0) & in_window("block_time", DEPLOYMENT_WINDOW))
        calls = calls.select("blockchain", "tx_hash", "trace_address", F.col("to").alias("address"), value.alias("coins"), month.alias("month"))
        found.append((calls, "coins", ["tx_hash", "trace_address"], F.lit(None).cast("string"), "coins"))
    return [rows.select("month", F.lit(kind).alias("kind"), "blockchain", F.concat_ws(":", *key).alias("id"), "address",
                        member.alias("member"), F.col(value).cast("double").alias("value")).distinct()
            for rows, kind, key, member, value in found]


def _add_up(figures: DataFrame) -> DataFrame:
    """One row for each contract, kind and member."""
    return figures.groupBy("part", *KEYS, "kind", "member").agg(
        F.sum("n").alias("n"), F.sum("n_value").alias("n_value"), F.sum("total").alias("total"),
        F.max("code").alias("code"), F.max("batch").alias("batch"))


def _features(figures: DataFrame, native_price_usd: Mapping[str, float]) -> DataFrame:
    """``window_features`` of the contracts whose figures are given."""
    of = lambda kind, column: F.when(F.col("kind") == kind, F.col(column))
    facts = _add_up(figures).groupBy(*KEYS).agg(
        F.max(of("code", "code")).alias("code"), F.count(of("listed", "n")).alias("listed"),
        F.sum(of("caller", "n")).alias("tx_count"), F.count(of("caller", "member")).alias("unique_callers"),
        F.try_divide(F.sum(of("caller", "total")), F.sum(of("caller", "n_value"))).alias("avg_gas"),
        F.sum(of("token", "n")).alias("token_transfer_count"), F.count(of("token", "member")).alias("distinct_tokens"),
        F.sum(of("token", "total")).alias("token_inflow_usd"), (F.sum(of("coins", "total")) / 1e18).alias("native_inflow"))
    facts = (facts.where((F.col("listed") > 0) & (F.col("token_inflow_usd") > MIN_FUNDING_USD) & F.col("code").isNotNull())
             .withColumn("bytecode_len", F.col("code.len")).withColumn("unique_byte_pairs", F.col("code.div")))
    return feat.assemble(feat.with_inflow_value(facts, native_price_usd))


class FeatureStore:
    """The window feature table, kept current batch by batch.

    Batches are numbered upwards and merged in order; only the last one may be
    merged again. Every ``fold_every`` batches the figures so far are added up,
    which keeps reading them fast.
    """

    def __init__(self, spark: SparkSession, path: str, native_price_usd: Mapping[str, float], fold_every: int = 10):
        self.spark = spark
        self.native_price_usd = dict(native_price_usd)
        self.fold_every = fold_every
        self.events = BatchLog(spark, f"{path}/events", _schema(EVENT_SCHEMA), "month")
        self.figures = MergedLog(spark, f"{path}/figures", _schema(FIGURE_SCHEMA), _add_up, "part")
        self.features = VersionedTable(spark, f"{path}/features", FEATURE_SCHEMA)

    def new_events(self, batch: Mapping[str, DataFrame], batch_id: int) -> DataFrame | None:
        """Write the events of a batch that no earlier one had, and read them back."""
        arrived = _arrived(batch)
        if not arrived:
            return None
        rows = arrived[0]
        for more in arrived[1:]:
            rows = rows.unionByName(more)
        earlier = self.events.read_before(batch_id)
        if earlier is None:
            self.events.write(rows, batch_id)
        else:
            # The months and the join both need the rows, so they are written first and the batch is read once.
            space = Workspace(self.spark, "arrived-events")
            rows = space.write("events", rows)
            months = [r["month"] for r in rows.select("month").distinct().collect()]
            keys = ["month", "kind", "blockchain", "id"]
            self.events.write(rows.join(earlier.where(F.col("month").isin(months)).select(*keys), keys, "left_anti"), batch_id)
            space.remove("events")
        return self.events.read().where(F.col("batch") == batch_id)

    def merge_batch(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        """Merge one batch of event tables (any subset of the five) as version ``batch_id``."""
        added = []
        events = self.new_events(batch, batch_id)
        if events is not None:
            added.append(events.where(F.col("address").isNotNull()).groupBy(*KEYS, "kind", "member").agg(
                F.count("*").alias("n"), F.count("value").alias("n_value"), F.sum("value").alias("total")))
        if "creations" in batch:
            added.append(feat.latest_code(batch["creations"], min_len=UNIVERSE_MIN_CODE_LEN).withColumn("kind", F.lit("code")))
        if "source_registry" in batch:
            added.append(batch["source_registry"].select(*KEYS).distinct().withColumns({"kind": F.lit("listed"), "n": F.lit(1)}))
        rows = self.spark.createDataFrame([], self.figures.log.schema)
        for more in added:
            rows = rows.unionByName(more, allowMissingColumns=True)
        part = F.pmod(F.xxhash64(*KEYS), F.lit(PARTS)).cast("int")
        self.figures.log.write(rows.withColumn("part", part), batch_id)

        own = self.figures.log.read().where(F.col("batch") == batch_id)
        parts = [r["part"] for r in own.select("part").distinct().collect()]
        # Joined by the same columns below and in ``upsert``, so that Spark works it out once for both.
        touched = own.select(*KEYS).distinct()
        known = self.figures.rows(batch_id + 1).where(F.col("part").isin(parts)).join(touched, KEYS, "left_semi")
        upsert(self.features, touched, _features(known, self.native_price_usd), KEYS, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self.figures.fold(batch_id)

    def current(self) -> DataFrame:
        cur = self.features.read()
        return cur if cur is not None else self.spark.createDataFrame([], FEATURE_SCHEMA)


LABEL_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("block_number", T.LongType()), T.StructField("incident_date", T.DateType()),
    T.StructField("incident_name", T.StringType()), T.StructField("incident_count", T.LongType())])

_INCIDENT_SCHEMA = T.StructType([
    T.StructField("blockchain", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("block_number", T.LongType()), T.StructField("incident_date", T.DateType()),
    T.StructField("incident_name", T.StringType())])


class LabelStore:
    """The exploit label table, kept current as incident write-ups arrive in batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.incidents = BatchLog(spark, f"{path}/incidents", _INCIDENT_SCHEMA)
        qschema = T.StructType(SCHEMAS["incidents"].fields + [T.StructField("reason", T.StringType())])
        self.quarantine = BatchLog(spark, f"{path}/quarantine", qschema)
        self.labels = VersionedTable(spark, f"{path}/labels", LABEL_SCHEMA)

    def merge_batch(self, incidents: DataFrame, batch_id: int) -> None:
        norm = lab.normalize_incidents(incidents)
        bad = norm.where(F.col("reason").isNotNull()).select(
            F.col("raw_address").alias("address"), F.col("raw_chain").alias("chain"),
            "block_number", "incident_date", "incident_name", "loss_usd", "source", "reason")
        self.quarantine.write(bad, batch_id)
        cols = _INCIDENT_SCHEMA.fieldNames()
        good = norm.where(F.col("reason").isNull()).select(*cols).distinct()
        earlier = self.incidents.read_before(batch_id)
        new = good if earlier is None else good.join(earlier, cols, "left_anti")
        self.incidents.write(new, batch_id)
        touched = (self.spark.read.schema(_INCIDENT_SCHEMA)
                   .parquet(f"{self.incidents.path}/batch={batch_id}").select(*KEYS).distinct())
        everything = self.incidents.read_before(batch_id + 1)
        fresh = lab.labels_from_normalized(everything.join(touched, KEYS, "left_semi"))
        upsert(self.labels, touched, fresh, KEYS, batch_id)

    def current(self) -> DataFrame:
        cur = self.labels.read()
        return cur if cur is not None else self.spark.createDataFrame([], LABEL_SCHEMA)

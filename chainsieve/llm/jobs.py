"""Whole jobs ``f(spark, root) -> DataFrame`` over the tables in the folder ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.llm import (
    benchmarks,
    mixing,
    neighbours,
    pieces,
    projections,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    warc,
)
from chainsieve.sources.tables import table_path
from chainsieve.sources.workspace import Workspace


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _held_out(doc_id) -> F.Column:
    """One in five documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str, documents: DataFrame | None = None) -> toxicity.ToxicityModel:
    """Learn from the labelled ones of ``documents`` (by default the whole table) that aren't held out."""
    labels = _table(spark, root, "labels").where(~_held_out(F.col("doc_id")))
    return toxicity.train(_table(spark, root, "documents") if documents is None else documents, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, and whether it counts as toxic."""
    scored = toxicity.score(_table(spark, root, "documents"), toxicity_model(spark, root))
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(_held_out(F.col("id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near copies."""
    return simhash.near_duplicates(_table(spark, root, "documents"), words=4, max_distance=4).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and tell what each one holds."""
    path = f"{Workspace(spark, 'archive').root}/pages"
    warc.write_archive(_table(spark, root, "pages"), path)
    refers = F.regexp_extract(F.coalesce(warc.header_field("WARC-Refers-To"), F.lit("")), r":(-?\d+)>$", 1)
    return warc.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), warc.header_field("WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that small sources gain weight, in one random order."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    base = [r.kind for r in secrets.RULES[:3]]
    name = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(spans, name), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secrets.find_secrets(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size; equal texts share a shard."""
    return sharding.assign_shards(_table(spark, root, "documents"), shards=40).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    coded = pieces.decode(pieces.encode(_table(spark, root, "documents")))
    return coded.select(F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_pieces"),
                        (F.col("decoded") == F.replace(F.coalesce("text", F.lit("")), F.lit(pieces.BLANK), F.lit(" ")))
                        .alias("round_trip"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return repeats.remove_repeats(_table(spark, root, "documents"), window=50).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding."""
    rows = _table(spark, root, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), k=5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links of every embedding to near copies, and which one of each group stays."""
    found = projections.near_vectors(_table(spark, root, "embeddings"), threshold=0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def benchmark_words(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark items, and which ones."""
    found = benchmarks.find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

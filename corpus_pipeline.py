"""The text pipeline: from raw documents to the piece ids of a clean, mixed corpus.

Each stage takes ``(spark, docs, root)``: ``docs`` is what the stage before it
kept, ``root`` the folder of tables that labels are read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsieve.llm import jobs, mixing, pieces, secrets, simhash, toxicity
from chainsieve.sources.tables import table_path
from chainsieve.sources.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model learned from the labelled ones calls toxic go."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, root, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    return simhash.drop_near_duplicates(docs, words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Passwords, keys and tokens in the texts give way to a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeat or drop out so that small sources gain weight, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each text, with its document's id."""
    return pieces.encode(docs).selectExpr("id as doc_id", "ids", "size(ids) as n_pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = work.write(f"stage-{number}", stage(spark, docs, root))
        work.remove(f"stage-{number - 1}")
    return docs

"""Rows that repeat ids, lack ids or bring columns whose names the operators use themselves."""

import numpy as np
from pyspark.sql import functions as F

from chainsieve.llm import mixing, neighbours, projections, repeats, secrets, simhash

DOCS = "doc_id long, text string, source string"


def test_repeated_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (1, long, "a"), (1, "x " + long, "a"), (2, long + " y", "a"), (None, long + " z", "a"), (None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r["id"] or 0, r["n_words"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0, 0), (0, 61, 0), (1, 60, 0), (1, 60, 0), (1, 61, 0), (2, 61, 60)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows[:2] + [(5, "other", "b")], DOCS))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5]


def test_mix_draws_each_row_without_an_id(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "a") for i in range(2000)], DOCS)
    mixed = mixing.mix_sources(docs).toPandas()
    assert 1850 < len(mixed) < 2150 and 1150 < mixed["text"].nunique() < 1380
    assert mixed["text"].tolist() != sorted(mixed["text"])


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, "some text", "ab"[i % 2]) for i in range(200)], DOCS)
    for name in ("rate", "copies", "row", "rated_source", "kept_id", "component", "id", "count"):
        docs = docs.withColumn(name, F.lit("own"))
    for result in (mixing.mix_sources(docs).drop("copy"), simhash.drop_near_duplicates(docs), secrets.redact_secrets(docs)):
        assert result.columns == docs.columns and result.count() > 0
        assert result.where("rate = 'own' and copies = 'own' and component = 'own'").count() == result.count()


def test_repeated_vector_ids_and_small_partitions(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(90, 8)))]
    df = spark.createDataFrame(rows + rows[:10], "vec_id long, embedding array<double>")
    links = projections.near_vectors(df).collect()
    assert len(links) == 100 and all(r["n_links"] == 0 and r["component"] == r["id"] for r in links)
    found = neighbours.nearest(df, df.where("vec_id < 20"), k=40).toPandas()
    assert (found.groupby("query_id")["id"].nunique() == 40).all() and len(found) == 20 * 40


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(7)
    rows = [(100 * n + i, v.tolist()) for n in (4, 8) for i, v in enumerate(rng.normal(size=(5 * n, n)))]
    rows += [(i + 50, (np.array(v) * 2).tolist()) for i, v in rows]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    twin = {i: i + 50 if i % 100 < 50 else i - 50 for i, _ in rows}
    links = {r["id"]: r for r in projections.near_vectors(df, threshold=0.9999).collect()}
    assert all(links[i]["n_links"] == 1 and links[i]["component"] == min(i, twin[i]) for i, _ in rows)
    first = {r["query_id"]: r["id"] for r in neighbours.nearest(df, df, k=1).collect()}
    assert first == twin

"""Archives and embedding operators on small tables with nulls, copies and odd values."""

import hashlib
import io
from http.client import HTTPResponse
from types import SimpleNamespace

import numpy as np
import pytest

from chainsieve.llm import neighbours, projections, warc

VECTORS = "vec_id long, embedding array<float>"


def test_archive_returns_every_page(spark, tmp_path):
    long = "<p>" + "é" * 80 + "</p>"
    pages = [(5, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, None), (4, "http://c", "x"), (6, "http://d", "x")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {i: bytes(got[i]["payload"]).decode() for i, _, _ in pages} == {i: h or "" for i, _, h in pages}
    assert "WARC-Type: revisit" in got[5]["header"] and f"<{warc.RECORD_ID}2>" in got[5]["header"]
    assert all("WARC-Type: response" in got[i]["header"] for i in (2, 3, 4, 6))
    assert hashlib.sha256(long.encode()).hexdigest() in got[2]["header"] and "\nX: y" not in got[2]["header"]
    assert bytes(got[4]["record"]).endswith(b"\r\n\r\nx\r\n\r\n")
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3
    for i in (2, 3, 4, 6):
        head, block = bytes(got[i]["record"])[:-4].split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(block)}".encode() in head
        message = HTTPResponse(SimpleNamespace(makefile=lambda mode, block=block: io.BytesIO(block)))
        message.begin()
        assert message.status == 200 and message.read() == bytes(got[i]["payload"])


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(600, 16))
    rows[300:330] = rows[0] + rng.normal(size=(30, 16)) * 0.1
    rows[330:340] = rows[1]
    rows = [r.tolist() for r in rows.astype(np.float32)]
    return rows + [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]


def cosines(vectors):
    x = np.array(vectors[:600])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T
    np.fill_diagonal(near, -1)
    return near


def test_near_vectors_equal_brute_force(spark, vectors):
    got = {r["id"]: r for r in projections.near_vectors(spark.createDataFrame(list(enumerate(vectors)), VECTORS)).collect()}
    links = cosines(vectors) >= 0.95
    assert [got[i]["n_links"] for i in range(604)] == links.sum(axis=1).tolist() + [0] * 4
    assert {got[i]["component"] for i in (1, *range(330, 340))} == {1}
    assert all(got[i]["component"] == i for i in range(600, 604))


def clustered(n, clusters=40, size=32):
    rng = np.random.default_rng(9)
    rows = rng.normal(size=(clusters, size))[np.arange(n) % clusters] + rng.normal(size=(n, size)) * 0.45
    rows[::3] = rows[np.arange(0, n, 3) // 2] + rng.normal(size=(len(rows[::3]), size)) * 0.15
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def test_collisions_equal_counted_windows():
    rng = np.random.default_rng(3)
    queries, others = rng.normal(size=(16, 70)), rng.normal(size=(16, 131))
    counts = (np.abs(queries[:, :, None] - others[:, None, :]) <= 0.7).sum(axis=0)
    for need in (1, 6, 9, 16):
        bits = projections.colliding(queries, others, 0.7, need).view(np.uint8)
        assert np.array_equal(np.unpackbits(bits, axis=1, bitorder="little")[:, :131].astype(bool), counts >= need)


def test_cells_and_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(projections, "BLOCK", 50)
    rows = clustered(1500)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r["id"]: r["n_links"] for r in projections.near_vectors(df).collect()}
    links = rows @ rows.T >= 0.95
    np.fill_diagonal(links, False)
    assert links.sum() > 400
    assert [got[i] for i in range(1500)] == links.sum(axis=1).tolist()


def test_more_clustered_vectors_are_compared_in_smaller_parts():
    def compared(total):
        sample = clustered(16 * int(total ** 0.5), clusters=int(total ** 0.5) // 2)
        cells = projections.choose_cells(sample, total, np.sqrt(0.1))
        own, later = cells.place(sample)
        homes = np.bincount(own, minlength=len(cells.centres)) * total / len(sample)
        return (homes * (homes / 2 + later.sum(axis=0) * total / len(sample))).sum()

    assert compared(160_000) < 50 * compared(16_000)


def test_more_clustered_vectors_need_a_smaller_share():
    shares = []
    for total in (4_000, 70_000):
        rows = clustered(total, clusters=int(total ** 0.5) // 2)
        parts = neighbours.parts_for(total)
        sample = np.random.default_rng(1).permutation(total)[:max(neighbours.SAMPLE, 32 * parts)]
        router = neighbours.train_router(rows[sample], parts)
        own = router.ranked(rows, 1)[:, 0]
        asked = np.arange(0, total, total // 200)
        near = rows[asked] @ rows.T
        near[np.arange(len(asked)), asked] = -1
        best = np.argsort(-near, axis=1)[:, :5]
        probed = router.ranked(rows[asked], router.probes)
        assert (own[best][:, :, None] == probed[:, None, :]).any(axis=2).mean() >= 0.9
        shares.append((own[None, None, :] == probed[:, :, None]).any(axis=1).mean())
    assert shares[1] < 0.7 * shares[0]


def test_nearest_reaches_recall(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), VECTORS)
    got = neighbours.nearest(df, df.where("vec_id % 10 = 0"), k=5).toPandas()
    near, hits = cosines(vectors), 0
    for q, own in got.groupby("query_id"):
        assert own.sort_values("rank")["score"].is_monotonic_decreasing and len(own) == 5
        hits += len(set(own["id"]) & set(np.lexsort((np.arange(600), -near[q].round(12)))[:5].tolist()))
    assert got["query_id"].nunique() == 60 and hits >= 0.9 * 300


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert projections.near_vectors(none).count() == 0 and neighbours.nearest(none, none).count() == 0

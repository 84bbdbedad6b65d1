"""Whole jobs over a folder of tables with nulls, very long texts, copies and columns whose names the jobs use too."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from chainsieve.llm import jobs, pieces, secrets

CLASHING = ("id", "score", "component", "fingerprint", "spans", "size", "shard", "slot", "row", "kept", "content", "payload", "words")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Texts by id. Insults and credentials are made up for this test."""
    rng = random.Random(21)
    say = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    found = [None, "", " \n", "one", say(150_000), "x" * 300_000, "é" * 400 + " 中文 " + say(70)]
    passage = say(80)
    for i in range(120):
        text = say(rng.randrange(20, 150))
        text += f" idiot zugrobel {say(9)} moron" if i % 4 == 0 else ""
        text += f'\nApi_Key: "{rng.randbytes(9).hex()}" AKIA{rng.randrange(10 ** 13, 10 ** 14)} {rng.randbytes(20).hex()}' if i % 7 == 0 else ""
        found.append(text + (f" {passage}" if i % 5 == 0 else ""))
    return dict(enumerate(found + found[8:20]))


@pytest.fixture(scope="module")
def pages():
    long = "<p>" + "é" * 60 + "</p>"
    return {9: long, 4: long, 5: "short", 6: "short", 7: None, 8: "", 1: "<b>" * 100_000, 11: "<b>" * 100_000}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(400, 12))
    rows[200:230] = rows[0] + rng.normal(size=(30, 12)) * 0.08
    return {**{i: r.tolist() for i, r in enumerate(rows)}, 400: None, 401: [0.0] * 12, 402: [float("inf")] * 12}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, texts, pages, vectors):
    folder = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        df = spark.createDataFrame(rows, schema)
        df.withColumns({c: F.lit("own") for c in CLASHING if c not in df.columns}).write.parquet(f"{folder}/{name}.parquet")

    save("documents", [(i, t, None, "ab"[i % 2], len(t or "")) for i, t in texts.items()],
         "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, None, int("zugrobel" in (t or ""))) for i, t in texts.items()], "doc_id long, quality int, toxic int")
    save("pages", [(i, f"http://p/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    save("embeddings", list(vectors.items()), "vec_id long, embedding array<double>")
    return folder


def by(df, key):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_toxicity_scores(spark, root, texts):
    got = by(jobs.toxicity_scores(spark, root), "doc_id")
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= got[i]["score"] <= 1 and got[i]["predicted"] == (got[i]["score"] >= 0.5) == ("zugrobel" in (text or ""))


def test_near_duplicate_documents(spark, root, texts):
    def fingerprint(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        h = np.array([xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else [], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((h >> np.uint64(b) & np.uint64(1)).sum()) > len(h))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    least = {i: i for i in texts}
    while True:
        new = {i: min(least[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if new == least:
            break
        least = new
    got = by(jobs.near_duplicate_documents(spark, root), "doc_id")
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", least[i]) for i in texts}


def test_archived_pages(spark, root, pages):
    first, want = {}, {}
    for i in sorted(pages):
        body = (pages[i] or "").encode()
        of = first.setdefault(body, i) if len(body) >= 100 else i
        want[i] = (len(body), hashlib.sha256(body).hexdigest(), "response" if of == i else "revisit", None if of == i else of)
    got = by(jobs.archived_pages(spark, root), "page_id")
    assert {i: tuple(r)[1:5] for i, r in got.items()} == want


def test_secret_spans(spark, root, texts):
    rules = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 2, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 0, 16), "hex": (r"[0-9a-f]+", 0, 0, 32)}
    got = by(jobs.secret_spans(spark, root), "doc_id")
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, flags, group, least)) in enumerate(rules.items())
               for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        counts = tuple(sum(n == k for _, n, _ in own) for k in range(3))
        spans = [s for *_, s in sorted(own)]
        assert (got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"]) == counts
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[i]["spans"].split(",")) or not spans


def test_balanced_shards(spark, root, texts):
    got = by(jobs.balanced_shards(spark, root), "doc_id")
    shards, groups, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for i, text in texts.items():
        body = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"], got[i]["law"]) == (len(body) + 16, zlib.crc32(body), "bytes")
        shards[got[i]["shard"]].append(got[i]["slot"])
        groups[body].add(got[i]["shard"])
        sizes[got[i]["shard"]] += got[i]["size"]
    assert all(0 <= s < 40 for s in shards) and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert all(len(g) == 1 for g in groups.values())


def test_documents_without_repeats(spark, root, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        w = words_of(text)
        starts = [hash(tuple(w[k:k + 50])) for k in range(len(w) - 49)]
        gone = {k + j for k, s in enumerate(starts) if s in seen for j in range(50)}
        seen.update(starts)
        want[i] = (len(w), len(gone), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest())
    got = by(jobs.documents_without_repeats(spark, root), "doc_id")
    assert {i: tuple(r)[1:4] for i, r in got.items()} == want and sum(w[1] for w in want.values()) > 1000


def test_vectors(spark, root, vectors):
    x = np.array([v for i, v in vectors.items() if i < 400])
    near = (x / np.linalg.norm(x, axis=1)[:, None]) @ (x / np.linalg.norm(x, axis=1)[:, None]).T
    np.fill_diagonal(near, -1)
    got = by(jobs.near_duplicate_vectors(spark, root), "vec_id")
    links = (near >= 0.95).sum(axis=1).tolist() + [0] * 3
    assert [got[i]["n_links"] for i in range(403)] == links and max(links) > 20
    assert all(r["kept"] == (r["component_id"] == i) and r["component_id"] <= i for i, r in got.items())
    found, hits = jobs.nearest_vectors(spark, root).collect(), 0
    for q in range(0, 400, 50):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and q not in {r["vec_id"] for r in own}
        assert all(r["score"] == pytest.approx(near[q, r["vec_id"]], abs=1e-12) for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-near[q])[:5].tolist()))
    assert len(found) == 40 and hits >= 36


def test_piece_ids_and_source_mix(spark, root, texts):
    coded = by(jobs.encoded_documents(spark, root), "doc_id")
    assert coded.keys() == texts.keys() and all(r["round_trip"] and r["n_pieces"] == len(r["ids"]) for r in coded.values())
    mixed = jobs.source_mix(spark, root).select("doc_id", "text", "score").collect()
    assert mixed and all(r["text"] == texts[r["doc_id"]] and r["score"] == "own" for r in mixed)


def test_pipeline(spark, root, texts):
    coded = corpus_pipeline.run(spark, root)
    assert coded.columns == ["doc_id", "ids", "n_pieces"]
    rows = coded.join(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "doc_id")
    kept = {r["doc_id"]: r["decoded"] for r in pieces.decode(rows.withColumnRenamed("doc_id", "id")).withColumnRenamed("id", "doc_id").collect()}
    copies = defaultdict(list)
    for i, text in texts.items():
        copies[text].append(i)
    assert len(kept) > 30
    for i, text in kept.items():
        assert "zugrobel" not in text and i == copies[texts[i]][0]
        assert (secrets.REDACTED in text) == ("AKIA" in (texts[i] or "")) and "AKIA" not in text
        assert secrets.REDACTED in text or text == (texts[i] or "")


def test_pipeline_without_documents(spark, root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

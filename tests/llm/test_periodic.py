"""Periodic runs compared with a search of every period."""

import hashlib
import random

from chainsieve.llm import periodic

DOCS = "doc_id long, text string, runs string, kept string"


def brute_force(words, min_words=24):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def texts():
    rng, made = random.Random(12), [None, "", " \n", "one", "same " * 23, "same " * 24, "a b a " * 9 + "a"]
    for _ in range(120):
        pool, text = rng.choice(["ab", "abc", "abcdefgh", [f"w{i}" for i in range(300)]]), []
        for _ in range(rng.randrange(1, 4)):
            part = [rng.choice(pool) for _ in range(rng.choice([rng.randrange(1, 10), rng.randrange(8, 40), rng.randrange(30, 200)]))]
            text += [rng.choice(pool) for _ in range(rng.randrange(30))] + (part * 5)[:rng.randrange(2 * len(part), 5 * len(part) + 1)]
        made.append(rng.choice([" ", "\t", "\n"]).join(text))
    return made + [" ".join(f"v{i % 4001}" for i in range(13_000))]


def test_runs_equal_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(rows)], DOCS)
    got = {r["id"]: r for r in periodic.periodic_runs(docs).collect()}
    digest = {r["id"]: r for r in periodic.run_digest(docs).collect()}
    total = 0
    for i, text in enumerate(rows):
        words = (text or "").split()
        want = [(0, 13_000, 4001)] if len(words) == 13_000 else brute_force(words)
        drop = {k for a, n, q in want for k in range(a + q, a + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in drop)
        assert ([tuple(r) for r in got[i]["runs"]], got[i]["kept"]) == (want, kept)
        a, n, q = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        sha = hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in want).encode()).hexdigest()
        assert tuple(digest[i])[1:] == (len(want), a, n, q, 1000 * n // q if want else None, sha, hashlib.sha256(kept.encode()).hexdigest())
        total += len(want)
    assert total > 100


def test_no_documents(spark):
    assert periodic.run_digest(spark.createDataFrame([], DOCS)).count() == 0

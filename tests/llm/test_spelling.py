"""Near words and their forms, compared with a search over all pairs."""

import random
from collections import Counter

import pytest

from chainsieve.llm import spelling

DOCS = "doc_id long, text string, word string, n string"


def edits(word, letters):
    """Everything one edit away from ``word``."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
            | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def brute_force(counts, letters):
    want = {}
    for word, n in counts.items():
        near = sorted((w for w in edits(word, letters) if w in counts), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        want[word] = (form, n, len(near), counts[form] if form else None)
    return want


@pytest.mark.parametrize("block_words", [1024, 5])
def test_forms_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng, letters = random.Random(3), "abéÿ"
    pool = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    pool += ["x" * 400, "x" * 401, "x" * 200 + "a" + "x" * 200, "aaaaa", "aaaaaa"]
    said = [w for w in pool for _ in range(rng.choice([1, 3, 4, 7, 20, 50]))]
    rng.shuffle(said)
    texts = [None, "", " 12 -", *(" ".join(said[i:i + 500]) for i in range(0, len(said), 500)), "Aaaaa,AAAAA;aaaaa É"]
    counts = Counter(w for w in said if len(w) >= 5)
    counts["aaaaa"] += 3
    counts = {w: n for w, n in counts.items() if n >= 3}
    want = brute_force(counts, letters + "x")
    got = {r["word"]: r for r in spelling.variants(spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCS)).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row["root"] == word
    assert sum(bool(f) for f, *_ in want.values()) > 50


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(1, None, None, None)], DOCS)).count() == 0
    assert spelling.variants(spark.createDataFrame([], DOCS)).count() == 0

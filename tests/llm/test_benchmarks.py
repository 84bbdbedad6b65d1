"""Benchmark items found in texts, compared with a search for every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from chainsieve.llm import benchmarks

DOCS = "doc_id long, text string, source string"
ITEMS = "item_id long, text string"


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        n = min(window, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(name)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def cases():
    """Few different words, so that windows overlap, repeat and meet at every length."""
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["a", "B", "c", "é", "7"]) for _ in range(n))
    items = [(i, say(rng.randrange(1, 14))) for i in range(40)]
    items += [(40, None), (41, ""), (42, " .,- "), (3, say(9)), (None, say(9)), (43, "x " * 30), (44, items[0][1])]
    texts = [None, "", "?!", "x " * 50, "Q " * 20 + "x " * 7 + "q", "É 中 a-b_C", "z " * 9000 + items[5][1]]
    texts += [say(rng.randrange(1, 60)).replace(" ", rng.choice([" ", ". ", "\n"])) for _ in range(150)]
    return texts, items


@pytest.mark.parametrize("pack_words, piece_words", [(1_000_000, 10_000), (60, 3)])
def test_marks_equal_brute_force(spark, cases, monkeypatch, pack_words, piece_words):
    monkeypatch.setattr(benchmarks, "PACK_WORDS", pack_words)
    monkeypatch.setattr(benchmarks, "PIECE_WORDS", piece_words)
    texts, items = cases
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    got = benchmarks.find_items(docs, spark.createDataFrame(items, ITEMS), window=6).collect()
    assert len(got) == len(texts)
    for row in got:
        n_words, hit, found = brute_force(texts[row["id"]], items, 6)
        marked = {i for s in row["spans"] for i in range(s["start"], s["end"])}
        assert (row["n_words"], marked, row["items"]) == (n_words, hit, found)


def test_items_are_cut_out(spark):
    item = "What is the smallest prime number above one hundred and twenty?"
    docs = spark.createDataFrame([
        (1, f"Before, it said: {item.upper()} And then more words came after it, enough of them to keep.", "a"),
        (2, item + " 127", "a"), (3, "Nothing of the kind.", None), (4, None, "b"), (4, None, "b")], DOCS)
    docs = docs.withColumn("row", F.lit("own")).withColumn("spans", F.lit("own")).withColumn("n_words", F.lit("own"))
    kept = benchmarks.remove_items(docs, spark.createDataFrame([(1, item)], ITEMS), window=10)
    assert kept.columns == docs.columns
    rows = sorted((r["doc_id"], r["text"], r["source"], r["row"] + r["spans"]) for r in kept.where("doc_id < 4").collect())
    assert rows == [(1, "Before, it said: ? And then more words came after it, enough of them to keep.", "a", "ownown"),
                    (3, "Nothing of the kind.", None, "ownown")]
    assert kept.where("doc_id = 4 and text is null").count() == 2


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text", "a")], DOCS), spark.createDataFrame([], ITEMS)
    assert benchmarks.find_items(docs, items).first()["spans"] == []
    assert benchmarks.find_items(docs.limit(0), items).count() == benchmarks.remove_items(docs.limit(0), items).count() == 0

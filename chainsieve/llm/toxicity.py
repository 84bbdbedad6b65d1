"""Toxicity scores: a weighted lexicon learned from labelled texts, matched by Aho-Corasick."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of other scripts that look like Latin ones; accents go separately.
HOMOGLYPHS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ɡ": "g", "ո": "n", "ս": "u", "ⅼ": "l",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ł": "l", "ø": "o", "đ": "d",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
LETTERS = str.maketrans(HOMOGLYPHS | {chr(c): None for c in (*range(0x300, 0x370), 0xAD, 0x200B, 0x200C, 0x200D)})
SUBSTITUTES = str.maketrans(DIGITS)
# Harmless phrases that hold words of the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "clownfish", "pond scum",
              "class clown", "stupid question", "idiot proof", "sore loser")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(4, 9)
# Insults that mark a text without being learned first.
SEEDS = ("asshole", "bastard", "bitch", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron",
         "pathetic", "retard", "scum", "stupid", "trash", "worthless")
SEED_WEIGHT = 4.0
MIN_ODDS = 8.0
# Labelled texts of each class that are read to learn from, at most.
LABELLED_PER_CLASS = 5000


def fold_letters(text: str) -> str:
    """Lower case without accents, invisible characters and look-alike letters."""
    text = text.lower()
    return text if text.isascii() else unicodedata.normalize("NFKD", text).translate(LETTERS)


@dataclass
class Lexicon:
    """Terms with weights. A term matches at the start of a word; one that ends in a space, whole words only.

    The same letters may be both, with a weight for each. A text's word that equals
    them then counts with the heavier one.
    """

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        """Finds exception phrases as ``(phrase, None, None)``, terms with their weights as start of a word and as whole word."""
        found = ahocorasick.Automaton()
        for bare in {t.rstrip(" ") for t in self.terms}:
            found.add_word(bare, (bare, self.terms.get(bare, 0.0), self.terms.get(bare + " ", 0.0)))
        for phrase in self.exceptions:
            found.add_word(phrase, (phrase, None, None))
        found.make_automaton()
        return found


def weigh(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight of the matches in ``text``, and that weight for each 100 characters, both on a log scale.

    Of the terms that match at one word the heaviest counts. Matches inside an
    exception phrase, inside a word or in a plain number count nothing.
    """
    letters = fold_letters(text or "")
    if not letters or not len(automaton):
        return 0.0, 0.0
    folded = letters.translate(SUBSTITUTES)
    best: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (term, weight, word_weight) in automaton.iter(folded):
        start = end + 1 - len(term)
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            spared.append((start, end))
        elif any(map(str.isalpha, letters[start:end + 1])):
            whole = not folded[end + 1:end + 2].isalpha()
            best[start] = max(weight, word_weight if whole else 0.0, best.get(start, 0.0))
    total = sum(w for at, w in best.items() if not any(a <= at <= b for a, b in spared))
    return math.log1p(total), math.log1p(100 * total / len(folded))


@dataclass
class ToxicityModel:
    """A lexicon and the logistic curve over its two measures of a text."""

    lexicon: Lexicon
    intercept: float
    slopes: tuple[float, float]

    def score(self, measures: tuple[float, float]) -> float:
        z = self.intercept + sum(a * b for a, b in zip(self.slopes, measures))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, z))))


def _terms(texts: DataFrame) -> DataFrame:
    """``term, toxic_ids, clean``: the toxic texts that hold a word or start of a word, and how many clean ones do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, marked = Counter(), defaultdict(list)
            for key, text, toxic in zip(*(batch.column(i) for i in range(3))):
                words = set(WORD.findall(fold_letters(text.as_py() or "").translate(SUBSTITUTES)))
                held = {w + " " for w in words if len(w) > 2} | {w[:n] for w in words for n in PREFIXES if len(w) >= n}
                if toxic.as_py():
                    for term in held:
                        marked[term].append(key.as_py())
                else:
                    clean.update(held)
            terms = list(clean.keys() | marked.keys())
            yield pa.record_batch([pa.array(terms, pa.string()), pa.array([marked.get(t, []) for t in terms], pa.list_(pa.int64())),
                                   pa.array([clean[t] for t in terms], pa.int64())], ["term", "toxic_ids", "clean"])

    return (texts.select("doc_id", "text", "toxic").mapInArrow(run, "term string, toxic_ids array<long>, clean long")
            .groupBy("term").agg(F.flatten(F.collect_list("toxic_ids")).alias("toxic_ids"), F.sum("clean").alias("clean")))


def _surprise(bad: int, good: int, base: float) -> float:
    """How far a term's texts are from the share ``base`` of toxic ones, as a log likelihood ratio."""
    n = bad + good
    return sum(k * math.log(k / n / p) for k, p in ((bad, base), (good, 1 - base)) if k) if bad > base * n else 0.0


def _surprising(base: float) -> F.Column:
    """``_surprise`` of the columns ``toxic_ids`` and ``clean``."""
    bad, good = F.size("toxic_ids"), F.col("clean")
    part = lambda k, p: F.when(k > 0, k * F.log(k / (bad + good) / p)).otherwise(0.0)
    return F.when(bad > base * (bad + good), part(bad, base) + part(good, 1 - base)).otherwise(0.0)


def learn_lexicon(texts: DataFrame, seeds: tuple[str, ...] = SEEDS, min_texts: int = 5) -> Lexicon:
    """Terms that mark the toxic ones of ``texts(doc_id, text, toxic)``, weighted by their log odds.

    Of all suspicious terms, the one that best explains
    toxic texts without a chosen term comes next, until what is left could arise
    by chance in one of all terms tested. So words that merely occur in many
    copies of one toxic text stay out. ``seeds`` are known to be toxic and only
    get their weight here.
    """
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    if not bad or not good:
        return Lexicon(dict.fromkeys(seeds, SEED_WEIGHT))
    base, marked = bad / (bad + good), F.size("toxic_ids")
    sown = F.rtrim("term").isin(*seeds)
    terms = _terms(texts).where((marked >= min_texts) | sown).persist()
    try:
        chance = math.log(terms.count() + 1) + 1
        known = {r["term"].rstrip(" "): r for r in terms.where(sown).collect()}
        odds = (marked + 0.5) / (bad + 1) / ((F.col("clean") + 0.5) / (good + 1))
        # A term explains the most before any other is chosen, and of terms in the same texts one is chosen at most.
        rows = (terms.where((odds > MIN_ODDS) & (marked >= min_texts) & (_surprising(base) >= chance - 1e-6))
                .groupBy(F.sort_array("toxic_ids").alias("toxic_ids"), "clean")
                .agg(F.max_by("term", F.struct(-F.length("term"), "term")).alias("term")).collect())
    finally:
        terms.unpersist()

    def weight(row) -> float:
        return math.log((len(row["toxic_ids"]) + 0.5) / (bad + 1)) - math.log((row["clean"] + 0.5) / (good + 1))

    kept = {s: max(SEED_WEIGHT / 2, weight(known[s])) if s in known else SEED_WEIGHT for s in seeds}
    explained = {i for r in known.values() for i in r["toxic_ids"]}
    left = {r["term"]: (set(r["toxic_ids"]) - explained, r) for r in rows}
    while left:
        term = max(left, key=lambda t: (_surprise(len(left[t][0]), left[t][1]["clean"], base), -len(t), t))
        fresh, row = left.pop(term)
        if _surprise(len(fresh), row["clean"], base) < chance:
            break
        kept[term] = weight(row)
        left = {t: (rest, r) for t, (ids, r) in left.items() if len(rest := ids - fresh) >= min_texts}
    return Lexicon(kept)


def train(documents: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``documents(doc_id, text)``.

    At most ``per_class`` rows of each label are read, chosen by a hash; the
    curve weighs them by their share of all labels. Without labels of both
    kinds the model scores every text 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    n = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicityModel(Lexicon(), -700.0, (0.0, 0.0))
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)]
    texts = (documents.select("doc_id", "text")
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").persist())
    try:
        lexicon = learn_lexicon(texts)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = lexicon.automaton()
            for batch in batches:
                both = [weigh(t.as_py(), automaton) for t in batch.column(0)]
                yield pa.record_batch([pa.array([x[i] for x in both], pa.float64()) for i in (0, 1)]
                                      + [batch.column(1)], ["total", "density", "toxic"])

        share = F.when(F.col("toxic") == 1, n[1] / min(n[1], per_class)).otherwise(n[0] / min(n[0], per_class))
        rows = texts.select("text", "toxic").mapInArrow(run, "total double, density double, toxic int").withColumn("share", share)
        if rows.select("toxic").distinct().count() < 2:
            return ToxicityModel(Lexicon(), -700.0, (0.0, 0.0))
        curve = LogisticRegression(labelCol="toxic", weightCol="share", regParam=1e-5, maxIter=50).fit(
            VectorAssembler(inputCols=["total", "density"], outputCol="features").transform(rows))
    finally:
        texts.unpersist()
    return ToxicityModel(lexicon, curve.intercept, tuple(float(c) for c in curve.coefficients))


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every document: 0 to 1, higher where toxicity is likelier.

    Null and empty texts get the score of a text without matches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.lexicon.automaton()
        for batch in batches:
            scores = [model.score(weigh(t.as_py(), automaton)) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, score double"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` without the rows that score ``threshold`` or more; columns stay as they are."""
    schema = documents.schema
    at = schema.fieldNames().index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.lexicon.automaton()
        for batch in batches:
            yield batch.filter(pa.array([model.score(weigh(t.as_py(), automaton)) < threshold
                                         for t in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(run, schema)

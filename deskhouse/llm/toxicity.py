"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, homoglyphs and digits replaced by the
letters that they imitate, everything else a space. One Aho-Corasick pass then
finds whole words, word stems and exception phrases. The summed weight, taken
as it is and per word of the text, goes through a logistic curve.

The lexicon is learned from labelled texts: words and stems far more common in
toxic texts get their log-odds as weight, and words that share such a stem but
are as common in clean texts become exceptions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.llm.columns import beside_others
from deskhouse.session import new_workspace

# Letters of other scripts, digits and signs that are written for Latin letters.
LOOKALIKES = {
    "а": "a", "α": "a", "@": "a", "4": "a", "ѕ": "s", "$": "s", "5": "s", "е": "e", "ε": "e", "3": "e", "і": "i",
    "ι": "i", "1": "i", "о": "o", "ο": "o", "0": "o", "р": "p", "ρ": "p", "с": "c", "ϲ": "c", "т": "t",
    "τ": "t", "7": "t", "у": "y", "υ": "u", "х": "x", "χ": "x", "к": "k", "κ": "k", "м": "m", "н": "h", "в": "b",
    "8": "b", "9": "g", "ԁ": "d", "ӏ": "l", "ν": "v", "ո": "n",
}
#: Labelled texts that the lexicon is learned from, at most.
MAX_LABELLED = 24_000
#: Entries of a lexicon, at most; the heaviest stay.
MAX_ENTRIES = 20_000
#: Texts that must hold a word or stem before it can enter the lexicon, and its least log-odds.
MIN_TEXTS, MIN_WEIGHT = 5, 2.0
STEM_LENGTHS = (4, 5, 6, 7)
TOXIC_SCORE = 0.7


class Folding(dict):
    """Translation table from characters to folded characters."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        self[code] = LOOKALIKES.get(char, char if char.isalpha() else " ")
        return self[code]


@dataclass
class Lexicon:
    """Weights of words and stems, exception phrases, and the curve of the score.

    ``words`` match whole words (or phrases), ``stems`` the start of a word.
    ``exceptions`` are phrases within which nothing counts. All are folded.
    ``curve`` holds the intercept and the factors of the log of the summed
    weight and of the weight per word.
    """

    words: dict[str, float]
    stems: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-4.0, 2.0, 0.2)


class Matcher:
    """Finds a lexicon's entries in texts."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick
        self.fold = Folding()
        self.automaton = ahocorasick.Automaton()
        entries = {f" {s}": w for s, w in lexicon.stems.items()} | {f" {s} ": w for s, w in lexicon.words.items()}
        entries |= {f" {s} ": None for s in lexicon.exceptions}
        for entry, weight in entries.items():
            self.automaton.add_word(entry, (len(entry), weight))
        if entries:
            self.automaton.make_automaton()

    def words(self, text: str | None) -> list[str]:
        return (text or "").translate(self.fold).split()

    def features(self, text: str | None) -> tuple[float, float]:
        """Log of one plus the summed weight, and the weight per hundred words."""
        words = self.words(text)
        if not words or not len(self.automaton):
            return 0.0, 0.0
        longest: dict[int, tuple[int, float]] = {}
        exempt: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                exempt.append((start, end))
            elif start not in longest or end > longest[start][0]:
                longest[start] = (end, weight)
        total, at = 0.0, 0
        exempt.sort()
        reach = -1
        for start in sorted(longest):
            end, weight = longest[start]
            while at < len(exempt) and exempt[at][0] <= start:
                reach = max(reach, exempt[at][1])
                at += 1
            if end > reach:
                total += weight
        return math.log1p(total), 100 * total / len(words)


def _score(curve: tuple[float, float, float], features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] + features @ np.array(curve[1:]), -30, 30)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``score``, between 0 and 1, to every row.

    Null, empty and wordless texts score like a text without any match. All
    rows and columns are kept, repeated ones too; an input column named
    ``score`` is replaced.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = np.array([matcher.features(t.as_py()) for t in batch.column(batch.num_columns - 1)], float)
            scores = _score(lexicon.curve, found.reshape(-1, 2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)],
                                             [*batch.schema.names[:-1], "score"])

    kept = docs.drop("score")
    return kept.withColumn("_text_to_score", docs[text_col]).mapInArrow(score, kept.schema.add("score", "double"))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of a task hold each word and stem."""
    fold = Folding()
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}

    def flush() -> Iterator[pa.RecordBatch]:
        for toxic, found in counts.items():
            terms = list(found)
            for at in range(0, len(terms), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([toxic] * len(part), pa.int32()),
                                                  pa.array([found[t] for t in part], pa.int64())],
                                                 ["term", "toxic", "texts"])
            found.clear()

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set((text.as_py() or "").translate(fold).split())
            terms = {f"{w} " for w in words if len(w) >= 3}
            terms.update(w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n)
            counts[toxic].update(terms)
            if sum(map(len, counts.values())) > 300_000:
                yield from flush()
    yield from flush()


def learn_lexicon(spark: SparkSession, labelled: DataFrame, exceptions: list[str] | None = None) -> Lexicon:
    """Learn entries, exceptions and curve from rows with ``text`` and ``toxic`` (0 or 1).

    ``labelled`` is a sample of bounded size. Without toxic or clean texts the
    lexicon is empty and every score is low.
    """
    n = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    count = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0))
    weight = F.log((F.col("bad") + 0.5) / (toxic + 1.0)) - F.log((F.col("good") + 0.5) / (clean + 1.0))
    terms = labelled.select("text", "toxic").mapInArrow(_terms, "term string, toxic int, texts long") \
        .groupBy("term").agg(count(1).alias("bad"), count(0).alias("good")).withColumn("weight", weight)
    heavy = terms.filter((F.col("bad") >= MIN_TEXTS) & (F.col("weight") >= MIN_WEIGHT)) \
        .orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "term").limit(MAX_ENTRIES).collect()
    stems = {r.term: r.weight for r in heavy if not r.term.endswith(" ")}
    # A longer stem that says no more than a shorter one is left out.
    stems = {s: w for s, w in stems.items() if not any(stems.get(s[:k], -9) >= w - 0.7 for k in range(4, len(s)))}
    words = {r.term.strip(): r.weight for r in heavy if r.term.endswith(" ")}
    has_stem = F.lit(False)
    for length in STEM_LENGTHS:
        own = [s for s in stems if len(s) == length]
        has_stem = has_stem | F.substring("term", 1, length).isin(own) if own else has_stem
    common = terms.filter(F.col("term").endswith(" ") & has_stem & (F.col("good") >= 3) & (F.col("weight") < 1.0)) \
        .orderBy(F.desc("good"), "term").limit(MAX_ENTRIES).collect()
    matcher = Matcher(Lexicon({}))
    lexicon = Lexicon(words, stems, [r.term.strip() for r in common]
                      + [" ".join(matcher.words(e)) for e in exceptions or []])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Matcher(lexicon)
        for batch in batches:
            found = np.array([own.features(t.as_py()) for t in batch.column(0)], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)],
                                             ["total", "rate", "toxic"])

    rows = np.array(labelled.select("text", "toxic").mapInArrow(measure, "total double, rate double, toxic int")
                    .collect(), float)
    lexicon.curve = _fit_curve(rows[:, :2], rows[:, 2])
    return lexicon


def _fit_curve(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a ridge penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    w, ridge = np.zeros(3), np.diag([1e-6, penalty, penalty])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Texts of at most ``most`` labelled documents, picked by a hash of their id.

    The picked ids are few, so only their texts meet the labels. A document
    with several labels counts as toxic if one of them is.
    """
    picked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna() \
        .filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn a lexicon from a bounded sample of the labelled documents, which is written once."""
    path = new_workspace(spark, "labelled-texts")
    labelled_sample(docs, labels).write.parquet(path)
    return learn_lexicon(spark, spark.read.parquet(path))


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a lexicon learned from labels outside the held-out third."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    lexicon = fit(spark, docs, labels.filter(~_held_out()))
    scored = score_toxicity(docs.select("doc_id", _held_out().alias("held_out"), "text"), lexicon)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose score stays below the limit, with their columns as they were, whatever their names.

    Null and empty texts stay, and so does every one of repeated clean rows. An
    empty table stays empty, and without labels nothing is dropped.
    """
    lexicon = fit(spark, docs, labels)
    return beside_others(docs, ["text"], lambda texts: score_toxicity(texts, lexicon)
                         .filter(F.col("score") < TOXIC_SCORE).drop("score"))

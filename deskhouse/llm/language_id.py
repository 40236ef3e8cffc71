"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds
(multiplies) the vectors of its letters after rotating each by its place, and
a text's vector bundles (adds) those of all its trigrams. A language's
prototype is the sum of the normalised vectors of its training texts; a text
gets the language whose prototype has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 512
#: Letters are folded onto so many random vectors; alphabets in use collide rarely.
LETTERS = 4096
#: Languages that a model may hold; training stops with an error beyond it.
MAX_LANGUAGES = 2000
#: Texts that the prototypes are trained on, at most.
MAX_LABELLED = 20_000
UNKNOWN = "und"


def _letter_tables() -> list[np.ndarray]:
    """The letter vectors rotated for the first, second and third place of a trigram."""
    base = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return [np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base]


class _CodePoints(dict):
    """Translation table: letters to lower case, everything else to a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char.lower() if char.isalpha() else " "
        return self[code]


class TextVectors:
    """Computes the bundled trigram vector of a text."""

    def __init__(self):
        self.tables, self.fold = _letter_tables(), _CodePoints()

    def __call__(self, text: str | None) -> np.ndarray | None:
        """Unit vector of the text, or None if it has no letter."""
        folded = " ".join((text or "").translate(self.fold).split())
        if not folded:
            return None
        codes = np.frombuffer(f" {folded} ".encode("utf-32-le"), np.uint32).astype(np.int64) % LETTERS
        grams, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(grams), 2048):
            part = grams[at:at + 2048]
            bound = self.tables[0][part // LETTERS ** 2] * self.tables[1][part // LETTERS % LETTERS]
            bound *= self.tables[2][part % LETTERS]
            total += counts[at:at + 2048].astype(np.float32) @ bound.astype(np.float32)
        size = np.linalg.norm(total)
        return total / size if size else total


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the text vectors of each language over a task's rows."""
    vector_of, sums = TextVectors(), {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            vector = vector_of(text.as_py())
            if vector is not None:
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                                          pa.array(total)], ["lang", "at", "value"])


def train_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype vector of every language, from all given rows with a text and a language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    cells = rows.mapInArrow(_bundle, "lang string, at int, value double").groupBy("lang", "at") \
        .agg(F.sum("value").alias("value"))
    by_lang = cells.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("cells"))
    found = by_lang.limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in the training rows")
    prototypes = {row.lang: np.array([c.value for c in row.cells]) for row in found}
    return {lang: (p / (np.linalg.norm(p) or 1)).astype(np.float32) for lang, p in sorted(prototypes.items())}


def training_sample(docs: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Text and language of at most ``most`` documents that have both, picked by a hash of their id.

    Languages get about equal shares; what a rare one leaves goes to the
    others. Each has one document at least while there are at most ``most``.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    langs = usable.groupBy("lang").agg(F.count("*").alias("documents"), F.min(draw).alias("first"))
    # About the document's rank among those of its language.
    rank = F.when(draw == F.col("first"), 0.0).otherwise(draw / float(1 << 40) * F.col("documents"))
    picked = usable.select("doc_id", "lang").join(F.broadcast(langs), "lang").select("doc_id", "lang", rank.alias("rank")) \
        .distinct().orderBy("rank", "doc_id", "lang").limit(most).select("doc_id", "lang")
    return usable.join(F.broadcast(picked), ["doc_id", "lang"]).select("text", "lang")


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with the chosen prototype cut to 0..1.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text when there are no prototypes. Equal cosines go to the language that
    sorts first. All input columns and rows are kept; a column already named
    like a new one is replaced.
    """
    langs = list(prototypes)
    matrix = np.array(list(prototypes.values()), np.float32).reshape(len(langs), DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_of = TextVectors()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(batch.num_columns - 1):
                vector = vector_of(text.as_py()) if langs else None
                if vector is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = matrix @ vector
                best = int(np.argmax(cosines))
                names.append(langs[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    return kept.withColumn("_text_to_identify", docs[text_col]).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document from a model of those outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    prototypes = train_prototypes(training_sample(docs.filter(~held_out)))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes) \
        .select("doc_id", "held_out", "lang_pred", "score")

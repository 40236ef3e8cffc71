"""The training corpus from raw documents: cleaned, deduplicated, mixed and packed.

Each stage takes what the one before it kept, written as Parquet and read back,
so a lost executor never costs more than its stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.llm import jaccard_join, mixing, packing, secrets, toxicity
from deskhouse.session import new_workspace


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learned from the labels."""
    return toxicity.drop_toxic(spark, docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; every document stays."""
    clean = secrets.redact_secrets(docs, secrets.train(secrets.labelled_tokens(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents so that the sources reach their weights; some come up to three times."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut and place the token ids of all documents in training sequences."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.describe_pieces(packing.pack_documents(docs, tokenizer_file))


STAGES = [("toxicity", reject_toxic), ("near copies", drop_near_copies), ("secrets", hide_secrets),
          ("source weights", mix_sources), ("packing", pack)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the packed pieces."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

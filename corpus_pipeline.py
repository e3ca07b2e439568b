"""Prepare a training corpus: from raw documents to token ids, in five stages.

Documents of low quality go, one document of each near-duplicate group stays,
documents that hold benchmark items go, secrets are blacked out, and the rest is
encoded. Every stage is written as Parquet below the checkpoint folder and read
again, so a failed run repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import read_corpus_table
from rxpanel.llm.bpe import encode_texts, load_bpe
from rxpanel.llm.leaks import drop_leaked
from rxpanel.llm.quality import score_quality, train_quality, trains_quality
from rxpanel.llm.credentials import redact_secrets
from rxpanel.llm.simhash import drop_near_duplicates
from rxpanel.sources.files import write_checkpoint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(trains_quality())
    model = train_quality(read_corpus_table(spark, sf_dir, "documents"), labels)
    return score_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaked(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (packed unsigned 32-bit little-endian numbers)."""
    vocabulary = load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    return encoded.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", black_out_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_checkpoint(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

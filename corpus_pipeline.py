"""Corpus pipeline: language filtering, deduplication, redaction, source mixing and tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Each result is materialized to shared storage before the next stage starts, so losing an executor
requires recomputing at most part of one stage.

The first stage drops documents whose text is null or has no letters, and the second drops
duplicate rows. A null ``lang`` only excludes a document from language model training, even if
``lang`` is null in every row. A null ``source`` is treated as a separate source. Extra columns are
passed through, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptide.llm.language import filter_by_language, train_language_model
from shoptide.llm.queries import PIECE_MODEL, DEFAULT_MIXER
from shoptide.llm.sampled_pieces import with_sampled_pieces
from shoptide.llm.secret_examples import starter_findings
from shoptide.llm.secret_scan import redact_secrets, train_secret_model
from shoptide.llm.simhash import drop_near_duplicates
from shoptide.llm.tokenizer import resolve_tokenizer_path
from shoptide.sinks.tables import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in ``docs``."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every document. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs, train_secret_model(starter_findings(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the words."""
    return DEFAULT_MIXER.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece IDs. Null text produces no IDs."""
    encoded_df = with_sampled_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "lang", "source", "piece_ids", "n_pieces", "lossless"
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in the directory ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

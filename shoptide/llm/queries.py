"""Queries that run the corpus operators with default settings on ``<table>.parquet`` inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from shoptide.llm.html_text import with_main_text
from shoptide.llm.language import train_language_model, with_language
from shoptide.llm.mixing import SourceMixer, cyclic_weights
from shoptide.llm.quality import train_on_labels, with_quality
from shoptide.llm.sampled_pieces import with_sampled_pieces
from shoptide.llm.secret_examples import starter_findings
from shoptide.llm.secret_scan import train_secret_model, with_secrets
from shoptide.llm.simhash import find_near_duplicate_groups
from shoptide.llm.token_files import read_token_files, write_token_files
from shoptide.llm.tokenizer import resolve_tokenizer_path
from shoptide.session import new_work_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
DEFAULT_MIXER = SourceMixer(cyclic_weights([3, 1, 2]), total_share=1.5, most_copies=2)


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(_read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics and filter results, trusting documents labelled as good."""
    documents = _read_table(spark, data_dir)
    model = train_on_labels(documents, _read_table(spark, data_dir, "labels"))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return with_quality(documents, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "log_ratio"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and flag whether they round-trip."""
    encoded = with_sampled_pieces(
        _read_table(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mixture 1.5 times the corpus size."""
    allocated = DEFAULT_MIXER.allocate(_read_table(spark, data_dir))
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret locations and redacted text."""
    scanned = with_secrets(
        _read_table(spark, data_dir), train_secret_model(starter_findings(spark))
    )
    return scanned.select("doc_id", "n_candidates", "n_secrets", "secrets", "redacted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a 25% ``held_out`` split excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = _read_table(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(documents.filter(~held_out))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset and checksum."""
    work_dir = new_work_dir(spark, "tokens")
    write_token_files(
        _read_table(spark, data_dir),
        work_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    stored = read_token_files(spark, work_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))

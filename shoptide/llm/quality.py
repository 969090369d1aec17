"""Quality filtering using length and repetition heuristics and similarity to trusted text.

Two multinomials over hashed token unigrams and bigrams model a trusted target and the raw corpus
(as in Xie et al., "Data selection for language models via importance resampling", 2023). A text's
score is the mean log-likelihood ratio of its n-grams. Filtering uses a score threshold rather than
resampling, so the result depends only on the text and the model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shoptide.llm.columns import temp_column_name, sanitize_text, with_lookup_value
from shoptide.llm.hashing import (
    hashes_to_buckets,
    count_features,
    hash_ngrams,
    hash_tokens,
)
from shoptide.llm.tasks import with_row_results

# Matches alphanumeric or punctuation runs in UTF-8. Case is preserved because all-caps is a signal.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5


def _extract_features(text: bytes, bits: int) -> np.ndarray:
    hashes = hash_ngrams(hash_tokens(_TOKEN_PATTERN.findall(text)), longest=2)
    return hashes_to_buckets(np.concatenate(list(hashes)), bits)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by duplicate n-grams of length ``_REPEAT_WINDOW``."""
    *_, ngram_hashes = hash_ngrams(hash_tokens(words), _REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicates))
    return int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW


def _compute_text_stats(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


@dataclass(frozen=True)
class QualityModel:
    """Log-probability ratios of trusted text to the raw corpus, one per hash bucket."""

    log_ratios: np.ndarray
    bits: int

    def score(self, text: bytes) -> float:
        """Return the mean log-likelihood ratio of the text's n-grams, or 0 if it has none."""
        buckets = _extract_features(text, self.bits)
        return float(self.log_ratios.take(buckets).mean()) if len(buckets) else 0.0


def train_quality_model(
    documents: DataFrame,
    is_trusted: Column,
    *,
    text: Column | str = "text",
    bits: int = 16,
    pseudo_count: float = 10,
) -> QualityModel:
    """Train a quality model by counting corpus-wide and trusted n-grams in a single pass.

    Each bucket is smoothed with ``pseudo_count`` trusted n-grams and a proportional number of raw
    ones, so rare n-grams have little influence. Null text has no n-grams, a null ``is_trusted`` is
    treated as false, and rows are not deduplicated. Without trusted text, every log ratio is 0.
    """
    examples = documents.select(
        when(is_trusted, 1).otherwise(0).alias("label"),
        sanitize_text(text).cast("binary").alias("text"),
    )

    def featurize(texts: list[bytes]) -> Iterator[np.ndarray]:
        return (_extract_features(content, bits) for content in texts)

    untrusted, trusted = count_features(
        examples, featurize, labels=2, buckets=1 << bits
    )
    raw = untrusted + trusted
    expected = raw * (trusted.sum() / max(1, raw.sum()))
    return QualityModel(
        np.log((trusted + pseudo_count) / (expected + pseudo_count)), bits
    )


def train_on_labels(documents: DataFrame, labels: DataFrame, **kwargs) -> QualityModel:
    """Run :func:`train_quality_model`, trusting each ``doc_id`` labelled ``quality = 1``."""
    trusted = labels.filter("quality = 1 AND doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint").alias("key"), lit(True).alias("value")
    )
    flag_col = temp_column_name()
    flagged = with_lookup_value(
        documents, col("doc_id").cast("bigint"), trusted.distinct(), flag_col
    )
    return train_quality_model(flagged, col(flag_col), **kwargs)


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: Column | str = "text",
    least_words: int = 10,
    most_repeated_percent: int = 20,
    least_log_ratio: float = -0.2,
) -> DataFrame:
    """Add full-text statistics, the ``log_ratio`` score and a ``kept`` flag to each document.

    n_words, word_chars
        Number of words, split on ASCII whitespace, and their total length in code points.
    n_symbols
        Number of characters from the set ``#*$%&|<>``.
    n_dup_lines
        Number of non-blank lines that duplicate an earlier line.
    n_repeat_words
        Number of words covered by duplicate 5-grams, including the first occurrence.
    base_failed
        True if there are fewer than ``least_words`` words or more than ``most_repeated_percent``
        percent of them are repeated.
    kept
        True if the text passes those rules and scores at least ``least_log_ratio`` (inclusive).
        Text typical of the raw corpus scores about 0; the default rejects text whose n-grams are
        on average about 20% less frequent in trusted text.

    Null text is treated as empty: all its metrics are 0 and it fails. Rows are scored
    independently, so duplicate rows get the same result and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored = with_row_results(
        documents,
        lambda content: (
            *_compute_text_stats(content),
            broadcast_model.value.score(content),
        ),
        [sanitize_text(text).cast("binary")],
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, log_ratio double",
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < least_words) | (
        100 * n_repeat_words > most_repeated_percent * n_words
    )
    passes_filter = ~base_failed & (col("log_ratio") >= least_log_ratio)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_filter})

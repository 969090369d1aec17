"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text in one pass. The model is a log-probability
matrix whose size is fixed by its settings. It is broadcast to the executors, and each batch of
texts is scored with a single sparse matrix product.

Normalizing over only the trained languages would give any long text a posterior near 1, even in an
unseen script. A background class with a uniform n-gram distribution prevents this.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from shoptide.llm.columns import as_column, temp_column_name, sanitize_text
from shoptide.llm.hashing import hashes_to_buckets, count_features, hash_ngrams
from shoptide.llm.tasks import code_points, with_batch_results

UNDETERMINED = "und"

# Maximum matrix size to train and broadcast: 128 MB, or 256 languages with the default settings.
_MAX_CELLS = 1 << 25
# Characters per window, which bounds n-gram memory use regardless of text length.
_WINDOW = 1 << 15
# Log-probability penalty per n-gram for the background class, so that numbers, names and keys in
# a short text do not cause it to be scored as an unknown language.
_FOREIGN_PENALTY = 1.0


def _ngram_padding(longest: int) -> str:
    """Return the padding prepended to each text so that no n-gram spans two texts."""
    return " " * max(1, longest - 1)


def _sparse_ngrams(
    texts: Sequence[str], longest: int, bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield hashed n-grams in compressed sparse row (CSR) form, one character window at a time.

    Each item holds the slice of texts overlapping the window, their offsets and the bucket indices.
    """
    padding = _ngram_padding(longest)
    codepoints, offsets = code_points(
        [*(padding + text.lower() for text in texts), padding]
    )
    for start in range(0, offsets[-2], _WINDOW):
        window_size = min(_WINDOW, offsets[-2] - start)
        symbols = codepoints[start : start + window_size + len(padding)].astype(
            np.uint64
        )
        hashes = np.stack(
            [
                ngram_hashes[:window_size]
                for ngram_hashes in hash_ngrams(symbols, longest)
            ],
            axis=1,
        )
        rows = slice(
            offsets.searchsorted(start, "right") - 1,
            offsets.searchsorted(start + window_size),
        )
        yield rows, np.maximum(offsets[rows] - start, 0) * longest, hashes_to_buckets(
            hashes.ravel(), bits
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of bucket log-probabilities per language."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int
    bits: int

    def log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Return n-gram log-likelihoods with one row per text and one column per language."""
        totals = np.zeros((len(self.languages), len(texts)))
        for rows, offsets, buckets in _sparse_ngrams(
            texts, self.longest_ngram, self.bits
        ):
            for total, weights in zip(totals, self.log_probabilities, strict=True):
                total[rows] += np.add.reduceat(
                    weights.take(buckets), offsets, dtype=np.float64
                )
        return totals.T

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely trained language and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        # Every n-gram order covers the same characters, so average them to count the evidence once.
        log_joint = self.log_likelihoods(texts) / self.longest_ngram + self.log_priors
        padded_lengths = np.array([len(text) for text in texts]) + len(
            _ngram_padding(self.longest_ngram)
        )
        log_background = self.log_priors.min() - padded_lengths * (
            self.bits * np.log(2) + _FOREIGN_PENALTY
        )
        log_normalizer = np.logaddexp(
            np.logaddexp.reduce(log_joint, axis=1), log_background
        )
        posterior = np.exp(log_joint.max(axis=1) - log_normalizer)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            posterior.round(9) * has_letter,
        )


def train_language_model(
    documents: DataFrame,
    *,
    text: Column | str = "text",
    lang: Column | str = "lang",
    longest_ngram: int = 4,
    bits: int = 17,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a language classifier on the full ``text`` of every document with a ``lang`` label.

    Lower-cased n-grams of up to ``longest_ngram`` characters are hashed into ``2 ** bits`` buckets.
    A ``smoothing`` fraction of each language's probability mass is spread uniformly over them, so
    unseen n-grams favour no language, even with imbalanced training data.

    Rows with a null ``lang`` or a null or empty text are ignored, and duplicates are counted each
    time. If no rows remain, the model has no languages. Raises ``ValueError`` if there are too many
    languages for a 128 MB matrix.
    """
    num_buckets = 1 << bits
    labelled_df = documents.select(
        as_column(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).filter("lang IS NOT NULL AND text != ''")
    max_languages = _MAX_CELLS // num_buckets
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bits} bits"
        )

    def extract_features(texts: list[str]) -> Iterator[np.ndarray]:
        return (buckets for _, _, buckets in _sparse_ngrams(texts, longest_ngram, bits))

    label = array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    feature_counts = count_features(
        labelled_df.withColumn("label", label),
        extract_features,
        len(doc_counts),
        num_buckets,
    )
    weights = np.empty(feature_counts.shape, np.float32)
    for row, bucket_counts in zip(weights, feature_counts, strict=True):
        row[:] = np.log(
            (1 - smoothing) * bucket_counts / bucket_counts.sum()
            + smoothing / num_buckets
        )
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    return LanguageModel(list(doc_counts), np.log(priors), weights, longest_ngram, bits)


def with_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: Column | str = "text",
    names: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language of the full text as ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Out-of-distribution text, such as an unseen script or encoded data, gets the
    closest language with a score near 0. Ties are broken by language name. Rows are scored
    independently, so duplicates get the same prediction and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return broadcast_model.value.predict(texts.to_pylist())

    output_schema = "`{}` string, `{}` double".format(*names)
    return with_batch_results(documents, predict, [sanitize_text(text)], output_schema)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: Column | str = "text",
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents in one of ``languages`` (any by default) that score at least ``min_score``.

    A model with no languages cannot classify text. In that case, every text containing a letter is
    kept unless ``languages`` is specified.
    """
    if not model.languages and languages is None:
        return documents.filter(sanitize_text(text).rlike(r"\p{L}"))
    language_col, score_col = temp_cols = temp_column_name(), temp_column_name()
    is_allowed_language = col(language_col) != UNDETERMINED
    if languages is not None:
        is_allowed_language = col(language_col).isin(list(languages))
    scored_df = with_language(documents, model, text=text, names=temp_cols)
    return scored_df.filter(is_allowed_language & (col(score_col) >= min_score)).drop(
        *temp_cols
    )

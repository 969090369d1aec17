"""N-gram feature hashing and corpus-wide feature counts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.tasks import map_batches

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# A task flushes its buffered counts once they reach this many cells (64 MB).
_MAX_BUFFERED_CELLS = 1 << 23


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_tokens(tokens: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def hash_ngrams(symbols: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each n from 1 to ``longest``. The high bits are best mixed."""
    hashes = symbols * GOLDEN_GAMMA
    yield hashes
    for offset in range(1, longest):
        hashes = ((hashes ^ (hashes >> 29))[:-1] + symbols[offset:]) * GOLDEN_GAMMA
        yield hashes


def hashes_to_buckets(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** num_bits`` buckets."""
    return (hashes >> (64 - num_bits)).view(np.int64)


def count_features(
    df: DataFrame,
    featurize: Callable[[list], Iterable[np.ndarray]],
    labels: int,
    buckets: int,
) -> np.ndarray:
    """Count bucket occurrences per label and return a ``labels`` by ``buckets`` matrix.

    ``df`` has a 0-based ``label`` and a ``text`` column; ``featurize`` maps a batch of texts to
    arrays of bucket IDs. Tasks pre-aggregate their rows, so frequent labels or n-grams do not skew
    the shuffle, and the size of the result is independent of the corpus.
    """

    def flush(buffer: dict[int, np.ndarray]) -> Iterator[tuple]:
        while buffer:
            label, counts = buffer.popitem()
            nonzero_buckets = np.flatnonzero(counts)
            yield label * buckets + nonzero_buckets, counts[nonzero_buckets]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffer: dict[int, np.ndarray] = {}
        for batch in batches:
            row_labels = batch["label"].to_numpy()
            for label in np.unique(row_labels).tolist():
                if label not in buffer:
                    if len(buffer) * buckets >= _MAX_BUFFERED_CELLS:
                        yield from flush(buffer)
                    buffer[label] = np.zeros(buckets, np.int64)
                for bucket_ids in featurize(
                    batch["text"].filter(row_labels == label).to_pylist()
                ):
                    np.add.at(buffer[label], bucket_ids, 1)
        yield from flush(buffer)

    partial_counts = map_batches(
        df.select("label", "text"), count_partition, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(labels * buckets, np.int64)
    matrix[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix.reshape(labels, buckets)

"""Near-duplicate detection with SimHash: match 64-bit fingerprints by Hamming distance.

The texts are scanned once, and later stages handle only a few numbers per document. Fingerprints
are deduplicated before the search, so any number of exact copies counts as a single entry. The
search is implemented in :mod:`.gray_index` and has no false negatives.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from shoptide.llm.columns import (
    as_column,
    temp_column_name,
    sanitize_text,
    with_lookup_value,
)
from shoptide.llm.gray_index import find_spanning_edges
from shoptide.llm.tasks import with_row_results
from shoptide.operators.graphs import connected_components
from shoptide.operators.joins import lookup_join
from shoptide.sinks.tables import materialize

_SEED = 42
# Maximum number of shingles per step that cannot overflow the 16-bit counters.
_SHINGLES_PER_STEP = 2**16 - 1
_BLOCK_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash by a strict bitwise majority vote of the shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = zip(
        *(islice(words, offset, None) for offset in range(shingle_size)), strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def with_simhash(
    documents: DataFrame, *, text: Column | str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each document's full text.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words
    is joined with spaces and hashed with XXH64 (seed 42). A shorter text forms a single shingle,
    and a null or blank text gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_row_results(
        documents,
        lambda content: (simhash(content, shingle_words),),
        [sanitize_text(text).cast("binary")],
        "fingerprint bigint",
    )


def _with_group_representative(
    keyed_df: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Map ``(key, text)`` rows to ``key``, ``fingerprint`` and ``first``, the group's lowest key."""
    hashed_df = materialize(
        with_simhash(keyed_df, shingle_words=shingle_words).drop("text"), "simhash"
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("own")), "distinct"
    )
    edges_df = find_spanning_edges(distinct_df, max_distance, block_size)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    linked_df = materialize(distinct_df.join(components_df, "fingerprint"), "linked")
    min_keys_df = linked_df.groupBy("component").agg(F.min("own").alias("first"))
    representatives_df = lookup_join(linked_df, min_keys_df, ["component"]).select(
        "fingerprint", "first"
    )
    groups_df = distinct_df.join(representatives_df, "fingerprint", "left").select(
        "fingerprint", coalesce("first", "own").alias("first")
    )
    return lookup_join(hashed_df, groups_df, ["fingerprint"])


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    doc_id: Column | str = "doc_id",
    text: Column | str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and duplicate group (``component_id``).

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits. Each group
    is a connected component, identified by its lowest ``doc_id``. ``block_size`` is the number of
    fingerprints a task indexes at once and does not affect the result.

    Null and blank texts share fingerprint 0 and are grouped together. Duplicate rows are preserved.
    ``component_id`` is null only if all ids in the group are null. Empty input gives empty output.
    """
    keyed_df = documents.select(
        as_column(doc_id).alias("key"), as_column(text).alias("text")
    )
    grouped_df = _with_group_representative(
        keyed_df, shingle_words, max_distance, block_size
    )
    return grouped_df.selectExpr(
        "key AS doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    doc_id: Column | str = "doc_id",
    text: Column | str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the row with the lowest integer ``doc_id`` in each near-duplicate group.

    Groups are defined as in :func:`find_near_duplicate_groups`. Null ids sort last. Ties on id are
    broken by a hash of the text; among rows with the same id and text, an arbitrary one is kept.
    """
    numeric_id = as_column(doc_id).cast("bigint")
    key = struct(
        numeric_id.isNull().alias("is_unnamed"),
        coalesce(numeric_id, lit(0)).alias("doc_id"),
        xxhash64(as_column(text)).alias("text_hash"),
    )
    keyed_df = documents.select(key.alias("key"), as_column(text).alias("text"))
    grouped_df = _with_group_representative(
        keyed_df, shingle_words, max_distance, _BLOCK_SIZE
    )
    # List only the keys that need action: false means drop, true means keep one of several copies.
    duplicates_df = materialize(
        grouped_df.groupBy("key", (col("key") == col("first")).alias("value"))
        .count()
        .filter("NOT value OR count > 1"),
        "duplicates",
    )
    temp_col = temp_column_name()
    flagged_df = with_lookup_value(documents, key, duplicates_df, temp_col)
    unique_df = flagged_df.filter(col(temp_col).isNull()).drop(temp_col)
    if duplicates_df.filter("value").isEmpty():
        return unique_df
    return unique_df.union(
        flagged_df.filter(temp_col)
        .withColumn(temp_col, key)
        .dropDuplicates([temp_col])
        .drop(temp_col)
    )

"""Tests for SimHash fingerprints and the Gray code index against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from shoptide.llm import gray_index
from shoptide.llm.queries import simhash_groups
from shoptide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import assert_rows, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def plain_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    is_close = np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return set(map(tuple, np.argwhere(is_close).tolist()))


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_clustered_fingerprints(size: int) -> list[int]:
    """Generate distinct random fingerprints, many a small Hamming distance from an earlier one."""
    rng = random.Random(size)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < size:
        flip_mask = sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
        fingerprints.append(
            rng.choice([rng.getrandbits(64), rng.choice(fingerprints) ^ flip_mask])
        )
    return list(dict.fromkeys(fingerprints))


def make_fingerprint_df(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in signed]
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    df = make_fingerprint_df(spark, [i << 58 for i in range(64)])
    ordered = collect_rows(df.orderBy(gray_index.gray_rank(col("fingerprint"))))
    assert [fingerprint % 2**64 >> 58 for (fingerprint,) in ordered] == [
        i ^ i >> 1 for i in range(64)
    ]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_find_hamming_pairs_returns_each_close_pair_once(distance):
    fingerprints = sorted(make_clustered_fingerprints(1500))
    block = np.array(fingerprints, np.uint64)
    batches = gray_index.find_hamming_pairs(block, block, distance)
    pairs = [
        pair for a, b in batches for pair in zip(a.tolist(), b.tolist(), strict=True)
    ]
    assert sorted(pairs) == sorted(find_close_pairs(fingerprints, distance))


@pytest.mark.parametrize("block_size", [7, 100, 10_000])
def test_spanning_edges_preserve_connected_components(spark, tiny_slices, block_size):
    fingerprints = make_clustered_fingerprints(700)
    node_ids = {fingerprint: i for i, fingerprint in enumerate(fingerprints)}
    edge_rows = collect_rows(
        gray_index.find_spanning_edges(
            make_fingerprint_df(spark, fingerprints), 2, block_size
        )
    )
    edges = [(node_ids[a % 2**64], node_ids[b % 2**64]) for a, b in edge_rows]
    expected = label_connected_components(
        len(fingerprints), find_close_pairs(fingerprints, 2)
    )
    assert label_connected_components(len(fingerprints), edges) == expected


def test_prunes_block_pairs_beyond_max_hamming_distance(spark):
    blocks_df = spark.range(1024).selectExpr(
        "id AS block",
        "shiftleft(id ^ shiftright(id, 1), 54) AS ones",
        "shiftleft(1023 ^ id ^ shiftright(id, 1), 54) AS zeros",
    )
    expected = find_close_pairs([block ^ block >> 1 for block in range(1024)], 2)
    assert_rows(
        gray_index._find_candidate_block_pairs(blocks_df, 2).select("a", "b"), expected
    )


def test_simhash_groups_match_brute_force(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a b c " * 30_000]
    for seed in range(4):
        base = generate_text(seed, 700)
        texts += [
            base,
            base.upper(),
            *(f"{base} {generate_text(size, size)}" for size in range(1, 12)),
        ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_simhash, texts))
    groups = label_connected_components(len(texts), find_close_pairs(fingerprints, 2))
    assert len(set(groups)) < len(set(fingerprints))
    expected = [(i, f"{fingerprints[i]:016x}", groups[i]) for i in range(len(texts))]
    assert_rows(simhash_groups(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    hot_text, duplicate_text, null_id_text, unique_text = (
        generate_text(seed, 50) for seed in range(4)
    )
    rows = [
        (None, hot_text),
        *((doc_id, hot_text) for doc_id in range(10, 3000)),
        (1, duplicate_text),
        (1, duplicate_text),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (1, unique_text),
        (3, None),
        (2, " "),
    ]
    doc_ids, texts = zip(*rows, strict=True)
    df = with_conflicting_columns(documents(spark, texts, doc_id=doc_ids))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [
        (10, hot_text),
        (1, duplicate_text),
        (None, null_id_text),
        (1, unique_text),
        (2, " "),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []

"""Tests for source mixing: weighted target allocation and Pareto sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from shoptide.llm.mixing import SourceMixer, named_weights
from shoptide.llm.queries import DEFAULT_MIXER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    split_words,
)


def compute_redistributed_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            budget -= targets[name]
            del weights[name]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    counts = {
        "web": 900,
        "Web": 40,
        "": 150,
        None: 200,
        "é": 60,
        "\uffff": 90,
        "🙂": 300,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in sources]
    sources += ["blank"] * 4 + ["web"] * (len(EDGE_CASE_TEXTS) - 4)
    return with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS, source=sources)
    )


@pytest.fixture(scope="module")
def allocated(corpus):
    return sorted(DEFAULT_MIXER.allocate(corpus).collect())


def test_targets_are_redistributed_by_weight_and_met_within_tolerance(
    corpus, allocated
):
    texts = collect_by_doc_id(corpus, "text")
    assert [row["size"] for row in allocated] == [
        len(split_words(text)) for text in texts
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in allocated:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = compute_redistributed_targets(source_sizes)
    for row in allocated:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_mix_matches_allocation_regardless_of_partitioning(corpus, allocated):
    mixed_df = DEFAULT_MIXER.mix(corpus.repartition(5), copy_column="repeat")
    assert mixed_df.columns == [*corpus.columns, "repeat"]
    expected = [
        (row["doc_id"], copy_index)
        for row in allocated
        for copy_index in range(row["copies"])
    ]
    assert sorted(map(tuple, mixed_df.select("doc_id", "repeat").collect())) == expected


def test_keeps_whole_copies_and_draws_fixed_size_pareto_sample_of_remainder(spark):
    preferences = [0.125, 0.375, 0.75, 1.25, 50.0] * 600
    df = documents(spark, ["four words of text"] * len(preferences), wish=preferences)
    mixer = SourceMixer(
        named_weights({None: 1}), total_share=0.9, preference=col("wish"), seed=7
    )
    copies = collect_by_doc_id(mixer.allocate(df), "copies")

    hashed_df = df.withColumn("hash", xxhash64(lit(7), "doc_id", "text"))
    ranks = {}
    for doc_id, (preference, hash_value) in enumerate(
        zip(preferences, collect_by_doc_id(hashed_df, "hash"), strict=True)
    ):
        uniform = hash_value % 2**64 / 2**64
        probability = preference % 1
        if probability:
            ranks[doc_id] = uniform / (1 - uniform) / (probability / (1 - probability))
    sampled_ids = set(sorted(ranks, key=ranks.get)[:900])
    assert copies == [
        min(int(preference), 2) + (doc_id in sampled_ids)
        for doc_id, preference in enumerate(preferences)
    ]

    mean_copies = defaultdict(float)
    for preference, num_copies in zip(preferences, copies, strict=True):
        mean_copies[min(preference, 2)] += num_copies / 600
    assert list(mean_copies.values()) == pytest.approx(list(mean_copies), abs=0.05)


def test_drops_zero_weight_sources_and_upsamples_small_sources_to_cap(spark):
    df = documents(spark, ["a b", "c " * 200_000, "d"], source=["books", "spam", None])
    mixer = SourceMixer(named_weights({"books": 1, "spam": 0}), most_copies=3)
    assert collect_by_doc_id(mixer.allocate(df), "target", "copies") == [
        (6, 3),
        (0, 0),
        (0, 0),
    ]


def test_duplicate_rows_are_sampled_together_including_null_ids(spark):
    ids = [None, *range(99)] * 2
    df = documents(spark, ["two words"] * 200, doc_id=ids)
    allocated = (
        SourceMixer(named_weights({}, default=1), total_share=0.5)
        .allocate(df)
        .collect()
    )
    assert len({(row["doc_id"], row["copies"]) for row in allocated}) == 100
    assert sum(row["copies"] for row in allocated) == 100


def test_sample_size_is_exact_when_cutoff_falls_among_duplicates(spark, tiny_slices):
    ids = [7] * 150 + list(range(100, 150))
    df = with_conflicting_columns(documents(spark, ["two words"] * 200, doc_id=ids))
    mixer = SourceMixer(named_weights({}, default=1), total_share=0.5)
    expected = Counter(
        row["doc_id"] for row in mixer.allocate(df).collect() if row["copies"]
    )
    assert expected.total() == 100
    mixed_df = mixer.mix(df.repartition(3))
    assert mixed_df.dtypes == df.dtypes
    assert Counter(row["doc_id"] for row in mixed_df.collect()) == expected


def test_empty_input_returns_empty_allocation(spark):
    assert DEFAULT_MIXER.allocate(documents(spark, [])).collect() == []

"""Tests that sketch decoding recovers exactly the paragraphs that differ."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shoptide.llm.paragraph_sketch import (
    Sketch,
    paragraph_digests,
    with_differences,
    with_fingerprint,
    with_fingerprint_difference,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def lines(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def brute_force(old: str | None, new: str | None) -> tuple:
    before, after = (set(paragraph_digests(text or "")) for text in (old, new))
    old_counts, new_counts = (
        Counter(filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))))
        for text in (old, new)
    )
    n_shared = (old_counts & new_counts).total()
    n_union = (old_counts | new_counts).total()
    return (
        sorted(before - after),
        sorted(after - before),
        n_shared / n_union if n_union else 1.0,
    )


def test_differences_match_brute_force(spark):
    rng = random.Random(0)
    old, new = (
        [
            lines(rng.choices(range(size), k=rng.randint(0, size)))
            for size in range(1, 300, 3)
        ]
        for _ in range(2)
    )
    old = old + EDGE_CASE_TEXTS
    new = new + EDGE_CASE_TEXTS[::-1]
    diff_df = with_differences(documents(spark, old, source=new), {"new": "source"})
    actual = collect_by_doc_id(diff_df, "new.removed", "new.added", "new.likeness")
    assert actual == list(map(brute_force, old, new))
    assert {24, 48, 96} <= set(collect_by_doc_id(diff_df, "new.cells"))


def test_fingerprint_difference_decodes_small_changes_and_is_null_for_large_changes(
    spark,
):
    old = lines(range(5000))
    new = [lines([*range(1, 5000), -1]), old, lines(range(2500))]
    fingerprints_df = with_fingerprint(documents(spark, new)).withColumn(
        "old", lit(str(Sketch.of(paragraph_digests(old), 24)))
    )
    diff_df = with_fingerprint_difference(fingerprints_df, "old", "fingerprint")
    expected = [brute_force(old, new[0]), ([], [], 1.0), (None, None, None)]
    assert collect_by_doc_id(diff_df, "removed", "added", "likeness") == expected
    null_diff_df = with_fingerprint_difference(fingerprints_df, "source", "fingerprint")
    assert collect_by_doc_id(null_diff_df, "likeness") == [None] * 3


def test_fingerprint_counts_duplicate_paragraphs_and_treats_blank_texts_as_equal(spark):
    df = documents(spark, ["a", "a\na", None, "", " \n"])
    fingerprints = collect_by_doc_id(with_fingerprint(df), "fingerprint")
    assert len(set(fingerprints[:3])) == 3
    assert len(set(fingerprints[2:])) == 1


def test_rejects_invalid_or_mismatched_cell_counts(spark):
    with pytest.raises(ValueError, match="multiple"):
        with_fingerprint(documents(spark, []), cells=10)
    with pytest.raises(ValueError, match="same number"):
        Sketch.of([], 3).difference(Sketch.of([], 6))

"""Tests for quality statistics and log-ratio filtering of unlabelled low-quality text."""

import math
import random
import re
from collections import Counter
from operator import methodcaller

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from shoptide.llm.quality import train_on_labels, train_quality_model, with_quality
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, gram in enumerate(ngrams)
        if counts[gram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é| ", "\n", "c\r\n", "\t"]
    text_at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold[:-3],
        "a " * 5,
        "a " * 6,
    ]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    df = documents(spark, texts)
    scored_df = with_quality(df, train_quality_model(df, lit(False)))
    assert collect_by_doc_id(scored_df, *COUNT_COLUMNS, "base_failed") == list(
        map(brute_force, texts)
    )
    assert scored_df.filter("kept = base_failed OR log_ratio != 0").isEmpty()


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    def ngrams(text: str) -> list:
        return [*text.split(), *zip(text.split(), text.split()[1:], strict=False)]

    texts = ["a b a c", "a b b", "d d d a"]
    trusted = Counter(ngrams(texts[0]) + ngrams(texts[1]))
    raw = trusted + Counter(ngrams(texts[2]))
    scale = trusted.total() / raw.total()
    log_ratios = {
        gram: math.log((trusted[gram] + 1) / (raw[gram] * scale + 1)) for gram in raw
    }
    expected = [
        sum(map(log_ratios.get, ngrams(text))) / len(ngrams(text)) for text in texts
    ]

    df = documents(spark, texts)
    model = train_quality_model(df, col("doc_id") < 2, pseudo_count=1)
    assert collect_by_doc_id(with_quality(df, model), "log_ratio") == pytest.approx(
        expected
    )


def test_classifies_unlabelled_clean_and_corrupted_text(spark):
    # Simulate low-quality documents by deliberately corrupting clean prose.
    corruptions = [
        str.upper,
        methodcaller("replace", " ", " | "),
        methodcaller("replace", " ", "$ "),
    ]
    clean_texts = [generate_text(seed, 300) for seed in range(200)]
    corrupted_texts = [
        corruptions[seed % 3](generate_text(1000 + seed, 300)) for seed in range(60)
    ]
    df = documents(spark, clean_texts + corrupted_texts)
    labels = [(doc_id, 1) for doc_id in range(100)] + [
        (0, 1),
        (None, 1),
        (210, None),
        (220, 0),
    ]
    model = train_on_labels(df, create_df(spark, "doc_id bigint, quality int", labels))
    assert (
        collect_by_doc_id(with_quality(df, model), "kept")
        == [True] * 200 + [False] * 60
    )


def test_accuracy_on_held_out_sample_labels(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_held_out = xxhash64("doc_id") % 2 == 0
    scored_df = with_quality(df, train_on_labels(df, labels_df.filter(~is_held_out)))
    held_out_df = scored_df.join(labels_df.filter(is_held_out), "doc_id").filter(
        "NOT base_failed"
    )
    assert (
        held_out_df.selectExpr("avg(CAST(kept = (quality = 1) AS INT))").first()[0]
        > 0.98
    )

"""Tests for language identification: parity with reference naive Bayes and held-out accuracy."""

import base64
import math
import random
from collections import Counter

import pytest

from shoptide.llm import hashing, language
from shoptide.llm.language import (
    filter_by_language,
    train_language_model,
    with_language,
)
from shoptide.llm.queries import predicted_languages
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, documents, generate_text

LABELS = ["en"] * 30 + ["de"] * 8 + ["el"] * 2
TRAINING_TEXTS = [generate_text(seed, 80, label) for seed, label in enumerate(LABELS)]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*TRAINING_TEXTS, None, "", "no label"]
    labels = [*LABELS, "xx", "xx", None]
    return train_language_model(documents(spark, texts, lang=labels))


def test_log_likelihoods_match_reference_naive_bayes(spark, monkeypatch):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {text.lower()} "
        return [
            padded[start : start + size]
            for start in range(len(padded) - 1)
            for size in (1, 2)
        ]

    corpus = {"a": "abba Abc", "b": "cé cc"}
    df = documents(spark, list(corpus.values()), lang=list(corpus))
    model = train_language_model(df, longest_ngram=2, bits=20)
    monkeypatch.setattr(language, "_WINDOW", 4)
    texts = ["ab", "", "cc abé x", "B"]
    for text, actual in zip(texts, model.log_likelihoods(texts), strict=True):
        expected = [
            sum(
                math.log(0.99 * counts[ngram] / counts.total() + 0.01 / 2**20)
                for ngram in extract_ngrams(text)
            )
            for counts in (
                Counter(extract_ngrams(sample)) for sample in corpus.values()
            )
        ]
        assert list(actual) == pytest.approx(expected)


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    labels = list(SYLLABLES) * 20
    texts = [
        generate_text(1000 + seed, 6, label).upper()
        for seed, label in enumerate(labels)
    ]
    predictions_df = with_language(documents(spark, texts, lang=["en"] * 60), model)
    assert model.languages == ["de", "el", "en"]
    assert collect_by_doc_id(predictions_df, "lang_pred") == labels
    assert all(0.9 < score <= 1 for score in collect_by_doc_id(predictions_df, "score"))


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    df = documents(
        spark, [None, "", "12 + 3 🙂", generate_text(0, 9), generate_text(0, 9, "de")]
    )
    assert (
        collect_by_doc_id(with_language(df, model), "lang_pred", "score")[:3]
        == [("und", 0)] * 3
    )
    assert [row["doc_id"] for row in filter_by_language(df, model).collect()] == [3, 4]
    assert filter_by_language(df, model, languages=["de"]).collect() == df.tail(1)


def test_out_of_distribution_texts_score_low_and_are_filtered_out(spark, model):
    unknown_texts = [
        "Съешь ещё этих мягких французских булок, да выпей же чаю. " * 40,
        "今天天气很好，我们去公园散步。",
        base64.b64encode(random.Random(0).randbytes(3000)).decode(),
    ]
    known_texts = [
        "the",
        f"{generate_text(1, 12)} 4041894974608795 {unknown_texts[1]}",
        generate_text(2, 50_000, "el"),
    ]
    df = documents(spark, unknown_texts + known_texts)
    for predicted, score in collect_by_doc_id(
        with_language(df, model), "lang_pred", "score"
    )[:3]:
        assert predicted in model.languages
        assert score < 0.01
    assert collect_by_doc_id(filter_by_language(df, model), "text") == known_texts


def test_ties_break_alphabetically_with_low_confidence(spark):
    df = documents(spark, ["same", "same"], lang=["b", "a"])
    model = train_language_model(df)
    assert (
        collect_by_doc_id(with_language(df, model), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    assert filter_by_language(df, model).isEmpty()


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert collect_by_doc_id(
        with_language(documents(spark, ["text"]), model), "lang_pred"
    ) == ["und"]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    df = documents(spark, ["text", None, "123 !?", "你好"])
    model = train_language_model(df)
    assert collect_by_doc_id(filter_by_language(df, model), "text") == ["text", "你好"]
    assert filter_by_language(df, model, languages=["en"]).isEmpty()


def test_raises_when_matrix_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(documents(spark, list("abc"), lang=list("abc")), bits=24)


def test_feature_counts_are_preserved_across_partial_flushes(spark):
    examples_df = spark.range(0, 30, numPartitions=1).selectExpr(
        "id % 3 AS label", "id % 2 AS text"
    )
    counts = hashing.count_features(
        examples_df, lambda texts: [texts], labels=3, buckets=1 << 22
    )
    assert counts[:, :2].tolist() == [[5, 5]] * 3
    assert counts.sum() == 30


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.selectExpr("avg(CAST(lang = lang_pred AS INT))").first()[0] > 0.99
    )

"""Tests that samples follow the lattice distribution, are deterministic per key, and round-trip."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shoptide.llm import piece_lattice
from shoptide.llm.piece_lattice import PieceLattice
from shoptide.llm.queries import PIECE_MODEL
from shoptide.llm.sampled_pieces import with_decoded_text, with_sampled_pieces
from shoptide.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def lattice(model_path) -> PieceLattice:
    return PieceLattice(model_path, alpha=0.15)


def enumerate_segmentations(text: str, vocab: dict[str, int]) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefixes = [text[:end] for end in range(1, len(text) + 1) if text[:end] in vocab]
    return [
        (vocab[prefix], *rest)
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :], vocab)
    ]


@pytest.mark.parametrize("text", ["nothing", "to  be."])
def test_frequencies_match_enumerated_probabilities(lattice, text):
    n_samples = 60_000
    vocab = {piece: piece_id for piece_id, piece in lattice.pieces.items()}
    weights = {
        path: math.exp(lattice.log_weights[list(path)].sum())
        for path in enumerate_segmentations(" " + text, vocab)
    }
    counts = Counter(
        map(tuple, lattice.sample([text] * n_samples, np.arange(n_samples)).to_pylist())
    )
    assert len(counts) > 10
    assert counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 5 * math.sqrt(expected) + 3


def test_word_occurrences_are_sampled_independently(lattice):
    ids = lattice.sample([" ".join(["nothing"] * 300)], np.arange(1))[0].as_py()
    assert (
        len(set("|".join(lattice.pieces[piece_id] for piece_id in ids).split(" "))) > 10
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\n\rab你"), min_size=1, max_size=5))
def test_arbitrary_texts_round_trip(lattice, texts):
    assert lattice.decode(lattice.sample(texts, np.arange(len(texts)))) == texts


def test_sampling_is_independent_of_batching_and_window_size(lattice, monkeypatch):
    texts = [generate_text(seed, 300, "de") for seed in range(6)]
    seeds = np.arange(6)
    batched = lattice.sample(texts, seeds).to_pylist()
    monkeypatch.setattr(piece_lattice, "_WINDOW", 50)
    unbatched = [
        lattice.sample([text], seeds[i : i + 1])[0].as_py()
        for i, text in enumerate(texts)
    ]
    assert batched == unbatched


def test_sentencepiece_decodes_sampled_ids_to_original_text(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 5000, "el")]
    encoded_df = with_sampled_pieces(documents(spark, texts), model_path)
    expected = [text or "" for text in texts]
    processor = SentencePieceProcessor(model_file=model_path)
    assert [
        processor.decode(ids) for ids in collect_by_doc_id(encoded_df, "piece_ids")
    ] == expected
    assert (
        collect_by_doc_id(
            with_decoded_text(encoded_df.drop("text"), model_path), "text"
        )
        == expected
    )
    assert encoded_df.filter("NOT lossless OR n_pieces != size(piece_ids)").isEmpty()


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model_path):
    df = documents(spark, [generate_text(0, 100)] * 20)
    baseline = collect_by_doc_id(with_sampled_pieces(df, model_path), "piece_ids")
    assert baseline == collect_by_doc_id(
        with_sampled_pieces(df.repartition(3), model_path), "piece_ids"
    )
    assert baseline != collect_by_doc_id(
        with_sampled_pieces(df, model_path, seed=1), "piece_ids"
    )
    assert len(set(map(tuple, baseline))) == 20


def test_decoding_skips_null_control_and_out_of_range_ids(spark, model_path):
    word_id, invalid_byte_id = SentencePieceProcessor(
        model_file=model_path
    ).piece_to_id(["▁the", "<0xFF>"])
    id_lists = [None, [], [1, word_id, None, -5, 10**6, word_id, 2], [invalid_byte_id]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, piece_ids array<int>"
    )
    assert collect_by_doc_id(with_decoded_text(df, model_path), "text") == [
        "",
        "",
        "the the",
        "\ufffd",
    ]


def test_very_long_word_round_trips_at_any_batch_position(lattice):
    long_word = "=" * 2_000_000
    unbatched = lattice.sample([long_word], np.array([7]))
    batched = lattice.sample(["before", long_word, long_word], np.array([1, 7, 8]))
    assert lattice.decode(batched) == ["before", long_word, long_word]
    assert batched[1].values.equals(unbatched[0].values)
    assert not batched[2].values.equals(unbatched[0].values)

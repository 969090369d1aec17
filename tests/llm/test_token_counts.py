"""Tests that incremental token counts match a full re-tokenization of the edited text."""

import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer, models

from shoptide.llm.token_counts import (
    EDITS_TYPE,
    TokenTree,
    apply_edits,
    with_token_tree,
)
from shoptide.llm.tokenizer import WordEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [*"  \n\t\xa0\x1ca7!.,🙂\N{COMBINING ACUTE ACCENT}", "  ", "the", "'s"]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def word_encoder(name: str) -> WordEncoder:
    return WordEncoder(Path(resolve_tokenizer_path(name)).read_text())


def count(name: str, text: str | None) -> int:
    return len(library(name).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_word_encoder_ids_match_tokenizer(name, texts):
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        encoded.ids.tolist() for encoded in word_encoder(name).encode(texts)
    ] == expected


@pytest.mark.parametrize("name", VOCABULARIES)
def test_count_is_exact_after_random_edits(name):
    encoder = word_encoder(name)
    rng = random.Random(0)
    for _ in range(60):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 3, 300, 900])))
        tree = TokenTree.of_text(text, encoder)
        for _ in range(40):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 1, 2, 30, 2000]))
            replacement = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 0, 1, 1, 2, 20, 600]))
            )
            text = text[:start] + replacement + text[end:]
            tree = TokenTree.from_bytes(tree.to_bytes())
            tree.edit(text, start, end, encoder)
            assert (tree.chars, tree.tokens) == (len(text), count(name, text))


@pytest.mark.parametrize("name", VOCABULARIES)
def test_count_is_exact_after_edit_at_any_offset_including_leaf_boundaries(name):
    encoder = word_encoder(name)
    text = "the  cat " * 20
    for start in range(len(text) + 1):
        for end, replacement in [
            (start, " "),
            (start, "s"),
            (start + 1, ""),
            (start + 1, "\n"),
        ]:
            tree = TokenTree.of_text(text, encoder)
            edited_text = text[:start] + replacement + text[end:]
            tree.edit(edited_text, start, min(end, len(text)), encoder)
            assert tree.tokens == count(name, edited_text)


def test_encodes_full_text_when_tokens_span_words():
    vocab = {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}
    tokenizer = Tokenizer(models.BPE(vocab, [("f", " "), ("f ", "t")]))
    assert TokenTree.of_text("f t f t", WordEncoder(tokenizer.to_str())).tokens == 3


@pytest.mark.parametrize("name", VOCABULARIES)
def test_full_text_counts_match_tokenizer(spark, name):
    counts_df = with_token_tree(
        documents(spark, EDGE_CASE_TEXTS), resolve_tokenizer_path(name)
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        count(name, text) for text in EDGE_CASE_TEXTS
    ]


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    name = VOCABULARIES[0]
    text = generate_text(0, 50_000)
    counts_df = with_token_tree(documents(spark, [text]), resolve_tokenizer_path(name))
    edited_df = apply_edits(
        counts_df, expr("array(struct(90000, 4, 'new'))"), resolve_tokenizer_path(name)
    )
    row = edited_df.first()
    assert row["text"] == text[:90_000] + "new" + text[90_004:]
    assert row["n_tokens"] == count(name, row["text"])
    assert row["encoded_chars"] < 400


def test_handles_edge_case_edits_and_null_token_trees(spark):
    name = VOCABULARIES[0]
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 1, "x")], "one two"),
        ("one two", [(99, 5, " three"), (-2, 5, None)], " two three"),
        ("one two", [(3, None, "!"), (0, -4, ">")], ">one! two"),
        (None, [(0, 0, "from nothing")], "from nothing"),
        ("one two", [(0, 99, "")], ""),
    ]
    df = spark.createDataFrame(
        [(doc_id, text, edits, None) for doc_id, (text, edits, _) in enumerate(cases)],
        f"doc_id bigint, text string, edits {EDITS_TYPE}, token_tree binary",
    )
    expected = [(edited_text, count(name, edited_text)) for *_, edited_text in cases]
    for input_df in (df, with_token_tree(df, resolve_tokenizer_path(name))):
        edited_df = apply_edits(input_df, "edits", resolve_tokenizer_path(name))
        assert collect_by_doc_id(edited_df, "text", "n_tokens") == expected

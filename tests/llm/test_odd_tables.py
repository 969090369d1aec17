"""Test column-adding operators on nulls, duplicates, long texts, name conflicts and empty input."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, unhex, xxhash64

from shoptide.llm import columns
from shoptide.llm.html_text import with_main_text
from shoptide.llm.language import train_language_model, with_language
from shoptide.llm.paragraph_sketch import with_differences, with_fingerprint
from shoptide.llm.quality import train_quality_model, with_quality
from shoptide.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from shoptide.llm.sampled_pieces import with_sampled_pieces
from shoptide.llm.secret_scan import with_secrets
from shoptide.llm.simhash import with_simhash
from shoptide.llm.token_counts import with_token_tree
from shoptide.llm.tokenizer import resolve_tokenizer_path
from shoptide.session import changed_settings
from tests.helpers import assert_rows, create_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 120_000), "x" * 30_000]


@pytest.fixture(scope="module")
def operators(spark, secret_model):
    training_df = documents(spark, [generate_text(0, 200)], lang=["en"])
    return {
        "html": lambda df: with_main_text(df.withColumnRenamed("text", "html")),
        "language": partial(with_language, model=train_language_model(training_df)),
        "quality": partial(
            with_quality, model=train_quality_model(training_df, lit(True))
        ),
        "secrets": partial(with_secrets, model=secret_model),
        "simhash": with_simhash,
        "fingerprint": with_fingerprint,
        "differences": partial(with_differences, versions={"other": "source"}),
        "tokens": partial(
            with_token_tree, tokenizer_path=resolve_tokenizer_path(WORD_TOKENIZER)
        ),
        "pieces": partial(
            with_sampled_pieces, model_path=resolve_tokenizer_path(PIECE_MODEL)
        ),
    }


@pytest.fixture(
    params="html language quality secrets simhash fingerprint differences tokens pieces".split()
)
def operator(request, operators):
    return operators[request.param]


def test_preserves_edge_case_rows_and_columns_with_identical_results_for_duplicates(
    spark, operator
):
    ids = [None, *range(1, len(TEXTS))]
    df = with_conflicting_columns(documents(spark, TEXTS * 2, doc_id=ids * 2))
    result = operator(df).collect()
    assert set(Counter(map(repr, result)).values()) == {2}
    assert {row["doc_id"] for row in result} == set(ids)
    assert {row[name] for row in result for name in df.columns[4:]} == {"mine"}


def test_overwrites_existing_output_columns(spark, operator):
    df = documents(spark, ["Some plain words"])
    expected_df = operator(df)
    stale_columns = {
        name: lit("stale") for name in expected_df.columns[4:] if name != "text"
    }
    assert (
        operator(df.withColumns(stale_columns)).first().asDict()
        == expected_df.first().asDict()
    )


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_handles_invalid_utf8(spark, operator):
    df = documents(spark, [""]).withColumn(
        "text", unhex(lit("61FF20C3")).cast("string")
    )
    result_df = operator(df)
    assert result_df.select(xxhash64(*result_df.columns)).first()


def test_large_lookup_table_is_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(columns, "_MOST_BROADCAST_ROWS", 1)
    df = create_df(spark, "key bigint", [(1,), (1,), (3,), (None,)])
    lookup_df = create_df(spark, "key bigint, value bigint", [(1, 10), (2, 20)])
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = columns.with_lookup_value(df, col("key"), lookup_df, "found")
        assert_rows(joined_df, [(1, 10), (1, 10), (3, None), (None, None)])
        assert "Broadcast" not in get_physical_plan(joined_df)

"""Tests that token files round-trip the tokenizer output and have a compact index."""

import io
import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptide.llm.elias_fano import EliasFano
from shoptide.llm.queries import WORD_TOKENIZER, stored_token_ids
from shoptide.llm.token_files import TokenShard, read_token_files, write_token_files
from shoptide.llm.tokenizer import resolve_tokenizer_path
from shoptide.session import changed_settings
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 5 * seed, "de") for seed in range(60)),
    generate_text(0, 100_000),
]


def encode_texts(texts, end_id: int = 1) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1))
def test_elias_fano_round_trips_sorted_integers(numbers):
    numbers.sort()
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(numbers, np.uint64)).to_bytes())
    )
    assert encoded.select(0, len(numbers)).tolist() == numbers


def test_elias_fano_selects_ranges_and_has_near_optimal_size():
    rng = random.Random(0)
    offsets = list(accumulate(int(rng.lognormvariate(6, 1.5)) for _ in range(5000)))
    encoded = EliasFano.encode(np.array(offsets))
    for start in range(len(offsets)):
        stop = min(len(offsets), start + rng.choice([1, 2, 700]))
        assert encoded.select(start, stop).tolist() == offsets[start:stop]
    assert 8 * len(encoded.to_bytes()) / 5000 < 2.2 + math.log2(offsets[-1] / 5000)
    with pytest.raises(IndexError):
        encoded.select(5000, 5001)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


@pytest.mark.parametrize(("end_id", "kind"), [(1, "<u2"), (70_000, "<u4")])
def test_shards_store_tokens_contiguously_in_doc_id_order(
    spark, tmp_path, end_id, kind
):
    doc_ids = [-(2**63), *range(-5, 3 * len(TEXTS) - 11, 3), 2**63 - 1]
    df = with_conflicting_columns(documents(spark, TEXTS[::-1], doc_id=doc_ids[::-1]))
    output_dir = tmp_path / "token files"
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
        write_token_files(
            df, str(output_dir), tokenizer_path, end_id=end_id, shard_tokens=1000
        )

    expected = encode_texts(TEXTS, end_id)
    shards = sorted(output_dir.glob("*.bin"))
    assert len(shards) > 8
    all_tokens = np.concatenate([np.fromfile(shard, kind) for shard in shards])
    assert all_tokens.tolist() == [
        token for doc_tokens in expected for token in doc_tokens
    ]
    readers = [TokenShard(shard.with_suffix("").as_uri()) for shard in shards]
    assert [
        doc_tokens.tolist() for reader in readers for doc_tokens in reader
    ] == expected

    # An orphan file from a lost executor is not listed in a manifest, so it must be ignored.
    (output_dir / "tokens-000000-00000-lost.bin").write_bytes(b"\x07\x00")
    offsets = accumulate(map(len, expected), initial=0)
    stored_rows = sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
    assert stored_rows == list(
        zip(doc_ids, offsets, map(len, expected), expected, strict=False)
    )


def test_writes_all_rows_with_null_or_duplicate_doc_ids(spark, tmp_path):
    df = documents(spark, ["b", "a", "b", None], doc_id=[5, None, 5, 7])
    write_token_files(
        df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    stored_df = read_token_files(spark, str(tmp_path)).drop("ids")
    assert_rows(stored_df, [(None, 0, 2), (5, 2, 2), (5, 4, 2), (7, 6, 1)])
    with pytest.raises(FileExistsError):
        write_token_files(
            df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
        )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_stored_token_ids_reports_offsets_and_checksums(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected, offset = [], 0
    for doc_id, ids in enumerate(encode_texts(texts)):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert_rows(stored_token_ids(spark, str(tmp_path)), expected)

"""SentencePiece encoding with reproducible subword sampling, and the matching decoder.

Training on varied segmentations makes a model robust to rare words. Sampling is seeded by each
row's key, so the ids are stable across task retries, repartitioning and clusters.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from shoptide.llm.columns import as_column, sanitize_text
from shoptide.llm.piece_lattice import PieceLattice
from shoptide.llm.tasks import with_batch_results


def with_sampled_pieces(
    documents: DataFrame,
    model_path: str,
    *,
    key: Column | str = "doc_id",
    text: Column | str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the full text, and its length ``n_pieces``.

    The ids are also decoded, and ``lossless`` flags whether the result matches the input. A
    segmentation is sampled in proportion to ``probability ** alpha``: 0 samples uniformly, and a
    large ``alpha`` gives the most likely one. Use a different ``seed`` for each epoch. In long runs
    with no natural piece boundary, a boundary is forced every 4,096 characters.

    Null or empty text has no pieces. Rows with the same key and text get the same ids, and null is
    a valid key. Empty input gives empty output.
    """
    lattice = documents.sparkSession.sparkContext.broadcast(
        PieceLattice(model_path, alpha)
    )

    def encode_batch(text_batch: pa.Array, seeds: pa.Array) -> tuple:
        texts = text_batch.to_pylist()
        ids = lattice.value.sample(texts, seeds.to_numpy())
        lossless = list(map(str.__eq__, lattice.value.decode(ids), texts))
        return ids, ids.value_lengths(), lossless

    input_cols = [sanitize_text(text), xxhash64(lit(seed), as_column(key))]
    output_schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    return with_batch_results(documents, encode_batch, input_cols, output_schema)


def with_decoded_text(
    documents: DataFrame, model_path: str, *, piece_ids: Column | str = "piece_ids"
) -> DataFrame:
    """Add a ``text`` column by losslessly decoding ``piece_ids``.

    A null or empty array decodes to an empty string. Null, control and out-of-vocabulary ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    lattice = documents.sparkSession.sparkContext.broadcast(
        PieceLattice(model_path, alpha=0)
    )
    ids = as_column(piece_ids).cast("array<int>")
    return with_batch_results(
        documents,
        lambda id_batch: [lattice.value.decode(id_batch)],
        [ids],
        "text string",
    )

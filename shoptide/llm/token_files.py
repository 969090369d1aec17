"""Binary storage for a tokenized corpus: one token id array with Elias-Fano document offsets.

The array is split into shards of two files each:

``<shard>.bin``
    Raw token ids as little-endian unsigned integers, so a training loop can memory-map the file.
    Ids are 16-bit if the vocabulary fits, and 32-bit otherwise.
``<shard>.idx``
    A header, the documents' token offsets, then each ``doc_id`` as a delta from the first one.
    Both lists are encoded with :mod:`.elias_fano`: about 2 bytes per document instead of 16.

The Parquet table ``manifest`` lists the shards and their global start offsets. Each task attempt
uses unique file names and the manifest is written last, so orphaned files from a lost executor are
never read.
"""

from __future__ import annotations

import io
import struct
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shoptide import files
from shoptide.llm.columns import as_column, sanitize_text
from shoptide.llm.elias_fano import EliasFano
from shoptide.llm.tasks import map_batches, pack_ragged_array
from shoptide.llm.tokenizer import broadcast_tokenizer
from shoptide.session import get_shuffle_partitions
from shoptide.sinks.tables import materialize

_MAGIC = b"TOKEF\x01"
# Header fields: magic bytes, bytes per token id, null doc_id count, first non-null doc_id.
_HEADER = struct.Struct("<6sBIq")
_MAX_DOCUMENTS_PER_SHARD = 1 << 20
_TOKENS_PER_READ = 1 << 21


class TokenShard:
    """Shard reader that fetches any document with a single seek. Needs no Spark session."""

    def __init__(self, uri: str):
        self._file_system, self._path = FileSystem.from_uri(uri)
        with self._file_system.open_input_stream(f"{self._path}.idx") as stream:
            index = io.BytesIO(stream.read())
        magic, bytes_per_id, self._unnamed, self._first_id = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is no index of token ids")
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._bounds = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in the shard."""
        return self.ids(*self.bounds(position, position + 1).tolist())

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents ``[start, stop)`` and the last one's end offset."""
        return self._bounds.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the shard's token ids at offsets ``[start, end)``."""
        bytes_per_id = self._id_type.itemsize
        with self._file_system.open_input_file(f"{self._path}.bin") as source:
            content = source.read_at((end - start) * bytes_per_id, start * bytes_per_id)
        return np.frombuffer(content, self._id_type, end - start)

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        non_null_count = self._doc_ids.count
        deltas = (
            self._doc_ids.select(0, non_null_count)
            if non_null_count
            else np.empty(0, np.uint64)
        )
        ids = pa.array(deltas.view(np.int64) + self._first_id)
        return pa.concat_arrays([pa.nulls(self._unnamed, pa.int64()), ids])


def _write_shard(
    uri: str,
    documents: Iterator[tuple[int | None, bytes]],
    bytes_per_id: int,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write ``documents`` until the shard is full, and return its document and token counts."""
    file_system, path = FileSystem.from_uri(uri)
    offsets, doc_ids = array("q", [0]), array("q")
    with file_system.open_output_stream(f"{path}.bin", buffer_size=1 << 20) as output:
        for doc_id, packed in documents:
            output.write(packed)
            offsets.append(offsets[-1] + len(packed) // bytes_per_id)
            if doc_id is not None:
                doc_ids.append(doc_id)
            if offsets[-1] >= shard_tokens or len(offsets) > _MAX_DOCUMENTS_PER_SHARD:
                break
    n_documents = len(offsets) - 1
    first_id = doc_ids[0] if doc_ids else 0
    with file_system.open_output_stream(f"{path}.idx") as output:
        output.write(
            _HEADER.pack(_MAGIC, bytes_per_id, n_documents - len(doc_ids), first_id)
        )
        for values in (np.array(offsets), np.array(doc_ids, np.int64) - first_id):
            output.write(EliasFano.encode(values.view(np.uint64)).to_bytes())
    return n_documents, offsets[-1]


def _with_start_offsets(shards_df: DataFrame) -> DataFrame:
    """Add ``start``, each shard's global token offset, using a running sum of per-task totals."""
    # A single window partition is intentional: it holds only one row per task that wrote shards.
    task_window = Window.partitionBy(col("tokens") > 0).orderBy("task")
    task_offsets_df = (
        shards_df.groupBy("task")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select(
            "task",
            (F.sum("tokens").over(task_window) - col("tokens")).alias("task_start"),
        )
    )
    return shards_df.join(task_offsets_df, "task").selectExpr(
        "shard", "task_start + start_in_task AS start", "n_documents", "n_tokens"
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    doc_id: Column | str = "doc_id",
    text: Column | str = "text",
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each full text, append ``end_id``, and write shards in ascending ``doc_id`` order.

    ``folder`` must be new or empty, on a file system that Arrow can access from the executors: a
    shared mount, HDFS or an object store. One range shuffle sorts the texts; each task then
    streams its ids into shards of about ``shard_tokens`` tokens without splitting any document.

    A null or empty text is written as just ``end_id``. Null ``doc_id`` values sort first. Documents
    with duplicate ids are all written, ordered by text hash. Empty input produces no shards.
    """
    spark = documents.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_directory(spark, folder)
    output_uri = files.get_qualified_uri(spark, folder)
    encoder = broadcast_tokenizer(spark, tokenizer_path)
    bytes_per_id = 2 if max(encoder.value.largest_id, end_id) < 1 << 16 else 4
    end_id_bytes = end_id.to_bytes(bytes_per_id, "little")

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
        keys, texts = batch.to_pydict().values()
        for key, encoded in zip(keys, encoder.value.encode(texts), strict=True):
            yield key, encoded.ids.astype(f"<u{bytes_per_id}").tobytes() + end_id_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoded_docs = chain.from_iterable(map(encode_batch, batches))
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        start = 0
        for shard_index, first_doc in zip(count(), encoded_docs):
            shard = f"tokens-{partition_id:06d}-{shard_index:05d}-{attempt_id}"
            remaining_docs = chain([first_doc], encoded_docs)
            n_documents, n_tokens = _write_shard(
                f"{output_uri}/{shard}", remaining_docs, bytes_per_id, shard_tokens
            )
            yield [partition_id], [shard], [start], [n_documents], [n_tokens]
            start += n_tokens

    sort_cols = col("doc_id"), xxhash64("text")
    texts_df = documents.select(
        as_column(doc_id).cast("bigint").alias("doc_id"),
        sanitize_text(text).alias("text"),
    )
    shards_df = map_batches(
        texts_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        write_partition,
        "task int, shard string, start_in_task bigint, n_documents bigint, n_tokens bigint",
    )
    _with_start_offsets(materialize(shards_df, "shards")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian unsigned 32-bit integers.
    """
    input_uri = files.get_qualified_uri(spark, folder)

    def build_ids_array(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        if packed:
            return pack_ragged_array(ids.astype("<u4"), offsets)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{input_uri}/{entry['shard']}")
            doc_ids = shard.doc_ids()
            shard_offsets = shard.bounds(0, len(shard))
            start = 0
            while start < len(shard):
                stop = min(
                    shard_offsets.searchsorted(shard_offsets[start] + _TOKENS_PER_READ),
                    len(shard),
                )
                offsets = shard_offsets[start : stop + 1]
                ids = build_ids_array(
                    (offsets - offsets[0]).astype(np.int32),
                    shard.ids(offsets[0], offsets[-1]),
                )
                yield doc_ids[start:stop], offsets[:-1] + entry["start"], np.diff(
                    offsets
                ), ids
                start = stop

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    ids_type = "binary" if packed else "array<int>"
    output_ddl = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return map_batches(
        manifest_df.repartition(get_shuffle_partitions(spark)),
        read_partition,
        output_ddl,
    )

"""Helpers for running Python functions over size-limited Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoptide import files
from shoptide.session import new_work_dir

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_PACKAGE = Path(__file__).resolve().parent.parent
_ARCHIVE = "shoptide-modules.zip"
# Per-row results can take 40x the memory of their input slice; other workloads need far less.
_ROW_SLICE_BYTES = 1 << 20
_BATCH_SLICE_BYTES = 4 << 20


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once. If loaded from an archive, it is already there."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    path = f"{new_work_dir(spark, 'package')}/{_ARCHIVE}"
    files.write_bytes_if_absent(spark, path, buffer.getvalue())
    sc.addPyFile(files.get_qualified_uri(spark, path))


def _slice_batches(batches: Iterable[Batch], max_bytes: int) -> Iterator[Batch]:
    """Split ``batches`` into slices of at most ``max_bytes`` or a single row, preserving order."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            mid = len(batch) // 2
            yield from _slice_batches(
                [batch.slice(0, mid), batch.slice(mid)], max_bytes
            )
        elif len(batch):
            yield batch


def _to_struct_array(columns: Sequence, row_type: pa.StructType) -> pa.StructArray:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, row_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(row_type))


def with_batch_results(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column],
    output_ddl: str,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to Arrow arrays of ``input_cols``.

    Only ``input_cols`` are serialized to the Python workers, and no shuffle is needed.
    """
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    row_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_batches(batches, _ROW_SLICE_BYTES):
            yield _to_struct_array(func(*batch.flatten()), row_type)
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"_{index}") for index, column in enumerate(input_cols))
    )
    result = arrow_udf(process_batches, schema)(input_struct)
    return df.withColumns({name: result[name] for name in schema.names})


def with_row_results(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[Column],
    output_ddl: str,
) -> DataFrame:
    """Add columns like :func:`with_batch_results`, but call ``func`` once per row."""

    def apply_per_row(*arrays: pa.Array) -> list[tuple]:
        return list(
            zip(*map(func, *(array.to_pylist() for array in arrays)), strict=True)
        )

    return with_batch_results(df, apply_per_row, input_cols, output_ddl)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Map each partition with ``func``, which yields batches of columns matching ``output_ddl``."""
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    row_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_slice_batches(batches, _BATCH_SLICE_BYTES)):
            yield pa.RecordBatch.from_struct_array(_to_struct_array(columns, row_type))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and their offsets, including both ends."""
    codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codepoints, np.cumsum([0, *map(len, texts)])


def pack_ragged_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``values`` in an Arrow binary array split at ``offsets``, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(values.itemsize * offsets.astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_ragged_array(
    packed: pa.LargeBinaryArray, dtype: type[np.integer]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of ``packed``; the inverse of :func:`pack_ragged_array`."""
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(packed) + 1)
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data_buffer, dtype, offsets[-1]), offsets

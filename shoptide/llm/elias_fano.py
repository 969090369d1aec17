"""Elias-Fano encoding of sorted integers, with constant-time random access.

Each value is split into low and high bits. The low bits are stored verbatim. The high part plus the
value's index gives the position of a set bit in a bit vector at most three times as long as the
list, so n values below u take about ``2 + log2(u / n)`` bits each. The position of every 512th set
bit is sampled, so locating any other (*select*) only scans between the two adjacent samples.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_STEP = 512
# Header fields: value count, low bits per value, and bit vector size in bytes.
_HEADER = struct.Struct("<IBI")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of up to 2 ** 30 unsigned 64-bit integers."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must be in non-decreasing order."""
        values = np.asarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers are not in ascending order")
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bytes = values.view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width]
        positions = (values >> width).astype(np.int64) + np.arange(count)
        highs = np.zeros((max_value >> width) + count, np.uint8)
        highs[positions] = 1
        packed = (np.packbits(bits, bitorder="little") for bits in (lows, highs))
        return cls(count, width, *packed, positions[::_SAMPLE_STEP].astype("<u4"))

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes` from the current position of ``stream``."""
        count, width, high_bytes = _HEADER.unpack(stream.read(_HEADER.size))

        def read_array(size: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(size * np.dtype(dtype).itemsize), dtype, size
            )

        lows = read_array(-(-count * width // 8), "u1")
        highs = read_array(high_bytes, "u1")
        return cls(
            count, width, lows, highs, read_array(-(-count // _SAMPLE_STEP), "<u4")
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, the low bits, the bit vector and its samples."""
        header = _HEADER.pack(self.count, self.low_width, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indexes ``[start, stop)`` without decoding the whole sequence."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"{start}:{stop} is no range among {self.count} numbers")
        start_sample = start // _SAMPLE_STEP
        end_sample = -(-stop // _SAMPLE_STEP)
        scan_from = int(self.samples[start_sample])
        scan_to = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = (
            np.flatnonzero(_unpack_bits(self.highs, scan_from, scan_to)) + scan_from
        )
        highs = set_bits[start % _SAMPLE_STEP :][: stop - start] - np.arange(
            start, stop
        )

        width = self.low_width
        low_bits = _unpack_bits(self.lows, start * width, stop * width).reshape(
            stop - start, width
        )
        lows = low_bits @ (np.uint64(1) << np.arange(width, dtype=np.uint64))
        return highs.astype(np.uint64) << width | lows

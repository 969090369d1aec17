"""Document fingerprints for computing paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of
paragraph digests: each digest is inserted into one cell in each of three rows. Subtracting two
fingerprints cancels all shared paragraphs, regardless of their number. The remainder is decoded by
repeatedly peeling pure cells, which hold a single digest. If the difference is too large to decode,
the sketches are rebuilt with more cells.

A paragraph is a non-blank line with surrounding whitespace stripped. Duplicates count as separate
paragraphs, and order is ignored.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable
from dataclasses import dataclass
from operator import sub, xor

from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shoptide.llm.columns import as_column, sanitize_text
from shoptide.llm.tasks import with_row_results

_ROWS = 3
# A digest's hash unpacks into a checksum and one cell index per row.
_CHECKSUM_AND_INDEXES = struct.Struct(f"<{1 + _ROWS}I")
_CELL_BYTES = 16
_DIFFERENCE_SCHEMA = "removed array<bigint>, added array<bigint>, likeness double"


def paragraph_digests(text: str) -> list[int]:
    """Return a signed 64-bit digest for each paragraph of ``text``, in order."""
    digests, occurrences = [], {}
    for paragraph in filter(None, map(bytes.strip, text.encode().split(b"\n"))):
        occurrences[paragraph] = occurrence = occurrences.get(paragraph, -1) + 1
        digests.append(xxh3_64_intdigest(paragraph, occurrence) - (1 << 63))
    return digests


@dataclass(slots=True)
class Sketch:
    """An IBLT whose cells each store a count, an XOR of digests and an XOR of checksums."""

    counts: list[int]
    digests: list[int]
    checks: list[int]

    @classmethod
    def of(cls, digests: Iterable[int], cells: int) -> Sketch:
        """Build a sketch of ``digests`` with the given number of cells."""
        sketch = cls([0] * cells, [0] * cells, [0] * cells)
        for digest in digests:
            sketch._add(digest, 1, *sketch._locate(digest))
        return sketch

    @classmethod
    def parse(cls, fingerprint: str) -> Sketch:
        """Deserialize a sketch from a Base64 ``fingerprint``."""
        packed = base64.b64decode(fingerprint)
        cells = len(packed) // _CELL_BYTES
        values = list(struct.unpack(f"<{cells}i{cells}q{cells}I", packed))
        return cls(values[:cells], values[cells : 2 * cells], values[2 * cells :])

    def __str__(self) -> str:
        struct_format = "<{0}i{0}q{0}I".format(len(self.counts))
        packed = struct.pack(struct_format, *self.counts, *self.digests, *self.checks)
        return base64.b64encode(packed).decode()

    def __sub__(self, other: Sketch) -> Sketch:
        if len(self.counts) != len(other.counts):
            raise ValueError(
                "only sketches with the same number of cells can be subtracted"
            )
        return Sketch(
            list(map(sub, self.counts, other.counts)),
            list(map(xor, self.digests, other.digests)),
            list(map(xor, self.checks, other.checks)),
        )

    @property
    def size(self) -> int:
        """The number of paragraphs in the sketch."""
        return sum(self.counts) // _ROWS

    def difference(self, new: Sketch) -> tuple[list[int], list[int], float] | None:
        """Return the digests removed and added in ``new``, and the Jaccard similarity.

        Returns None if decoding fails, in which case more cells are needed.
        """
        residual = self - new
        digests_by_sign: dict[int, list[int]] = {1: [], -1: []}
        stack = [
            cell
            for cell, count in enumerate(residual.counts)
            if count in digests_by_sign
        ]
        while stack:
            cell = stack.pop()
            sign = residual.counts[cell]
            digest = residual.digests[cell]
            if sign in digests_by_sign:
                checksum, cells = residual._locate(digest)
                if checksum == residual.checks[cell] and cell in cells:
                    digests_by_sign[sign].append(digest)
                    residual._add(digest, -sign, checksum, cells)
                    stack += cells
        if any(residual.counts) or any(residual.digests):
            return None
        removed = sorted(digests_by_sign[1])
        added = sorted(digests_by_sign[-1])
        union_size = self.size + len(added)
        return (
            removed,
            added,
            (self.size - len(removed)) / union_size if union_size else 1.0,
        )

    def _locate(self, digest: int) -> tuple[int, tuple[int, int, int]]:
        # Seed the hash with the row width so that colliding digests are separated on retry.
        width = len(self.counts) // _ROWS
        hash_bytes = xxh3_128_digest(digest.to_bytes(8, "little", signed=True), width)
        checksum, hash1, hash2, hash3 = _CHECKSUM_AND_INDEXES.unpack(hash_bytes)
        return checksum, (
            hash1 % width,
            width + hash2 % width,
            2 * width + hash3 % width,
        )

    def _add(self, digest: int, sign: int, checksum: int, cells: Iterable[int]) -> None:
        for cell in cells:
            self.counts[cell] += sign
            self.digests[cell] ^= digest
            self.checks[cell] ^= checksum


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _ROWS:
        raise ValueError(f"the number of cells must be a positive multiple of {_ROWS}")


def with_fingerprint(
    documents: DataFrame, *, text: Column | str = "text", cells: int = 24
) -> DataFrame:
    """Add ``fingerprint``, a Base64-encoded sketch of the full text with 16 bytes per cell.

    Two fingerprints can usually decode up to ``cells / 2`` differing paragraphs. Identical texts
    have identical fingerprints; null, empty and blank texts all get the empty sketch. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output.
    """
    _validate_cell_count(cells)

    def compute_fingerprint(content: str) -> tuple[str]:
        return (str(Sketch.of(paragraph_digests(content), cells)),)

    return with_row_results(
        documents, compute_fingerprint, [sanitize_text(text)], "fingerprint string"
    )


def with_fingerprint_difference(
    pairs: DataFrame, old: Column | str, new: Column | str
) -> DataFrame:
    """Compare two stored fingerprints in each row, without needing the original texts.

    Adds the sorted digests of the ``removed`` and ``added`` paragraphs, and their versions' Jaccard
    similarity as ``likeness`` (1 if both are empty). All three are null if either fingerprint is
    null or the difference is too large to decode; use :func:`with_differences` for those rows.
    """

    def diff_fingerprints(
        old_fingerprint: str | None, new_fingerprint: str | None
    ) -> tuple:
        diff = (
            old_fingerprint
            and new_fingerprint
            and Sketch.parse(old_fingerprint).difference(Sketch.parse(new_fingerprint))
        )
        return diff or (None, None, None)

    return with_row_results(
        pairs, diff_fingerprints, [as_column(old), as_column(new)], _DIFFERENCE_SCHEMA
    )


def with_differences(
    documents: DataFrame,
    versions: dict[str, Column | str],
    *,
    text: Column | str = "text",
    cells: int = 24,
) -> DataFrame:
    """Add the text's ``fingerprint`` and a paragraph diff against each of ``versions``.

    Each version name becomes a struct column with that version's ``fingerprint``, the three outputs
    of :func:`with_fingerprint_difference`, and the number of ``cells`` used to decode them. Whenever
    decoding fails, both sketches are rebuilt with twice as many cells, so results are exact and
    never null. Null texts are treated as empty.
    """
    _validate_cell_count(cells)

    def diff_versions(base_text: str, *version_texts: str) -> tuple:
        base_digests = paragraph_digests(base_text)
        base_sketches = {cells: Sketch.of(base_digests, cells)}
        results = []
        for version_digests in map(paragraph_digests, version_texts):
            num_cells = cells
            version_sketch = Sketch.of(version_digests, cells)
            fingerprint = str(version_sketch)
            while (diff := base_sketches[num_cells].difference(version_sketch)) is None:
                num_cells *= 2
                version_sketch = Sketch.of(version_digests, num_cells)
                base_sketches[num_cells] = base_sketches.get(num_cells) or Sketch.of(
                    base_digests, num_cells
                )
            results.append((fingerprint, *diff, num_cells))
        return str(base_sketches[cells]), *results

    version_schema = f"struct<fingerprint string, {_DIFFERENCE_SCHEMA}, cells int>"
    output_schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {version_schema}" for name in versions)]
    )
    input_cols = [sanitize_text(column) for column in (text, *versions.values())]
    return with_row_results(documents, diff_versions, input_cols, output_schema)

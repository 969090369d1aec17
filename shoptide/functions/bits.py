"""Bit positions for the visitor bitmaps and Bloom filters, which are stored as 64-bit words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, shiftright

WORD_BITS = 64
_POSITION_BITS = 6
_MAX_KEY_LENGTH = len(str(-(2**63)))


def bitmap_offset(key: str, bits: int, seed: int) -> Column:
    """A 64-bit key's place in a bitmap of ``bits`` bits.

    It is ``offset * seed + character`` folded over the key's decimal text, modulo ``bits``. Written
    out as a polynomial, it stays in generated code.
    """
    terms = [
        f"ascii(substr(STRING({key}), -{power + 1}, 1)) * {pow(seed, power, bits)}L"
        for power in range(_MAX_KEY_LENGTH)
    ]
    return expr(f"({' + '.join(terms)}) % {bits}")


def word_index(offset: Column | str) -> Column:
    """Which word of a bitmap holds ``offset``."""
    return shiftright(offset, _POSITION_BITS)


def word_mask(offset: Column) -> Column:
    """A word in which only the bit for ``offset`` is set."""
    position = offset.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def bloom_mask(key_hash: Column | str, probes: int) -> Column:
    """A word with up to ``probes`` bits set, each chosen by another part of a 64-bit hash."""
    masks = [
        word_mask(shiftright(key_hash, _POSITION_BITS * probe))
        for probe in range(probes)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)

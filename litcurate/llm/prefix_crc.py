"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end.

A CRC is linear over GF(2): `crc(a + b) == shift_crcs(crc(a), len(b)) ^ crc(b)`, where `shift_crcs`
multiplies by a power of x modulo the CRC polynomial. XORing with the shifted CRC of the shorter
prefix cancels it out of the longer one, so a substring of any length costs a few table lookups.
"""

import zlib
from collections.abc import Iterable

import numpy as np

# Shifts are applied by table lookup, one base-32 digit of the length at a time.
_LENGTH_BITS = 35
_DIGIT_BITS = 5
_DIGITS = 1 << _DIGIT_BITS
# All values of each of a CRC's four bytes. A linear map is stored as its outputs for these values.
_BYTE_VALUES = (
    np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
)


def _apply_linear_maps(
    maps: np.ndarray, map_index: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    """Apply the linear map selected by `map_index` to each CRC, using table lookups."""
    result = np.zeros_like(crcs)
    table_offsets = np.asarray(map_index) * _BYTE_VALUES.size
    for byte in range(4):
        result ^= maps.take(table_offsets + (256 * byte + (crcs >> 8 * byte & 0xFF)))
    return result


def _build_shift_tables() -> np.ndarray:
    """Build a table per position and digit that shifts by `digit * _DIGITS**position` bytes."""
    shift_one_byte = np.vectorize(
        lambda crc: zlib.crc32(b"\0", crc) ^ zlib.crc32(b"\0"), "I"
    )
    step_map = shift_one_byte(_BYTE_VALUES)
    tables = []
    for _ in range(_LENGTH_BITS // _DIGIT_BITS):
        maps = [_BYTE_VALUES]
        for _ in range(_DIGITS):
            maps.append(_apply_linear_maps(step_map, 0, maps[-1]))
        step_map = maps.pop()
        tables.append(maps)
    return np.array(tables)


_SHIFT_TABLES = _build_shift_tables()


def shift_crcs(crcs: np.ndarray, lengths: np.ndarray, position: int = 0) -> np.ndarray:
    """Return each CRC's contribution to the running CRC after `lengths` more bytes."""
    shifted = _apply_linear_maps(_SHIFT_TABLES[position], lengths & _DIGITS - 1, crcs)
    if (pending := np.flatnonzero(lengths >= _DIGITS)).size:
        shifted[pending] = shift_crcs(
            shifted[pending], lengths[pending] >> _DIGIT_BITS, position + 1
        )
    return shifted


def running_crcs(chunks: Iterable[bytes]) -> np.ndarray:
    """Return 0 for the empty prefix, then the cumulative CRC after each chunk, in one pass."""
    crc = 0
    return np.array(
        [0, *[crc := zlib.crc32(chunk, crc) for chunk in chunks]], np.uint32
    )


def extend_crcs(crcs: np.ndarray, suffix: bytes) -> np.ndarray:
    """Return the CRC of each prefix with `suffix` appended."""
    return shift_crcs(crcs, np.full(len(crcs), len(suffix))) ^ np.uint32(
        zlib.crc32(suffix)
    )


def between(
    start_crcs: np.ndarray, end_crcs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC of each substring, given the prefix CRCs at its start and end."""
    return end_crcs ^ shift_crcs(start_crcs, lengths)

"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the lowest bits of every value, and each subsequent level stores the next bits of
the values that need more. A continuation bitmap flags those values, and a value's rank (the number
of set bits before it) is its index in the next level. A rank directory allows random access to any
value with three small reads per level.

Binary layout (little-endian)::

    u32 levels, then u32 width and u32 count for each level
    for each level: its chunks; and unless it is the last, its bitmap and its u32 directory
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Frequent tokens have small ids that fit in one byte; larger ids grow by nibbles at first.
CHUNK_BITS = (8, 4, 4, 4, 4, 8)
BLOCK_BITS = 512

_U32 = np.dtype("<u4")

ReadAt = Callable[[int, int], bytes]


def encode(values: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> bytes:
    """Encode an array of unsigned 32-bit integers, which must have fewer than 2**32 elements."""
    if not set(chunk_bits) <= {1, 2, 4, 8} or sum(chunk_bits) < 32:
        raise ValueError("chunks must have 1, 2, 4 or 8 bits, and 32 together")
    header, sections = [], []
    for width in chunk_bits:
        header += [width, len(values)]
        sections.append(_pack(values.astype(np.uint8) & (1 << width) - 1, width))
        values = values >> width
        has_more_bits = values > 0
        if not has_more_bits.any():
            break
        bitmap = np.packbits(
            _pad_to_multiple(has_more_bits, BLOCK_BITS), bitorder="little"
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, BLOCK_BITS // 8).sum(axis=1)
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype(_U32)]
        values = values.compress(has_more_bits)
    return b"".join([np.array([len(header) // 2, *header], _U32), *sections])


class _Level(NamedTuple):
    width: int
    size: int
    chunks: int
    bitmap: int
    directory: int


class CodeReader:
    """Random-access reader for encoded values, backed by a ``read_at(offset, size)`` function."""

    def __init__(self, read_at: ReadAt) -> None:
        self._read_at = read_at
        header = read_at(4, 8 * self._number(0, 4))
        self._levels, offset = [], 4 + len(header)
        for width, size in np.frombuffer(header, _U32).reshape(-1, 2).tolist():
            bitmap_offset = offset + -(-size * width // 8)
            num_blocks = -(-size // BLOCK_BITS)
            directory_offset = bitmap_offset + num_blocks * BLOCK_BITS // 8
            self._levels.append(
                _Level(width, size, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + 4 * num_blocks

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, index: int) -> int:
        """Return the value at ``index`` without decoding any others."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            value |= (self._number(level.chunks + byte, 1) >> bit) % (
                1 << level.width
            ) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, BLOCK_BITS)
            bitmap = self._number(level.bitmap + block * BLOCK_BITS // 8, bit // 8 + 1)
            if not bitmap >> bit & 1:
                break
            index = (
                self._number(level.directory + 4 * block, 4)
                + (bitmap % (1 << bit)).bit_count()
            )
            shift += level.width
        return value

    def to_numpy(self) -> np.ndarray:
        """Decode all values, working from the last level back to the first."""
        high_bits = None
        for level in reversed(self._levels):
            chunks = _unpack(self._bytes(level.chunks, level.bitmap), level.width)
            values = chunks[: level.size].astype(_U32)
            if high_bits is not None:
                bitmap = np.unpackbits(
                    self._bytes(level.bitmap, level.directory), bitorder="little"
                )
                values[np.flatnonzero(bitmap.view(bool))] |= high_bits << level.width
            high_bits = values
        return high_bits

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read_at(offset, size), "little")

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read_at(start, end - start), np.uint8)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    columns = _pad_to_multiple(chunks, 8 // width).reshape(-1, 8 // width).T
    return np.bitwise_or.reduce(
        [column << i * width for i, column in enumerate(columns)]
    )


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    columns = [packed >> shift & (1 << width) - 1 for shift in range(0, 8, width)]
    return np.stack(columns, axis=1).ravel()

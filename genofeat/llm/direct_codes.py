"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

A value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value,
level 1 the second chunk of those that need one, and so on. Each level has a bitmap of continuation
bits, and a value's rank (the number of set bits before it) is its index in the next level. A rank
directory answers rank queries by reading at most 64 bytes of the bitmap.

Layout, little-endian: the value count of each level as a 32-bit integer; then for each level
its chunks, its bitmap and its directory (the rank at every 512th value, 32 bits each).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

CHUNK_BITS = (8, 4, 4, 8, 8)
RANK_STEP = 512
COUNT_TYPE = np.dtype("<u4")
HEADER_BYTES = COUNT_TYPE.itemsize * len(CHUNK_BITS)


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as directly addressable codes."""
    counts, parts = [], []
    for bits in CHUNK_BITS:
        chunks = values.astype(np.uint8)
        values = values >> bits
        has_next = values != 0
        values = values.compress(has_next)
        bitmap = np.packbits(has_next, bitorder="little")
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), RANK_STEP // 8),
            dtype=np.int64,
        )
        counts.append(len(chunks))
        parts += [
            chunks if bits == 8 else _pack_nibbles(chunks),
            bitmap,
            (popcounts.cumsum() - popcounts).astype(COUNT_TYPE),
        ]
    return b"".join([np.array(counts, COUNT_TYPE), *parts])


class _Level(NamedTuple):
    bits: int
    shift: int
    count: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class DirectAccessCodes:
    """A random-access reader for encoded values, backed by a ``read(offset, n_bytes)`` callback."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        self._levels = []
        shift, chunks_offset = 0, HEADER_BYTES
        for bits, count in zip(
            CHUNK_BITS,
            np.frombuffer(read(0, HEADER_BYTES), COUNT_TYPE).tolist(),
            strict=True,
        ):
            bitmap_offset = chunks_offset + (count * bits + 7) // 8
            directory_offset = bitmap_offset + (count + 7) // 8
            self._levels.append(
                _Level(
                    bits, shift, count, chunks_offset, bitmap_offset, directory_offset
                )
            )
            shift = shift + bits
            chunks_offset = directory_offset + COUNT_TYPE.itemsize * (
                (count + RANK_STEP - 1) // RANK_STEP
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Decode only the value at ``index``, using at most three small reads per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = 0
        for level in self._levels:
            byte, bit = divmod(index * level.bits, 8)
            value |= (
                self._integer(level.chunks_at + byte, 1) >> bit
            ) % 2**level.bits << level.shift
            block, index_in_block = divmod(index, RANK_STEP)
            bitmap = self._integer(
                level.bitmap_at + block * RANK_STEP // 8, index_in_block // 8 + 1
            )
            if not bitmap >> index_in_block & 1:
                break
            block_rank = self._integer(
                level.directory_at + COUNT_TYPE.itemsize * block, COUNT_TYPE.itemsize
            )
            index = block_rank + (bitmap % 2**index_in_block).bit_count()
        return value

    def decode(self) -> np.ndarray:
        """Decode all values."""
        high_bits = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            chunks = self._bytes(level.chunks_at, level.bitmap_at)
            values = (
                chunks if level.bits == 8 else _unpack_nibbles(chunks)[: level.count]
            ).astype(np.uint32)
            has_next = np.unpackbits(
                self._bytes(level.bitmap_at, level.directory_at), bitorder="little"
            )
            values[np.flatnonzero(has_next.view(bool))] |= high_bits << level.bits
            high_bits = values
        return high_bits

    def _integer(self, offset: int, n_bytes: int) -> int:
        return int.from_bytes(self._read(offset, n_bytes), "little")

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read(start, end - start), np.uint8, end - start)


def _pack_nibbles(chunks: np.ndarray) -> np.ndarray:
    chunks = np.pad(chunks & 0x0F, (0, len(chunks) % 2))
    return chunks[0::2] | chunks[1::2] << 4


def _unpack_nibbles(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed & 0x0F, packed >> 4], axis=1).ravel()

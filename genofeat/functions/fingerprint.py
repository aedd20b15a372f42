"""Compute word ids as the FarmHash Fingerprint64 of each word's UTF-8 bytes.

Stored records and trained models depend on these exact ids and Spark has no built-in FarmHash, so it
is computed with numpy directly on Arrow batch buffers. FarmHash uses a different routine for each
input length range; each is implemented as one vectorised function over the words in that range.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

# The three FarmHash multipliers, and the seed for inputs longer than one block.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)
SEED = 81
BLOCK_BYTES = 64


def word_id(word: Column) -> Column:
    """Return the word's fingerprint as a signed 64-bit integer, or null for a null word."""
    return arrow_udf(fingerprints, LongType())(word)


def fingerprints(words: pa.Array) -> pa.Array:
    """Compute the signed fingerprint of each element of a string or binary array."""
    binary_words = pc.fill_null(words.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = binary_words.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_words) + 1, binary_words.offset * 8
    )
    data = np.concatenate(
        [np.frombuffer(data_buffer or b"", np.uint8), np.zeros(8, np.uint8)]
    )
    # Element i of this overlapping view is the little-endian uint64 in bytes i to i + 7.
    at = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    starts, ends = offsets[:-1], offsets[1:]
    lengths = ends - starts

    hashes = np.full(len(binary_words), K2)
    for min_length, max_length, hash_fn in LENGTH_RANGES:
        indices = np.flatnonzero((lengths >= min_length) & (lengths <= max_length))
        if len(indices):
            hashes[indices] = hash_fn(
                at, starts[indices], ends[indices], lengths[indices].astype(np.uint64)
            )
    return pa.array(
        hashes.view(np.int64), mask=words.is_null().to_numpy(zero_copy_only=False)
    )


def _rotate(value, bits):
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value):
    return value ^ (value >> 47)


def _fold(low, high, multiplier):
    mixed = _shift_mix((low ^ high) * multiplier)
    return _shift_mix((high ^ mixed) * multiplier) * multiplier


def _hash_len_1_to_3(at, start, end, length):
    first, middle, last = (
        at[offset] & 0xFF for offset in (start, (start + end) // 2, end - 1)
    )
    return (
        _shift_mix(((first + (middle << 8)) * K2) ^ ((length + (last << 2)) * K0)) * K2
    )


def _hash_len_4_to_7(at, start, end, length):
    head = at[start] & 0xFFFFFFFF
    tail = at[end - 4] & 0xFFFFFFFF
    return _fold(length + (head << 3), tail, K2 + 2 * length)


def _hash_len_8_to_16(at, start, end, length):
    multiplier = K2 + 2 * length
    head, tail = at[start] + K2, at[end - 8]
    return _fold(
        _rotate(tail, 37) * multiplier + head,
        (_rotate(head, 25) + tail) * multiplier,
        multiplier,
    )


def _mix_four(a, b, c, d, salt, multiplier):
    low = _rotate(a + b, 43) + _rotate(c, 30) + d
    return low, _fold(low, a + _rotate(b + salt, 18) + c, multiplier)


def _hash_len_17_to_32(at, start, end, length):
    multiplier = K2 + 2 * length
    head = at[start] * K1
    return _mix_four(
        head, at[start + 8], at[end - 8] * multiplier, at[end - 16] * K2, K2, multiplier
    )[1]


def _hash_len_33_to_64(at, start, end, length):
    multiplier = K2 + 2 * length
    head = at[start] * K2
    low, partial_hash = _mix_four(
        head, at[start + 8], at[end - 8] * multiplier, at[end - 16] * K2, K2, multiplier
    )
    c = (low + at[end - 32]) * multiplier
    d = (partial_hash + at[end - 24]) * multiplier
    return _mix_four(
        at[start + 16] * multiplier, at[start + 24], c, d, head, multiplier
    )[1]


def _weak_hash_32_with_seeds(at, offset, a, b):
    a = a + at[offset]
    last = at[offset + 24]
    partial_sum = a + at[offset + 8] + at[offset + 16]
    return partial_sum + last, _rotate(b + a + last, 21) + _rotate(partial_sum, 44) + a


def _process_block(at, offset, state, multiplier, weight):
    x, y, z, v0, v1, w0, w1 = state
    x = (_rotate(x + y + v0 + at[offset + 8], 37) * multiplier) ^ (w1 * weight)
    y = (
        _rotate(y + v1 + at[offset + 48], 42) * multiplier
        + v0 * weight
        + at[offset + 40]
    )
    z = _rotate(z + w0, 33) * multiplier
    v = _weak_hash_32_with_seeds(at, offset, v1 * multiplier, x + w0)
    w = _weak_hash_32_with_seeds(at, offset + 32, z + w1, y + at[offset + 16])
    return np.stack([z, y, x, *v, *w])


def _hash_len_over_64(at, start, end, length):
    state = np.zeros((7, len(start)), np.uint64)
    seed = np.full(len(start), SEED, np.uint64)
    state[0] = seed * K2 + at[start]
    state[1] = seed * K1 + 113
    state[2] = _shift_mix(state[1] * K2 + 113) * K2

    # Process one block per word per iteration; a word leaves the active set when only its last block remains.
    active, offset = np.arange(len(start)), start
    while len(active):
        state[:, active] = _process_block(at, offset, state[:, active], K1, 1)
        offset = offset + BLOCK_BYTES
        has_more_blocks = offset + BLOCK_BYTES < end[active]
        active = active[has_more_blocks]
        offset = offset[has_more_blocks]

    multiplier = K1 + ((state[2] & 0xFF) << 1)
    state[5] += (length - 1) % BLOCK_BYTES
    state[3] += state[5]
    state[5] += state[3]
    x, y, z, v0, v1, w0, w1 = _process_block(
        at, end - BLOCK_BYTES, state, multiplier, 9
    )
    low = _fold(v0, w0, multiplier) + _shift_mix(y) * K0 + z
    return _fold(low, _fold(v1, w1, multiplier) + x, multiplier)


LENGTH_RANGES = (
    (1, 3, _hash_len_1_to_3),
    (4, 7, _hash_len_4_to_7),
    (8, 16, _hash_len_8_to_16),
    (17, 32, _hash_len_17_to_32),
    (33, 64, _hash_len_33_to_64),
    (65, np.inf, _hash_len_over_64),
)

"""Vectorized masked CRC-32C checksums for TFRecord files.

Because a CRC is linear, messages can be split into lanes that are processed in parallel, with one
table lookup per byte position. Each lane's remainder is then shifted past the lanes that follow it,
and the results are combined with XOR.
"""

from collections.abc import Sequence

import numpy as np

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord adds when masking a checksum.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

# These bytes advance a zeroed register to all ones, the initial state of CRC-32C.
PREAMBLE = bytes.fromhex("54641f64")
LANE_BYTES = 64


def masked_checksums(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message and apply the TFRecord mask (rotate, then add a constant)."""
    crcs = checksums(messages)
    return ((crcs >> 15) | (crcs << 17)) + np.uint32(MASK_DELTA)


def checksums(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message."""
    if not messages:
        return np.zeros(0, np.uint32)
    # Zero padding before the preamble leaves the zeroed register unchanged.
    padded = [
        bytes(-(len(PREAMBLE) + len(message)) % LANE_BYTES) + PREAMBLE + message
        for message in messages
    ]
    n_lanes = np.array([len(message) // LANE_BYTES for message in padded])
    lanes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES)
    remainders = _update_registers(
        np.zeros(len(lanes), np.uint32), np.ascontiguousarray(lanes.T)
    )

    end_offsets = np.cumsum(n_lanes)
    lane_shifts = np.repeat(end_offsets, n_lanes) - np.arange(len(lanes)) - 1
    identity_table = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    shift_table = _update_registers(identity_table, np.zeros(LANE_BYTES, np.uint8))
    while lane_shifts.any():
        lanes_to_shift = np.flatnonzero(lane_shifts & 1)
        remainders[lanes_to_shift] = _apply_linear_map(
            shift_table, remainders[lanes_to_shift]
        )
        shift_table = _apply_linear_map(shift_table, shift_table)
        lane_shifts = lane_shifts >> 1
    return ~np.bitwise_xor.reduceat(remainders, end_offsets - n_lanes)


def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(POLYNOMIAL))
    return table


BYTE_TABLE = _build_byte_table()


def _update_registers(registers: np.ndarray, byte_columns: np.ndarray) -> np.ndarray:
    for column in byte_columns:
        registers = BYTE_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _apply_linear_map(lookup_table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Apply a linear map, given as a 256-entry lookup table for each of the four register bytes."""
    return np.bitwise_xor.reduce(
        [lookup_table[i].take((registers >> 8 * i) & 0xFF) for i in range(4)]
    )

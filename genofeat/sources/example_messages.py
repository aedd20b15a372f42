"""Conversion between encoded records and the ``Example`` protobuf messages that other trainers read.

An Example maps names to lists. String, integer and float scalars are stored as single-element bytes,
int64 and float lists, and bags as int64 lists. IDs account for nearly all the bytes, so their
conversion is vectorised per batch; only the few headers of each bag are processed individually.
"""

import struct
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

from genofeat.functions.fingerprint import fingerprints
from genofeat.functions.words import FEATURE_PREFIX
from genofeat.schemas import FLOAT, LONG, RECORDS_SCHEMA, TEXT

# Protobuf wire types and Example field numbers.
VARINT, FIXED_64, DELIMITED, FIXED_32 = 0, 1, 2, 5
CONTENT = ENTRY_NAME = BYTES_LIST = 1
ENTRY_VALUE = FLOAT_LIST = 2
INT64_LIST = 3
MAX_VARINT_BYTES = 10

LIST_KINDS = {TEXT: BYTES_LIST, FLOAT: FLOAT_LIST, LONG: INT64_LIST}
ARROW_TYPES = {
    BYTES_LIST: pa.string(),
    FLOAT_LIST: pa.float32(),
    INT64_LIST: pa.int64(),
}


def serialise(records: pa.RecordBatch, bag_prefix: str = FEATURE_PREFIX) -> list[bytes]:
    """Serialise each record as an Example message, omitting nulls and empty bags.

    Only bags whose names start with ``bag_prefix`` are included. Bags with the same name are concatenated.
    """
    scalar_rows = records.drop_columns("features").to_pylist()
    messages = []
    encode_header = cache(_encode_entry_header)
    for scalars, bags in zip(
        scalar_rows, _pack_bags(records["features"], bag_prefix), strict=True
    ):
        feature_lists = [
            (name, *_encode_scalar(value))
            for name, value in scalars.items()
            if value is not None
        ]
        feature_lists += [(name, INT64_LIST, packed) for name, packed in bags.items()]
        entries = (
            encode_header(name, kind, len(payload)) + payload
            for name, kind, payload in feature_lists
        )
        messages.append(_encode_length_delimited(CONTENT, b"".join(entries)))
    return messages


def parse(
    messages: Sequence[bytes],
    schema: StructType = RECORDS_SCHEMA,
    features: Collection[str] | None = None,
    required: Collection[str] = (),
) -> dict[str, pa.Array]:
    """Parse messages into the columns of ``schema``, sorting bags by name and preserving ID order.

    Bags are read from the lists named in ``features``, or by default from all ID or word lists that are not
    schema fields. Words are hashed to IDs. Every message must contain the ``required`` fields.
    """
    kinds = {
        field.name: LIST_KINDS[field.dataType]
        for field in schema
        if field.name != "features"
    }
    scalar_columns = {name: [] for name in kinds}
    bag_names, packed_bags, bag_offsets = [], [], [0]
    for message in messages:
        feature_lists = _parse_feature_lists(message)
        for name, column in scalar_columns.items():
            kind, values = feature_lists.get(name, (None, []))
            column.append(_decode_scalar(kind, values) if kind == kinds[name] else None)
        for name, (kind, values) in sorted(feature_lists.items()):
            if (
                name not in kinds if features is None else name in features
            ) and kind in (INT64_LIST, BYTES_LIST):
                bag_names.append(name)
                packed_bags.append(
                    _pack_word_ids(values) if kind == BYTES_LIST else b"".join(values)
                )
        bag_offsets.append(len(bag_names))
    if missing_fields := [name for name in required if None in scalar_columns[name]]:
        raise ValueError(f"a message lacks {' and '.join(missing_fields)}")

    bags = pa.StructArray.from_arrays(
        [pa.array(bag_names, pa.string()), _unpack_varints(packed_bags)],
        ["feature", "word_ids"],
    )
    columns = {
        name: pa.array(scalar_columns[name], ARROW_TYPES[kind])
        for name, kind in kinds.items()
    }
    return columns | {
        "features": pa.ListArray.from_arrays(pa.array(bag_offsets, pa.int32()), bags)
    }


def _encode_scalar(value: str | float | int) -> tuple[int, bytes]:
    """Encode a scalar as a single-element list and return the list's kind and payload."""
    if isinstance(value, str):
        return BYTES_LIST, value.encode()
    if isinstance(value, float):
        return FLOAT_LIST, struct.pack("<f", value)
    return INT64_LIST, _encode_varint(value)


def _decode_scalar(kind: int, values: list[bytes]) -> str | float | int | None:
    """Decode the first element of a list, or return None if it is empty."""
    if kind == BYTES_LIST:
        return values[0].decode() if values else None
    if not (packed := b"".join(values)):
        return None
    if kind == FLOAT_LIST:
        return struct.unpack_from("<f", packed)[0]
    return (_read_varint(packed, 0)[0] + 2**63) % 2**64 - 2**63


def _pack_word_ids(words: list[bytes]) -> bytes:
    return _pack_varints(fingerprints(pa.array(words, pa.binary())))[0]


def _pack_bags(features: pa.Array, prefix: str) -> Iterator[dict[str, bytearray]]:
    """Yield each record's non-empty bags that match ``prefix`` as packed varints, keyed by name."""
    names, bags = (
        pc.struct_field(features.flatten(), field) for field in ("feature", "word_ids")
    )
    packed, id_offsets = _pack_varints(bags.flatten())
    names = names.to_pylist()
    bag_offsets = id_offsets[_offsets(bags)].tolist()
    for start, end in pairwise(_offsets(features).tolist()):
        bags_by_name = defaultdict(bytearray)
        for i in range(start, end):
            if bag_offsets[i] < bag_offsets[i + 1] and (names[i] or "").startswith(
                prefix
            ):
                bags_by_name[names[i]] += packed[bag_offsets[i] : bag_offsets[i + 1]]
        yield bags_by_name


def _offsets(list_array: pa.Array) -> np.ndarray:
    return np.cumulative_sum(
        pc.fill_null(list_array.value_lengths(), 0).to_numpy(), include_initial=True
    )


def _pack_varints(ids: pa.Array) -> tuple[bytes, np.ndarray]:
    """Encode IDs as packed varints and return the buffer and their byte offsets. Nulls take zero bytes."""
    remaining = pc.fill_null(ids.cast(pa.int64()), 0).to_numpy().view(np.uint64)
    encoded = np.empty((MAX_VARINT_BYTES, len(remaining)), np.uint8)
    for byte_index in range(MAX_VARINT_BYTES):
        encoded[byte_index], remaining = remaining & 0x7F, remaining >> 7
        encoded[byte_index] |= (remaining != 0).view(np.uint8) << 7
    used_mask = np.vstack(
        [ids.is_valid().to_numpy(zero_copy_only=False), encoded[:-1] >= 0x80]
    )
    return encoded.T[used_mask.T].tobytes(), np.cumulative_sum(
        used_mask.sum(axis=0), include_initial=True
    )


def _unpack_varints(packed_bags: Sequence[bytes]) -> pa.Array:
    """Decode each buffer of packed varints into a list of signed IDs."""
    if any(packed and packed[-1] >= 0x80 for packed in packed_bags):
        raise ValueError("a list ends inside a number")
    data = np.frombuffer(b"".join(packed_bags) + bytes(MAX_VARINT_BYTES), np.uint8)
    ends = np.flatnonzero(data[:-MAX_VARINT_BYTES] < 0x80) + 1
    lengths = np.diff(ends, prepend=0)
    ids = np.zeros(len(ends), np.uint64)
    for byte_index in range(MAX_VARINT_BYTES):
        payload_bits = data[byte_index:].take(ends - lengths) & 0x7F
        ids |= (payload_bits * (byte_index < lengths)).astype(
            np.uint64
        ) << 7 * byte_index
    bag_offsets = np.cumulative_sum(
        [len(packed) for packed in packed_bags], include_initial=True
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(ends, bag_offsets, side="right").astype(np.int32),
        ids.view(np.int64),
    )


def _encode_varint(value: int) -> bytes:
    value, encoded = value % 2**64, bytearray()
    while value >= 0x80:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    encoded.append(value)
    return bytes(encoded)


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    """Decode the unsigned varint at ``offset`` and return its value and the next offset."""
    value = shift = 0
    while data[offset] >= 0x80:
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return (value | data[offset] << shift) % 2**64, offset + 1


def _encode_field_header(field_number: int, length: int) -> bytes:
    return bytes([field_number << 3 | DELIMITED]) + _encode_varint(length)


def _encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    return _encode_field_header(field_number, len(payload)) + payload


def _encode_entry_header(name: str, kind: int, length: int) -> bytes:
    """Encode the part of a map entry that precedes its list payload of ``length`` bytes."""
    header = b""
    for field_number in (CONTENT, kind, ENTRY_VALUE):
        header = _encode_field_header(field_number, len(header) + length) + header
    header = _encode_length_delimited(ENTRY_NAME, name.encode()) + header
    return _encode_field_header(CONTENT, len(header) + length) + header


def _fields(message: bytes) -> list[tuple[int, bytes]]:
    """Split a message into (field number, payload) pairs. Varints stay encoded, as in a packed list."""
    fields, offset = [], 0
    while offset < len(message):
        tag, start = _read_varint(message, offset)
        wire_type = tag & 7
        if wire_type == DELIMITED:
            length, start = _read_varint(message, start)
            offset = start + length
        elif wire_type == VARINT:
            offset = _read_varint(message, start)[1]
        elif wire_type in (FIXED_64, FIXED_32):
            offset = start + (8 if wire_type == FIXED_64 else 4)
        else:
            raise ValueError(f"unknown wire type {wire_type}")
        fields.append((tag >> 3, message[start:offset]))
    if offset > len(message):
        raise ValueError("a field runs past the end of its message")
    return fields


def _read_content_fields(message: bytes) -> list[bytes]:
    return [
        payload for field_number, payload in _fields(message) if field_number == CONTENT
    ]


def _parse_feature_lists(message: bytes) -> dict[str, tuple[int, list[bytes]]]:
    """Map each feature name in an Example to its list kind and payload chunks."""
    feature_lists = {}
    for entry in _read_content_fields(b"".join(_read_content_fields(message))):
        entry_fields = dict(_fields(entry))
        for kind, values in _fields(entry_fields.get(ENTRY_VALUE, b"")):
            feature_lists[entry_fields.get(ENTRY_NAME, b"").decode()] = (
                kind,
                _read_content_fields(values),
            )
    return feature_lists

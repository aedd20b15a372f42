"""Tests for TFRecord files: checksums, Example serialisation, round trips and corruption handling."""

import gzip
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema

from genofeat import schemas
from genofeat.plans.encoding import example_record_files
from genofeat.sources import crc32c, example_messages, tfrecord
from genofeat.sources.records import ReadOptions, RecordSink, read_records
from tests import brute_force, invented
from tests.compare import assert_same_rows, collect_rows, read_table_rows

INT64_IDS = st.integers(-(2**63), 2**63 - 1)


def compute_bitwise_crc(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


@pytest.fixture(scope="module")
def example_class():
    """Build the protobuf Example message class from its public schema."""
    descriptors = pytest.importorskip("google.protobuf.descriptor_pb2")
    from google.protobuf import descriptor_pool, message_factory

    field = descriptors.FieldDescriptorProto
    file_proto = descriptors.FileDescriptorProto(name="example", syntax="proto3")
    messages = {
        "Bytes": [("value", field.TYPE_BYTES, True)],
        "Floats": [("value", field.TYPE_FLOAT, True)],
        "Ints": [("value", field.TYPE_INT64, True)],
        "Feature": [
            ("bytes_list", "Bytes", False),
            ("float_list", "Floats", False),
            ("int64_list", "Ints", False),
        ],
        "Entry": [("key", field.TYPE_STRING, False), ("value", "Feature", False)],
        "Features": [("feature", "Entry", True)],
        "Example": [("features", "Features", False)],
    }
    for message_name, fields in messages.items():
        message = file_proto.message_type.add(name=message_name)
        for number, (name, kind, repeated) in enumerate(fields, start=1):
            type_args = (
                {"type": field.TYPE_MESSAGE, "type_name": kind}
                if isinstance(kind, str)
                else {"type": kind}
            )
            label = field.LABEL_REPEATED if repeated else field.LABEL_OPTIONAL
            message.field.add(name=name, number=number, label=label, **type_args)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Example"))


def get_expected_bags(record: dict) -> dict[str, list[int]]:
    return {
        name: ids
        for name, ids in brute_force.bags_of(record).items()
        if ids and name.startswith("variants_")
    }


def to_example(example_class, record: dict):
    example = example_class()
    for name in schemas.RECORDS_SCHEMA.names[:-1]:
        value = example.features.feature.add(key=name).value
        if isinstance(record[name], str):
            value.bytes_list.value.append(record[name].encode())
        else:
            value.int64_list.value.append(record[name])
    for name, ids in get_expected_bags(record).items():
        example.features.feature.add(key=name).value.int64_list.value.extend(ids)
    return example


@pytest.fixture
def records(spark):
    return invented.frame(
        spark, invented.make_separable_records(60), schemas.RECORDS_SCHEMA
    )


def test_checksums_match_bitwise_reference():
    rng = random.Random(0)
    messages = [b"123456789"] + [
        rng.randbytes(length) for length in [*range(200), 5_000]
    ]
    assert compute_bitwise_crc(messages[0]) == 0xE3069283
    assert crc32c.checksums(messages).tolist() == [
        compute_bitwise_crc(message) for message in messages
    ]


def test_round_trip(spark, data_dir, example_class):
    expected = [
        {name: record[name] for name in schemas.RECORDS_SCHEMA.names}
        | {"features": brute_force.bags_to_features(get_expected_bags(record))}
        | {"message_bytes": to_example(example_class, record).ByteSize()}
        for record in read_table_rows(data_dir, "stored_examples")
    ]
    assert_same_rows(collect_rows(example_record_files(spark, data_dir)), expected)


def test_protobuf_parses_serialised_messages(awkward_dir, example_class):
    rows = read_table_rows(awkward_dir, "stored_examples")
    messages = example_messages.serialise(
        pa.RecordBatch.from_pylist(rows, to_arrow_schema(schemas.RECORDS_SCHEMA))
    )
    for record, message in zip(rows, messages, strict=True):
        actual = example_class.FromString(message)
        expected = to_example(example_class, record)
        assert sorted(actual.features.feature, key=str) == sorted(
            expected.features.feature, key=str
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(),
            INT64_IDS,
            st.dictionaries(st.text().map("variants_".__add__), st.lists(INT64_IDS)),
        )
    )
)
def test_arbitrary_names_codes_and_ids_round_trip(samples):
    rows = [
        invented.record(0, bags, code, sample_name=name) for name, code, bags in samples
    ]
    messages = example_messages.serialise(
        pa.RecordBatch.from_pylist(rows, to_arrow_schema(schemas.RECORDS_SCHEMA))
    )
    actual = pa.table(example_messages.parse(messages)).to_pylist()
    assert [
        (row["sample_name"], row["gender"], brute_force.bags_of(row)) for row in actual
    ] == [(row["sample_name"], row["gender"], get_expected_bags(row)) for row in rows]


def test_parses_messages_from_other_writers(spark, example_class):
    example = example_class()
    example.features.feature.add(key="sample_name").value.bytes_list.value.append(
        b"someone"
    )
    example.features.feature.add(key="height").value.float_list.value.append(1.8)
    example.features.feature.add(key="variants_X").value.bytes_list.value.append(
        b"X_5_6_A_C"
    )
    # The entry variants_1 = [5, 300], encoded as an unpacked repeated field.
    unpacked = b"\x0a\x17\x0a\x15\x0a\x0avariants_1\x12\x07\x1a\x05\x08\x05\x08\xac\x02"
    (parsed,) = pa.table(
        example_messages.parse([example.SerializeToString() + unpacked])
    ).to_pylist()
    assert (parsed["sample_name"], parsed["gender"]) == ("someone", None)
    assert parsed["features"] == [
        {"feature": "variants_1", "word_ids": [5, 300]},
        {
            "feature": "variants_X",
            "word_ids": [brute_force.fingerprint(spark, "X_5_6_A_C")],
        },
    ]


def test_shard_names_and_framing(records, tmp_path):
    tfrecord.write_record_files(records.repartition(3), str(tmp_path))
    names = sorted(
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    )
    assert names == [
        "_SUCCESS",
        *(f"examples-0000{index}-of-00003.tfrecord.gz" for index in range(3)),
    ]

    def compute_masked_crc(message: bytes) -> bytes:
        crc = compute_bitwise_crc(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    content = gzip.decompress((tmp_path / names[1]).read_bytes())
    (length,) = struct.unpack("<Q", content[:8])
    assert content[8:12] == compute_masked_crc(content[:8])
    assert content[12 + length : 16 + length] == compute_masked_crc(
        content[12 : 12 + length]
    )
    with pytest.raises(FileExistsError):
        tfrecord.write_record_files(records, str(tmp_path))


def test_task_retries_do_not_duplicate_records(spark, records, tmp_path, monkeypatch):
    def fail_first_attempt(*args, write=tfrecord._write_draft):
        yield from write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    monkeypatch.setattr(tfrecord, "_write_draft", fail_first_attempt)
    tfrecord.write_record_files(records.repartition(2), str(tmp_path))
    assert (
        len([path for path in tmp_path.iterdir() if not path.name.startswith(".")]) == 3
    )
    assert_same_rows(
        collect_rows(read_records(spark, str(tmp_path)).select(records.columns)),
        collect_rows(records),
    )


def test_reads_uncompressed_files_by_glob_with_special_characters_in_path(
    spark, records, tmp_path
):
    output_dir = str(tmp_path / "größe 100%")
    tfrecord.write_record_files(records.repartition(2), output_dir, compress=False)
    patterns = (f"{output_dir}/examples*{index}-of-*" for index in (0, 1))
    shard_rows = [
        collect_rows(read_records(spark, pattern).select(records.columns))
        for pattern in patterns
    ]
    assert all(shard_rows)
    assert_same_rows(shard_rows[0] + shard_rows[1], collect_rows(records))


@pytest.mark.parametrize("file_format", ["parquet", "tfrecord"])
def test_assigns_record_ids_and_shards(spark, records, tmp_path, file_format):
    rows = read_records(
        spark, RecordSink(str(tmp_path), file_format, shards=10).write(records).folder
    ).collect()
    assert len({row.record_id for row in rows}) == 60
    assert {row.shard % 10 for row in rows} == set(range(10))


def test_reads_matching_files_with_nonstandard_names(spark, records, tmp_path):
    tfrecord.write_record_files(records.repartition(3), str(tmp_path))
    for shard, name in zip(
        tmp_path.glob("examples-*"),
        ["examples-1-of-3.gz", "examples.parquet"],
        strict=False,
    ):
        shard.rename(tmp_path / name)
    (tmp_path / "notes.txt").write_text("not records")
    assert_same_rows(
        collect_rows(
            read_records(spark, f"{tmp_path}/examples*").select(records.columns)
        ),
        collect_rows(records),
    )
    assert read_records(spark, f"{tmp_path}/examples.parquet").count() > 0


def test_unmatched_glob_or_empty_directory_raises(spark, tmp_path):
    with pytest.raises(Exception, match="Path does not exist"):
        read_records(spark, f"{tmp_path}/nothing*")
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path))


@pytest.mark.parametrize(
    "reading", [ReadOptions(id_field="donor"), ReadOptions(target="ancestry")]
)
def test_missing_id_or_target_field_raises(spark, records, tmp_path, reading):
    tfrecord.write_record_files(records, str(tmp_path))
    with pytest.raises(Exception, match="a message lacks (donor|ancestry)"):
        read_records(spark, str(tmp_path), reading=reading).count()


# Each case deliberately corrupts a valid file.
@pytest.mark.parametrize(
    ("compress", "damage", "complaint"),
    [
        (
            False,
            lambda content: content[:40] + bytes([content[40] ^ 1]) + content[41:],
            "wrong checksum",
        ),
        (
            False,
            lambda content: content[:9] + bytes([content[9] ^ 1]) + content[10:],
            "wrong checksum",
        ),
        (False, lambda content: content[:7] + b"\x7f" + content[8:], "cut off"),
        (False, lambda content: content[:-2], "cut off"),
        (False, lambda content: content + content[:5], "cut off"),
        (True, lambda content: content[:-20], "ended before"),
    ],
)
def test_corrupt_file_raises(spark, records, tmp_path, compress, damage, complaint):
    tfrecord.write_record_files(records.coalesce(1), str(tmp_path), compress)
    (shard,) = Path(tmp_path).glob("examples-*")
    shard.write_bytes(damage(shard.read_bytes()))
    with pytest.raises(Exception, match=f"DamagedRecordFile.*{complaint}"):
        tfrecord.read_record_files(spark, str(tmp_path)).collect()

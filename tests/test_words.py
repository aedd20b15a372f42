"""Tests for variant words, feature names, word IDs and label encoding."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from genofeat import schemas
from genofeat.functions.fingerprint import fingerprints, word_id
from genofeat.functions.labels import class_names
from genofeat.functions.numbers import floor_div, unsigned_remainder
from genofeat.functions.vectors import FeatureLayout, parse_features
from genofeat.operators.encode import Encoding, list_words, with_variant_words
from genofeat.operators.metadata import sample_labels
from tests import brute_force
from tests.compare import collect_rows
from tests.invented import call, frame

BOUNDARY_VALUES = [
    -(2**63),
    -1_000_001,
    -1_000_000,
    -1,
    0,
    999_999,
    2**53 + 1,
    2**63 - 1,
]


def test_normalizes_contig_names(spark):
    expected = {
        "1": "1",
        "chr1": "1",
        "chr21": "21",
        "chrX": "X",
        "Y": "Y",
        "chrY": "Y",
        None: "None",
    }
    expected |= {"M": "MT", "chrM": "MT", "chrMT": "MT", "MT": "MT"}
    expected |= {
        name: name for name in ("chr23", "chrUn", "CHR1", "chr01", "scaffold_5.1")
    }
    calls_df = frame(
        spark, [call(contig=contig) for contig in expected], schemas.CALLS_SCHEMA
    )
    assert (
        dict(with_variant_words(calls_df).select("contig", "normal_contig").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("bin_size", "features"),
    [
        (None, ["variants_9"] * 3),
        (1_000_000, ["variants_9_-1", "variants_9_3", "variants_9_4"]),
        (100_000, ["variants_9_-1", "variants_9_35", "variants_9_40"]),
    ],
)
def test_bins_features_by_start_position(spark, bin_size, features):
    calls_df = frame(
        spark,
        [call(start_pos=start) for start in (-1, 3_500_000, 4_000_000)],
        schemas.CALLS_SCHEMA,
    )
    assert [
        row.feature
        for row in with_variant_words(calls_df, Encoding(bin_size=bin_size)).collect()
    ] == features


@pytest.mark.parametrize("bin_size", [0, -5])
def test_rejects_non_positive_bin_size(bin_size):
    with pytest.raises(ValueError, match="bin size"):
        Encoding(bin_size=bin_size)


@pytest.mark.parametrize(
    ("alleles", "suffixes"),
    [
        ((0, 1), ["", "_het"]),
        ((1, 1), ["", "_hom"]),
        ((1, None), ["", "_het"]),
        ((None, 1), ["", "_het"]),
        ((1, 2), ["", "_het"]),
        ((0, 0), []),
        ((2, 2), []),
        ((None, None), []),
    ],
)
def test_encodes_genotype_as_variant_words(spark, alleles, suffixes):
    words_df = list_words(frame(spark, [call(alleles=alleles)], schemas.CALLS_SCHEMA))
    assert [row.word for row in words_df.collect()] == [
        "9_3500000_3500001_T_G" + suffix for suffix in suffixes
    ]


def test_word_ids_match_known_values(spark):
    expected = {
        "9_3500000_3500001_T_G": -5153783975271321865,
        "9_3500000_3500001_T_G_het": 1206215103517908850,
        "X_5_6_A_C": -740511242572613738,
        None: None,
    }
    words_df = spark.createDataFrame([(word,) for word in expected], "word string")
    assert dict(words_df.select("word", word_id(col("word"))).collect()) == expected


def test_fingerprints_match_java_implementation_across_input_lengths(spark):
    rng = random.Random(0)
    words = [rng.randbytes(length) for length in [*range(260), 1_000, 4_096, 4_097]]
    rng.shuffle(words)
    expected = [brute_force.fingerprint(spark, word) for word in words]
    assert fingerprints(pa.array(words)).to_pylist() == expected
    assert fingerprints(pa.array(words).slice(100, 50)).to_pylist() == expected[100:150]
    assert fingerprints(pa.array([], pa.string())).to_pylist() == []


def test_floor_div_and_unsigned_remainder_are_exact_for_boundary_values(spark):
    values_df = spark.createDataFrame(
        [(value,) for value in BOUNDARY_VALUES], "value long"
    )
    value_col = col("value")
    actual = values_df.select(
        floor_div(value_col, 1_000_000), unsigned_remainder(value_col, 100_000)
    ).collect()
    assert actual == [
        (value // 1_000_000, value % 2**64 % 100_000) for value in BOUNDARY_VALUES
    ]


def test_label_encoding_preserves_original_text(spark):
    rows = [("a", "not a training label", "SAS", "female"), ("b", "YRI", None, "MALE")]
    labels = collect_rows(
        sample_labels(spark.createDataFrame(rows, schemas.METADATA_SCHEMA)).orderBy(
            "sample_name"
        )
    )
    assert [tuple(row.values()) for row in labels] == [
        ("a", -1, "not a training label", 4, "SAS", 1, "female"),
        ("b", 25, "YRI", -1, "None", -1, "MALE"),
    ]


def test_metadata_deduplication_is_deterministic_without_load_order(spark):
    rows = [("a", "CEU", "EUR", "m"), ("a", "YRI", "AFR", "f"), ("a", None, None, None)]
    forward_df, reversed_df = (
        sample_labels(spark.createDataFrame(data, schemas.METADATA_SCHEMA))
        for data in (rows, rows[::-1])
    )
    assert forward_df.count() == 1
    assert forward_df.collect() == reversed_df.collect()


def test_feature_parsing_and_layout_validation():
    assert parse_features("variants_2, variants_17,variants_2") == (
        "variants_2",
        "variants_17",
    )
    assert sorted(parse_features("all_not_x_y")) == brute_force.AUTOSOMES
    assert FeatureLayout(("variants_2", "variants_17")).features == (
        "variants_17",
        "variants_2",
    )
    with pytest.raises(ValueError, match="at least one"):
        parse_features(" ,")
    with pytest.raises(ValueError, match="buckets"):
        FeatureLayout(num_buckets=2**31)


def test_class_names_fall_back_to_label_code():
    assert class_names("gender", 3) == ("male", "female", "2")
    assert class_names("super_population", 2) == ("AFR", "AMR")

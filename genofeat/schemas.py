"""Table schemas shared between jobs, and schema validation for their inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT, TIME = StringType(), TimestampType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
INTEGERS_BY_WIDTH = (ByteType(), ShortType(), INT, LONG)


class SchemaError(ValueError):
    """Raised when a required input field is missing or has an incompatible type."""


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by the keyword fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_sites_schema(**call_fields: DataType) -> StructType:
    """Build a nested variant table schema whose calls hold the sample name, genotype and ``call_fields``."""
    return build_struct(
        reference_name=TEXT,
        start_pos=LONG,
        end_pos=LONG,
        reference_bases=TEXT,
        alternate_bases=ArrayType(TEXT),
        calls=ArrayType(
            build_struct(call_set_name=TEXT, genotype=ArrayType(LONG), **call_fields)
        ),
    )


# Each row pairs a sample's genotype with one alternate allele of a site.
CALLS_SCHEMA = build_struct(
    sample_key=TEXT,
    contig=TEXT,
    start_pos=LONG,
    end_pos=LONG,
    ref_bases=TEXT,
    alt_bases=TEXT,
    alt_num=LONG,
    first_allele=LONG,
    second_allele=LONG,
)
RUN_CALLS_SCHEMA = build_struct(CALLS_SCHEMA, run_id=LONG)
DELIVERED_CALLS_SCHEMA = build_struct(RUN_CALLS_SCHEMA, called_at=TIME, loaded_at=TIME)

METADATA_SCHEMA = build_struct(
    sample_key=TEXT, population=TEXT, super_population=TEXT, gender=TEXT
)
LABELS_SCHEMA = build_struct(
    population=LONG,
    population_string=TEXT,
    super_population=LONG,
    super_population_string=TEXT,
    gender=LONG,
    gender_string=TEXT,
)

FEATURES_TYPE = ArrayType(build_struct(feature=TEXT, word_ids=ArrayType(LONG)))
BAGS_SCHEMA = build_struct(sample_name=TEXT, features=FEATURES_TYPE)
RECORDS_SCHEMA = build_struct(
    build_struct(sample_name=TEXT), LABELS_SCHEMA, features=FEATURES_TYPE
)
STORAGE_SCHEMA = build_struct(record_id=LONG, cohort=TEXT, shard=INT)
STORED_RECORDS_SCHEMA = build_struct(STORAGE_SCHEMA, RECORDS_SCHEMA)

WEIGHTS_SCHEMA = build_struct(
    layer=TEXT, feature=TEXT, row_num=INT, weights=ArrayType(DOUBLE)
)
PREDICTIONS_SCHEMA = build_struct(key=TEXT, probabilities=ArrayType(DOUBLE))
PREDICTION_LINES_SCHEMA = build_struct(
    line_id=LONG, job_name=TEXT, written_at=TIME, json_line=TEXT
)

TABLE_SCHEMAS = {
    "panel_variants": build_sites_schema(),
    "volunteer_variants": build_sites_schema(
        allele1_variant_quality=TEXT, allele2_variant_quality=TEXT
    ),
    "biobank_variants": build_sites_schema(filters=ArrayType(TEXT)),
    "diversity_variants": build_sites_schema(fl=TEXT),
    "panel_samples": build_struct(
        row_id=LONG, sample_id=TEXT, population=TEXT, super_population=TEXT, gender=TEXT
    ),
    "volunteer_samples": build_struct(
        row_id=LONG, participant=TEXT, race_ethnicity=TEXT, sex_gender=TEXT
    ),
    "biobank_samples": build_struct(
        row_id=LONG, catalog_id=TEXT, description=TEXT, race=TEXT, gender=TEXT
    ),
    "diversity_samples": build_struct(
        row_id=LONG,
        id_from_vcf=TEXT,
        population=TEXT,
        geo_region=TEXT,
        sex=TEXT,
        dna_source=TEXT,
    ),
    "variant_calls": DELIVERED_CALLS_SCHEMA,
    "stored_examples": STORED_RECORDS_SCHEMA,
    "prediction_lines": PREDICTION_LINES_SCHEMA,
    "model_weights": WEIGHTS_SCHEMA,
    "vcf_lines": build_struct(line_id=LONG, file_id=LONG, vcf_line=TEXT),
}


def validate_schema(df: DataFrame, schema: StructType, description: str) -> DataFrame:
    """Return ``df`` if it matches ``schema``; otherwise raise :class:`SchemaError` listing every mismatch.

    Extra columns are allowed, and narrower integer columns are upcast.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual, expected):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
        elif actual != expected and not isinstance(actual, ArrayType):
            casts[field.name] = col(field.name).cast(expected)
    if errors:
        raise SchemaError(f"{description}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    if isinstance(expected, StructType):
        return isinstance(actual, StructType) and all(
            field.name in actual.names
            and _is_compatible_type(actual[field.name].dataType, field.dataType)
            for field in expected
        )
    if actual in INTEGERS_BY_WIDTH and expected in INTEGERS_BY_WIDTH:
        return INTEGERS_BY_WIDTH.index(actual) <= INTEGERS_BY_WIDTH.index(expected)
    return actual in (expected, NullType())

"""Encode variant calls and sample metadata as labelled bags of hashed words."""

from argparse import ArgumentParser, Namespace
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sort_array, when

from genofeat import schemas
from genofeat.jobs import options
from genofeat.operators.encode import (
    WITH_ZYGOSITY,
    Encoding,
    encode_bags,
    encode_counts,
    encode_records,
    with_variant_words,
)
from genofeat.operators.metadata import sample_labels
from genofeat.sources.records import RecordSink, WriteResult
from genofeat.sources.tables import map_columns

LAYOUTS = {"records": encode_records, "bags": encode_bags, "counts": encode_counts}
SMOKE_CALLS = 10


def encode(
    calls: DataFrame,
    metadata: DataFrame,
    sink: RecordSink,
    encoding: Encoding = WITH_ZYGOSITY,
    layout: str = "records",
    call_columns: Mapping[str, str] | None = None,
    metadata_columns: Mapping[str, str] | None = None,
    partitions: int = 0,
) -> WriteResult:
    """Validate and encode flat calls and metadata, then write the result to a new run directory.

    ``layout`` selects one row per sample ('records'), per sample and feature ('bags') or per sample and
    word ('counts'). The two column mappings give the source column for any field whose name differs.
    Records are aggregated in ``partitions`` shuffle partitions if that exceeds the session setting; for calls
    read directly from files, :func:`genofeat.runtime.estimate_shuffle_partitions` estimates it from input size.
    """
    calls = map_columns(calls, call_columns or {}, schemas.CALLS_SCHEMA, "calls")
    metadata = map_columns(
        metadata, metadata_columns or {}, schemas.METADATA_SCHEMA, "metadata"
    )
    encoders = LAYOUTS | {"records": partial(encode_records, partitions=partitions)}
    return sink.write(encoders[layout](calls, sample_labels(metadata), encoding))


def preview_encoding(
    calls: DataFrame,
    metadata: DataFrame,
    sink: RecordSink,
    num_calls: int = SMOKE_CALLS,
) -> DataFrame:
    """Run the full encoder on ``num_calls`` arbitrary calls and return each call with its encoding."""
    subset_df = take_calls(calls, num_calls)
    labels_df = encode(subset_df, metadata, sink).rows.select(
        "sample_name", "super_population_string"
    )
    word_ids = when(col("copies") > 0, sort_array(WITH_ZYGOSITY.word_ids())).otherwise(
        array()
    )
    preview_df = (
        with_variant_words(subset_df)
        .withColumn("word_ids", word_ids)
        .join(labels_df, "sample_name")
    )
    return preview_df.select(
        *schemas.CALLS_SCHEMA.names, "feature", "word_ids", "super_population_string"
    )


def take_calls(calls: DataFrame, count: int) -> DataFrame:
    """Materialise up to ``count`` calls as a fixed subset, scanning only as many partitions as needed."""
    rows = (
        schemas.validate_schema(calls, schemas.CALLS_SCHEMA, "calls")
        .select(*schemas.CALLS_SCHEMA.names)
        .take(count)
    )
    columns = {name: [row[name] for row in rows] for name in schemas.CALLS_SCHEMA.names}
    return calls.sparkSession.createDataFrame(
        pa.table(columns), schemas.CALLS_SCHEMA
    ).coalesce(1)


def add_arguments(parser: ArgumentParser) -> None:
    options.add_calls_args(parser)
    parser.add_argument(
        "--smoke", action="store_true", help="try the job out on any ten calls"
    )
    parser.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="records",
        help="a row per sample, feature or word",
    )
    options.add_metadata_args(parser)
    options.add_encoding_args(parser)
    options.add_sink_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    encoding = options.encoding_from_args(args)
    calls = options.load_calls_from_args(spark, args)
    if args.smoke:
        calls = take_calls(calls, SMOKE_CALLS)
    return encode(
        calls,
        options.load_metadata_from_args(spark, args),
        options.sink_from_args(args),
        encoding,
        args.layout,
    ).folder

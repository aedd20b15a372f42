"""Subset encoded records and replace their labels without re-encoding the variants."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from genofeat import schemas
from genofeat.jobs import options
from genofeat.operators.metadata import get_sample_labels, remap_regions
from genofeat.operators.revise import revise
from genofeat.sources.records import RecordSink, WriteResult, read_records


def revise_records(
    records: DataFrame, metadata: DataFrame, sink: RecordSink
) -> WriteResult:
    """Filter records to the samples in ``metadata``, apply its labels and write them to a new run folder."""
    labels = get_sample_labels(
        schemas.validate_schema(metadata, schemas.METADATA_SCHEMA, "metadata")
    )
    return sink.write(
        revise(
            schemas.validate_schema(records, schemas.RECORDS_SCHEMA, "records"), labels
        )
    )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help=options.RECORD_SOURCE)
    parser.add_argument(
        "--remap-regions",
        action="store_true",
        help="translate world regions into ancestries",
    )
    options.add_metadata_args(parser)
    options.add_sink_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    metadata = options.load_metadata_from_args(spark, args)
    metadata = remap_regions(metadata) if args.remap_regions else metadata
    return revise_records(
        read_records(spark, args.input), metadata, options.sink_from_args(args)
    ).folder

"""Convert encoded records between Parquet and the record file format used by other trainers."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from genofeat.jobs import options
from genofeat.sources.records import read_records


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help=options.RECORD_SOURCE)
    options.add_sink_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    return options.sink_from_args(args).write(read_records(spark, args.input)).folder

"""List the variants that contribute most to each record's predicted class."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from genofeat.jobs import options
from genofeat.learning.explanations import get_top_contributing_words
from genofeat.learning.exports import load_model
from genofeat.sources.records import write_run


def add_arguments(parser: ArgumentParser) -> None:
    options.add_records_args(parser)
    parser.add_argument(
        "--model",
        required=True,
        help="an export, or a job folder for its newest export",
    )
    parser.add_argument("--count", type=int, default=10, help="variants per record")
    parser.add_argument("--output", required=True, help=options.OUTPUT)


def run(spark: SparkSession, args: Namespace) -> str:
    network = load_model(spark, args.model)
    records = options.load_records_from_args(
        spark, args, network.architecture.layout.features
    )
    return write_run(
        get_top_contributing_words(records, network, args.count), args.output
    ).folder

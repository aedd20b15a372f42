"""Flatten a cohort's nested variant table into quality-filtered calls."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from genofeat.cohorts import COHORTS
from genofeat.jobs import options
from genofeat.schemas import CALLS_SCHEMA
from genofeat.sources.records import write_run


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cohort", choices=COHORTS, required=True, help="whose call rules apply"
    )
    parser.add_argument("--output", required=True, help=options.OUTPUT)
    options.add_calls_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    return write_run(
        options.load_calls_from_args(spark, args).select(*CALLS_SCHEMA.names),
        args.output,
    ).folder

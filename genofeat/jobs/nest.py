"""Load flat calls into the nested site schema used by the extraction rules."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from genofeat import runtime, schemas
from genofeat.jobs import options
from genofeat.operators.extract import nest_by_site
from genofeat.sources.records import WriteResult, write_run
from genofeat.sources.tables import read_source


def nest(calls: DataFrame, output: str) -> WriteResult:
    """Write the nested site table to a new run folder."""
    with runtime.small_tasks(calls):
        return write_run(
            nest_by_site(
                schemas.validate_schema(calls, schemas.RUN_CALLS_SCHEMA, "calls")
            ),
            output,
        )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help=f"flat calls with run_id: {options.SOURCE}"
    )
    parser.add_argument("--output", required=True, help=options.OUTPUT)


def run(spark: SparkSession, args: Namespace) -> str:
    return nest(read_source(spark, args.input), args.output).folder

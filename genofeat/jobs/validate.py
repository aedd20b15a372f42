"""Validate flat calls before encoding and quarantine invalid rows."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from genofeat import schemas
from genofeat.jobs import options
from genofeat.operators.call_quality import VALID_VERDICT, with_verdict
from genofeat.sources import files
from genofeat.sources.records import WriteResult
from genofeat.sources.tables import read_source, write_with_quarantine


def validate(calls: DataFrame, output: str) -> WriteResult:
    """Write ``table=clean`` and ``table=quarantine`` to a new run folder, and count rows by run and verdict."""
    validated_df = with_verdict(
        schemas.validate_schema(calls, schemas.RUN_CALLS_SCHEMA, "calls")
    )
    folder = files.new_run_folder(calls.sparkSession, output)
    written_df = write_with_quarantine(
        validated_df, col("verdict") == VALID_VERDICT, folder, "clean", "quarantine"
    )
    return WriteResult(
        folder, written_df.groupBy("run_id", "verdict").agg(count("*").alias("n_rows"))
    )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help=f"flat calls with run_id: {options.SOURCE}"
    )
    parser.add_argument("--output", required=True, help=options.OUTPUT)


def run(spark: SparkSession, args: Namespace) -> str:
    result = validate(read_source(spark, args.input), args.output)
    result.rows.write.json(f"{result.folder}/verdicts")
    return result.folder

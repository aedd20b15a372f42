"""Load scoring job output into a typed table and quarantine invalid lines."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, url_decode, when

from genofeat import schemas
from genofeat.jobs import options
from genofeat.operators.predictions import parse_lines, with_is_current
from genofeat.operators.relational import with_row_number
from genofeat.sources import files
from genofeat.sources.records import WriteResult
from genofeat.sources.tables import read_lines, read_source, write_with_quarantine


def load_predictions(lines: DataFrame, output: str) -> WriteResult:
    """Write ``table=results`` and ``table=quarantine`` to a new run folder. Quarantined rows keep their raw text.

    The returned rows cover every input line, flagged with whether it is valid and current.
    """
    parsed_df = parse_lines(
        schemas.validate_schema(
            lines, schemas.PREDICTION_LINES_SCHEMA, "prediction lines"
        )
    )
    output_df = parsed_df.withColumn(
        "json_line", when(~col("is_valid"), col("json_line"))
    )
    folder = files.new_run_folder(lines.sparkSession, output)
    return WriteResult(
        folder,
        with_is_current(
            write_with_quarantine(
                output_df, col("is_valid"), folder, "results", "quarantine"
            )
        ),
    )


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring output lines, numbered by file time, path and position. ``job_name`` is the parent folder's name."""
    return with_row_number(
        read_lines(spark, path), ["written_at", "file_path", "position"], "line_id"
    ).select(
        "line_id",
        url_decode(regexp_extract("file_path", r"([^/]*)/[^/]*$", 1)).alias("job_name"),
        "written_at",
        col("line").alias("json_line"),
    )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help=f"line_id, job_name, written_at, json_line: {options.SOURCE}",
    )
    parser.add_argument(
        "--raw",
        action="store_true",
        help="the input is a folder or pattern of the JSON files",
    )
    parser.add_argument("--output", required=True, help=options.OUTPUT)


def run(spark: SparkSession, args: Namespace) -> str:
    read_input = read_result_files if args.raw else read_source
    return load_predictions(read_input(spark, args.input), args.output).folder

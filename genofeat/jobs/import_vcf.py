"""Load VCF files into the nested site schema, quarantining invalid lines."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genofeat.jobs import options
from genofeat.operators.vcf import parse_vcf
from genofeat.sources import files
from genofeat.sources.records import WriteResult
from genofeat.sources.tables import read_lines, write_with_quarantine


def import_vcf(lines: DataFrame, output: str) -> WriteResult:
    """Write ``table=sites`` (the extraction input) and ``table=quarantine`` (invalid lines) to a new run directory."""
    parsed_df = parse_vcf(lines)
    run_dir = files.new_run_folder(lines.sparkSession, output)
    write_with_quarantine(parsed_df, col("is_sound"), run_dir, "sites", "quarantine")
    site_schema = parsed_df.drop("is_sound", "vcf_line").schema
    return WriteResult(
        run_dir,
        lines.sparkSession.read.schema(site_schema).parquet(f"{run_dir}/table=sites"),
    )


def read_vcf_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from plain or ``.gz`` files in a directory or glob, using each file's path as its ``file_id``."""
    column_mapping = {"position": "line_id", "file_path": "file_id", "line": "vcf_line"}
    return (
        read_lines(spark, path)
        .withColumnsRenamed(column_mapping)
        .select(*column_mapping.values())
    )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="a folder or pattern of VCF files, plain or .gz"
    )
    parser.add_argument("--output", required=True, help=options.OUTPUT)


def run(spark: SparkSession, args: Namespace) -> str:
    return import_vcf(read_vcf_files(spark, args.input), args.output).folder

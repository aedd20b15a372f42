"""Split encoded records by shard into training and evaluation sets, and report their class balance."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from genofeat import schemas
from genofeat.jobs import options
from genofeat.operators.splits import split_balance, with_split
from genofeat.sources import files
from genofeat.sources.records import WriteResult, read_records


def split(
    records: DataFrame, output: str, target: str = "super_population"
) -> WriteResult:
    """Write ``split=train`` and ``split=eval`` to a new run folder, and report class counts and sample leakage."""
    split_df = with_split(
        schemas.validate_schema(records, schemas.STORED_RECORDS_SCHEMA, "records")
    )
    folder = files.new_run_folder(records.sparkSession, output)
    split_df.write.partitionBy("split").parquet(folder)
    return WriteResult(
        folder,
        split_balance(
            records.sparkSession.read.schema(split_df.schema).parquet(folder), target
        ),
    )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help=options.RECORD_SOURCE)
    parser.add_argument("--output", required=True, help=options.OUTPUT)
    parser.add_argument(
        "--target",
        default="super_population",
        help="the label code whose balance is reported",
    )


def run(spark: SparkSession, args: Namespace) -> str:
    records = read_records(spark, args.input, {args.target: schemas.LONG})
    if "cohort" not in records.columns:
        records = records.withColumn("cohort", lit("all"))
    result = split(records, args.output, args.target)
    result.rows.write.json(f"{result.folder}/balance")
    return result.folder

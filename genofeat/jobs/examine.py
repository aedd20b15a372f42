"""Join predictions with sample attributes into a sorted report with one probability column per class."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genofeat import schemas
from genofeat.functions.labels import ANCESTRIES
from genofeat.jobs import options
from genofeat.operators.predictions import join_sample_attributes
from genofeat.sources.records import WriteResult, write_run
from genofeat.sources.tables import read_source


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``sample_name`` and ``probabilities`` from the predict job's JSON Lines output."""
    return (
        spark.read.schema(schemas.PREDICTIONS_SCHEMA)
        .json(path, mode="FAILFAST")
        .withColumnRenamed("key", "sample_name")
    )


def examine(
    predictions: DataFrame,
    attributes: DataFrame,
    output: str,
    name_column: str,
    order: Sequence[str],
    classes: Sequence[str] = ANCESTRIES,
) -> WriteResult:
    """Write the report to a new run directory. Rows are sorted by ``order`` when files are read in name order."""
    return write_run(
        join_sample_attributes(predictions, attributes, name_column, order, classes),
        output,
    )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--predictions", required=True, help="a folder or file pattern of JSON lines"
    )
    parser.add_argument(
        "--attributes", required=True, help=f"a table of samples: {options.SOURCE}"
    )
    parser.add_argument("--output", required=True, help=options.OUTPUT)
    parser.add_argument(
        "--name-column",
        default="id_from_vcf",
        help="the attribute that holds the sample's name",
    )
    parser.add_argument(
        "--order",
        default="geo_region,population,sample_name",
        help="columns to sort by, with commas",
    )
    parser.add_argument("--class-names", default=",".join(ANCESTRIES))


def run(spark: SparkSession, args: Namespace) -> str:
    predictions = read_predictions(spark, args.predictions)
    attributes = read_source(spark, args.attributes)
    sort_columns = args.order.split(",")
    classes = args.class_names.split(",")
    return examine(
        predictions, attributes, args.output, args.name_column, sort_columns, classes
    ).folder

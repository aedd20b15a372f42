"""Write model inputs for other tools: a column of ids per feature, or one sparse vector per record."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from genofeat.jobs import options
from genofeat.operators.features import mllib_vectors, select_wide, to_sparse_vectors
from genofeat.schemas import LONG, TEXT
from genofeat.sources.records import read_records, write_run


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help=options.RECORD_SOURCE)
    parser.add_argument("--output", required=True, help=options.OUTPUT)
    parser.add_argument("--form", choices=("wide", "vectors", "mllib"), default="wide")
    parser.add_argument(
        "--target",
        default="super_population",
        help="the label of the wide and the MLlib form",
    )
    options.add_layout_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    records = read_records(
        spark, args.input, {args.target: LONG, f"{args.target}_string": TEXT}
    )
    if args.form == "wide":
        features_df = select_wide(records, args.features, args.target)
    elif args.form == "vectors":
        features_df = to_sparse_vectors(records, options.layout_from_args(args))
    else:
        features_df = mllib_vectors(
            records, options.layout_from_args(args), args.target
        )
    return write_run(features_df, args.output).folder

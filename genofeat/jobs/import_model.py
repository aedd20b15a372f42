"""Convert a raw weights table into a model export that the other jobs can load."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from genofeat.jobs import options
from genofeat.learning import exports
from genofeat.sources.tables import read_source


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--weights",
        required=True,
        help=f"layer, feature, row_num and weights: {options.SOURCE}",
    )
    parser.add_argument(
        "--job-dir", required=True, help="folder under which the export is made"
    )
    options.add_architecture_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    network = exports.network_from_weights(
        read_source(spark, args.weights), options.architecture_from_args(args)
    )
    return exports.export_model(network, exports.get_export_folder(spark, args.job_dir))

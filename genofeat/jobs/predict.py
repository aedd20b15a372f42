"""Score encoded records with an exported model and write the predictions as JSON lines."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genofeat import runtime, schemas
from genofeat.jobs import options
from genofeat.learning.exports import load_model
from genofeat.learning.network import Network, score
from genofeat.sources import files
from genofeat.sources.records import WriteResult


def predict(records: DataFrame, network: Network, output: str) -> WriteResult:
    """Write one JSON line per record, with ``key`` and ``probabilities``, to a new run folder.

    The returned rows keep the input columns, with ``features`` replaced by the scores.
    """
    scored_df = score(
        schemas.validate_schema(records, schemas.BAGS_SCHEMA, "records"), network
    )
    scored_df = runtime.checkpoint(scored_df.drop("log_probabilities"))
    folder = files.new_run_folder(records.sparkSession, output)
    scored_df.select(col("sample_name").alias("key"), "probabilities").write.json(
        folder
    )
    return WriteResult(folder, scored_df)


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        required=True,
        help="an export, or a job folder for its newest export",
    )
    options.add_records_args(parser)
    parser.add_argument("--output", required=True, help=options.OUTPUT)


def run(spark: SparkSession, args: Namespace) -> str:
    network = load_model(spark, args.model)
    return predict(
        options.load_records_from_args(
            spark, args, network.architecture.layout.features
        ),
        network,
        args.output,
    ).folder

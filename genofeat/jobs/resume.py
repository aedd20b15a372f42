"""Resume training a saved network from the exact state of the job folder's latest checkpoint, if any."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from genofeat.jobs import options
from genofeat.jobs.train import checked_records
from genofeat.learning import descent
from genofeat.learning.examples import Schedule, prepared
from genofeat.learning.exports import load_model
from genofeat.learning.network import Network
from genofeat.learning.runs import TrainingRun


def resume_training(
    train_df: DataFrame,
    eval_df: DataFrame,
    saved_network: Network,
    job_dir: str,
    schedule: Schedule,
) -> str:
    """Train up to the schedule's last step and return the export folder.

    Starts from the latest complete checkpoint in ``job_dir``, or from ``saved_network`` if there is none.
    Records without a valid class label add no loss, but still count towards the batch size.
    """
    architecture = saved_network.architecture
    training_run = TrainingRun(train_df.sparkSession, job_dir)
    datasets = (
        checked_records(records, architecture) for records in (train_df, eval_df)
    )
    with prepared(*datasets, architecture, schedule) as examples:
        initial_state = training_run.resume(
            architecture,
            lambda: descent.with_buckets(saved_network, examples.training.used_keys()),
        )
        return training_run.train(initial_state, examples)[1]


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        required=True,
        help="the export to start from if there is no checkpoint yet",
    )
    options.add_training_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    schedule = options.schedule_from_args(args)
    saved_network = load_model(spark, args.model)
    datasets = options.load_train_eval_from_args(
        spark, args, saved_network.architecture
    )
    return resume_training(*datasets, saved_network, args.job_dir, schedule)

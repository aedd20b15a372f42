"""Train without a step limit, evaluating each new checkpoint, until JOB_DIR/STOP exists."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genofeat import runtime
from genofeat.jobs import options
from genofeat.jobs.train import checked_records, labelled
from genofeat.learning import descent, exports
from genofeat.learning.continuous import steps_per_round, train_one_round
from genofeat.learning.examples import Schedule, vectorised
from genofeat.learning.network import Architecture
from genofeat.learning.runs import TrainingRun, read_evaluations
from genofeat.operators.metrics import ALL_CLASSES
from genofeat.sources import files

DEFAULT_WORKERS = 5


def train_continuously(
    train_df: DataFrame,
    eval_df: DataFrame,
    architecture: Architecture,
    job_dir: str,
    schedule: Schedule,
    workers: int = DEFAULT_WORKERS,
    should_stop: Callable[
        [list[descent.Measurement]], bool
    ] = lambda evaluations: False,
) -> DataFrame:
    """Train from the latest checkpoint in ``job_dir``, or from scratch, and return the overall evaluation metrics.

    The records are partitioned across at least ``workers`` workers. After each round, a checkpoint is
    saved and evaluated, and ``should_stop`` is called with the evaluations from this invocation so far.
    """
    if workers < 1:
        raise ValueError("continuous training needs at least one worker")
    spark, evaluations = train_df.sparkSession, []
    training_run = TrainingRun(spark, job_dir)
    partitioned_df = (
        labelled(train_df, architecture)
        .repartition(workers, "record_id")
        .sortWithinPartitions("record_id")
    )
    with vectorised(
        partitioned_df, checked_records(eval_df, architecture), architecture, schedule
    ) as examples:
        initial_state = training_run.resume(
            architecture, lambda: descent.random_network(architecture, examples)
        )
        step, network = initial_state.step, initial_state.network
        while not (should_stop(evaluations) or files.exists(spark, f"{job_dir}/STOP")):
            network, loss = train_one_round(network, examples, step)
            step += steps_per_round(examples)
            save_checkpoint = partial(training_run.save, descent.at_rest(network, step))
            _, eval_result = runtime.run_concurrently(
                spark,
                [
                    save_checkpoint,
                    partial(descent.measure, network, examples.evaluation),
                ],
            )
            evaluations.append(replace(eval_result, train_loss=loss))
            training_run.note_losses(step, evaluations[-1])
            training_run.write_evaluation(step, evaluations[-1], architecture.classes)
    exports.export_model(network, training_run.exports, step=step)

    overall_df = read_evaluations(spark, job_dir).filter(col("label") == ALL_CLASSES)
    column_renames = {
        "n_actual": "eval_records",
        "n_correct": "correct",
        "mean_loss": "eval_loss",
    }
    return overall_df.withColumnsRenamed(column_renames).select(
        "step", *column_renames.values(), "precision_at_1"
    )


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--workers",
        type=int,
        default=DEFAULT_WORKERS,
        help="shares of the training records",
    )
    options.add_training_args(parser)
    options.add_architecture_args(parser)


def run(spark: SparkSession, args: Namespace) -> str:
    architecture = options.architecture_from_args(args)
    schedule = options.schedule_from_args(args)
    datasets = options.load_train_eval_from_args(spark, args, architecture)
    train_continuously(*datasets, architecture, args.job_dir, schedule, args.workers)
    return args.job_dir

"""Incrementally update a table by streaming Parquet files from an input folder."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from genofeat.cohorts import COHORTS
from genofeat.jobs import options
from genofeat.learning.exports import load_model
from genofeat.operators.metadata import get_sample_labels
from genofeat.sources.records import read_records, write_run
from genofeat.streaming.calls import CallArrivalsJob, EncodeCallsJob, LatestGenotypesJob
from genofeat.streaming.job import FILES_PER_BATCH, StreamJob
from genofeat.streaming.predictions import PredictionMetricsJob
from genofeat.streaming.records import ReviseLabelsJob, ScoreRecordsJob


def add_arguments(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="kind", required=True)

    def add_job_parser(name: str, job_class: type[StreamJob]) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=job_class.__doc__.splitlines()[0])
        subparser.add_argument(
            "--inbox",
            required=True,
            help="folder, or pattern of folders, in which the files arrive",
        )
        subparser.add_argument(
            "--job-dir", required=True, help="folder for the tables and the checkpoint"
        )
        subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        subparser.add_argument(
            "--interval",
            help="such as '5 minutes'; without it the job ends when the inbox is used up",
        )
        subparser.add_argument(
            "--output",
            help="when the job ends, write its result to a new run folder here",
        )
        return subparser

    options.add_encoding_args(add_job_parser("encode", EncodeCallsJob))
    add_job_parser("genotypes", LatestGenotypesJob)
    add_job_parser("arrivals", CallArrivalsJob)
    labels_parser = add_job_parser("labels", ReviseLabelsJob)
    labels_parser.add_argument("--records", required=True, help=options.RECORD_SOURCE)
    labels_parser.add_argument("--cohort", choices=COHORTS, required=True)
    add_job_parser("score", ScoreRecordsJob).add_argument("--model", required=True)
    options.add_metadata_args(add_job_parser("metrics", PredictionMetricsJob))


def run(spark: SparkSession, args: Namespace) -> str:
    job_dir = args.job_dir
    job = {
        "encode": lambda: EncodeCallsJob(
            spark, job_dir, options.encoding_from_args(args)
        ),
        "genotypes": lambda: LatestGenotypesJob(spark, job_dir),
        "arrivals": lambda: CallArrivalsJob(spark, job_dir),
        "labels": lambda: ReviseLabelsJob(
            spark, job_dir, read_records(spark, args.records), COHORTS[args.cohort]
        ),
        "score": lambda: ScoreRecordsJob(spark, job_dir, load_model(spark, args.model)),
        "metrics": lambda: PredictionMetricsJob(
            spark,
            job_dir,
            get_sample_labels(options.load_metadata_from_args(spark, args)),
        ),
    }[args.kind]()
    job.start(args.inbox, args.files_per_batch, args.interval).awaitTermination()
    job.compact()
    return write_run(job.result(), args.output).folder if args.output else job_dir

"""Command-line interface: ``python -m genofeat COMMAND``. Each command prints its output directory."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from genofeat.jobs import (
    associate,
    convert,
    encode,
    evaluate,
    examine,
    explain,
    extract,
    features,
    import_model,
    import_vcf,
    load_predictions,
    nest,
    predict,
    resume,
    revise,
    split,
    stream,
    train,
    train_continuously,
    tune,
    upsert,
    validate,
    workflow,
)
from genofeat.plans.catalog import all_plans
from genofeat.session import get_or_create_session
from genofeat.sources.records import write_run

COMMANDS = {
    "import-vcf": import_vcf,
    "validate": validate,
    "nest": nest,
    "extract": extract,
    "encode": encode,
    "revise": revise,
    "upsert": upsert,
    "convert": convert,
    "split": split,
    "features": features,
    "train": train,
    "resume": resume,
    "train-continuously": train_continuously,
    "tune": tune,
    "import-model": import_model,
    "evaluate": evaluate,
    "predict": predict,
    "load-predictions": load_predictions,
    "examine": examine,
    "explain": explain,
    "associate": associate,
    "workflow": workflow,
    "stream": stream,
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="genofeat", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job.add_arguments(job_parser)
        job_parser.set_defaults(run=job.run)

    plan_parser = subparsers.add_parser(
        "plan", help="Run a ready-made plan over a data folder."
    )
    plan_parser.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="one of %(choices)s"
    )
    plan_parser.add_argument(
        "--data", required=True, help="folder with the tables as NAME.parquet"
    )
    plan_parser.add_argument("--output", required=True)
    plan_parser.set_defaults(run=_run_named_plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("genofeat").setLevel(logging.INFO)
    print(args.run(get_or_create_session(), args))


def _run_named_plan(spark: SparkSession, args: Namespace) -> str:
    return write_run(all_plans()[args.name](spark, args.data), args.output).folder

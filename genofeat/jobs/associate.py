"""Test each variant for association with a trait, with and without adjusting for model-inferred ancestry."""

from argparse import ArgumentParser, Namespace
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col

from genofeat import runtime, schemas
from genofeat.functions import bags
from genofeat.jobs import options
from genofeat.learning.exports import load_model
from genofeat.learning.network import Network, score
from genofeat.operators.association import run_association_tests
from genofeat.operators.metadata import LOAD_ORDER_COLUMN
from genofeat.operators.relational import broadcast_if_small, latest_per_key
from genofeat.operators.revise import get_latest_records
from genofeat.sources.records import WriteResult, write_run
from genofeat.sources.tables import read_source


@dataclass(frozen=True)
class Trait:
    """A trait column in the samples table and the values that define cases and controls."""

    column: str
    cases: tuple[str, ...]
    controls: tuple[str, ...]

    def __post_init__(self):
        if not self.cases or not self.controls or set(self.cases) & set(self.controls):
            raise ValueError("cases and controls each need values of their own")


def associate(
    records: DataFrame,
    samples: DataFrame,
    name_column: str,
    trait: Trait,
    network: Network,
    output: str,
) -> WriteResult:
    """Test each id that a case or control has in the network's features; write one row per id to a new run directory.

    Uses each sample's latest record and latest row in ``samples``, stratifying by predicted class.
    """
    trait_value = col(trait.column).cast("string")
    latest_samples_df = latest_per_key(
        samples,
        [name_column],
        [LOAD_ORDER_COLUMN if LOAD_ORDER_COLUMN in samples.columns else trait.column],
    )
    outcomes_df = latest_samples_df.filter(
        trait_value.isin(*trait.cases, *trait.controls)
    ).select(
        col(name_column).alias("sample_name"),
        trait_value.isin(*trait.cases).alias("is_case"),
    )
    records = get_latest_records(
        schemas.validate_schema(records, schemas.BAGS_SCHEMA, "records").select(
            "record_id", *schemas.BAGS_SCHEMA.names
        )
    )
    distinct_ids = array_distinct(
        bags.word_ids(
            lambda feature: feature.isin(*network.architecture.layout.features)
        )
    )
    scored_df = score(
        records.join(broadcast_if_small(outcomes_df), "sample_name").withColumn(
            "word_ids", distinct_ids
        ),
        network,
    )
    scored_df = runtime.checkpoint(
        scored_df.select("is_case", col("predicted").alias("stratum"), "word_ids")
    )
    return write_run(
        run_association_tests(scored_df, len(network.architecture.classes)), output
    )


def add_arguments(parser: ArgumentParser) -> None:
    options.add_records_args(parser)
    parser.add_argument(
        "--model",
        required=True,
        help="an export, or a job folder for its newest export",
    )
    parser.add_argument(
        "--samples", required=True, help=f"a table of samples: {options.SOURCE}"
    )
    parser.add_argument(
        "--name-column",
        default="id_from_vcf",
        help="its column that holds the sample's name",
    )
    parser.add_argument(
        "--trait", required=True, help="its column that holds the trait"
    )
    parser.add_argument(
        "--cases", required=True, nargs="+", help="the values that make a case"
    )
    parser.add_argument(
        "--controls", required=True, nargs="+", help="the values that make a control"
    )
    parser.add_argument("--output", required=True, help=options.OUTPUT)


def run(spark: SparkSession, args: Namespace) -> str:
    network = load_model(spark, args.model)
    trait = Trait(args.trait, tuple(args.cases), tuple(args.controls))
    records = options.load_records_from_args(
        spark, args, network.architecture.layout.features
    )
    return associate(
        records,
        read_source(spark, args.samples),
        args.name_column,
        trait,
        network,
        args.output,
    ).folder

"""Command-line options shared across jobs.

Each ``add_*_args`` function declares a group of options, and the ``*_from_args`` functions build
objects from the parsed values.
"""

from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genofeat import runtime, schemas
from genofeat.cohorts import COHORTS
from genofeat.functions import genotypes
from genofeat.functions.labels import CLASS_NAMES, class_names
from genofeat.functions.vectors import (
    ALL_AUTOSOMES,
    DEFAULT_BUCKETS,
    FeatureLayout,
    parse_features,
)
from genofeat.learning.examples import Schedule
from genofeat.learning.network import Architecture
from genofeat.operators.encode import Encoding
from genofeat.operators.extract import (
    extract_for_encoding,
    repeat_per_match,
    restrict_to_known_sites,
)
from genofeat.operators.splits import split_by_shard
from genofeat.sources.records import (
    FORMATS,
    SHARD_RULES,
    ReadOptions,
    RecordSink,
    read_records,
)
from genofeat.sources.tables import map_columns, read_source

SOURCE = "a Parquet path, csv:PATH, json:PATH, orc:PATH, table:NAME or a .sql file"
RECORD_SOURCE = (
    "a folder or file pattern of encoded records, as Parquet or record files"
)
OUTPUT = "folder in which a new YYYYmmdd-HHMMSS folder is made"


def column_mapping(text: str) -> dict[str, str]:
    """Parse ``field=column,field=column`` into a field-to-column mapping."""
    pairs = [item.split("=") for item in text.split(",")]
    if any(len(pair) != 2 for pair in pairs):
        raise ArgumentTypeError("expected field=column pairs, separated by commas")
    return {field.strip(): column.strip() for field, column in pairs}


def add_calls_args(parser: ArgumentParser) -> None:
    fields = ", ".join(schemas.CALLS_SCHEMA.names)
    parser.add_argument(
        "--input",
        required=True,
        help=f"flat calls, or with --cohort nested sites: {SOURCE}",
    )
    parser.add_argument(
        "--call-columns",
        type=column_mapping,
        default={},
        help=f"flat calls' field=column: {fields}",
    )
    parser.add_argument(
        "--snps-only", action="store_true", help="keep only single-base substitutions"
    )
    parser.add_argument(
        "--known-sites", help="keep only the variants that this nested table lists"
    )
    parser.add_argument(
        "--contig-prefix",
        default="chr",
        help="what the input puts before that table's contig names",
    )
    parser.add_argument(
        "--normal-contigs",
        action="store_true",
        help="match that table by normal contig names instead",
    )
    parser.add_argument(
        "--repeat-matches",
        action="store_true",
        help="repeat a call as often as that table lists it",
    )


def load_calls_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    source_df = read_source(spark, args.input)
    if args.cohort and "calls" in source_df.columns:
        cohort = COHORTS[args.cohort]
        calls = extract_for_encoding(
            schemas.validate_schema(
                source_df, schemas.TABLE_SCHEMAS[cohort.variants_table], "sites"
            ),
            cohort,
        )
    else:
        calls = map_columns(source_df, args.call_columns, schemas.CALLS_SCHEMA, "calls")
    if args.snps_only:
        calls = calls.filter(genotypes.is_snv())
    if args.known_sites:
        prefix = None if args.normal_contigs else args.contig_prefix
        calls = restrict_to_known_sites(
            calls, read_source(spark, args.known_sites), prefix
        )
        calls = repeat_per_match(calls) if args.repeat_matches else calls
    return calls


def add_metadata_args(parser: ArgumentParser) -> None:
    fields = ", ".join(schemas.METADATA_SCHEMA.names)
    parser.add_argument("--metadata", required=True, help=f"sample metadata: {SOURCE}")
    parser.add_argument(
        "--cohort",
        choices=COHORTS,
        help="use this cohort's call rules and metadata columns",
    )
    parser.add_argument(
        "--metadata-columns",
        type=column_mapping,
        default={},
        help=f"field=column for {fields}",
    )


def load_metadata_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    mapping = {
        **(COHORTS[args.cohort].metadata_columns if args.cohort else {}),
        **args.metadata_columns,
    }
    return map_columns(
        read_source(spark, args.metadata), mapping, schemas.METADATA_SCHEMA, "metadata"
    )


def add_encoding_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zygosity-words",
        action=BooleanOptionalAction,
        default=True,
        help="add a _het or _hom word per call",
    )
    parser.add_argument(
        "--bin-size",
        type=int,
        help="bases per feature; without it, one feature per contig",
    )


def encoding_from_args(args: Namespace) -> Encoding:
    return Encoding(args.zygosity_words, args.bin_size)


def add_sink_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help=OUTPUT)
    parser.add_argument("--format", choices=FORMATS, default=RecordSink.format)
    parser.add_argument(
        "--shards", type=int, help="number of files; without it, one per partition"
    )


def sink_from_args(args: Namespace) -> RecordSink:
    return RecordSink(args.output, args.format, args.shards)


def add_layout_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--features",
        type=parse_features,
        required=True,
        help=f"names with commas, or {ALL_AUTOSOMES}",
    )
    parser.add_argument(
        "--num-buckets", type=int, default=DEFAULT_BUCKETS, help="buckets per feature"
    )
    parser.add_argument(
        "--text-words",
        action="store_true",
        help="bucket words as text rather than as signed ids",
    )


def layout_from_args(args: Namespace) -> FeatureLayout:
    return FeatureLayout(args.features, args.num_buckets, args.text_words)


def add_architecture_args(parser: ArgumentParser) -> None:
    add_layout_args(parser)
    parser.add_argument("--num-classes", type=int, required=True)
    parser.add_argument(
        "--target",
        required=True,
        help=f"the label code to predict, such as {', '.join(CLASS_NAMES)}",
    )
    parser.add_argument(
        "--class-names", help="names of the classes in code order, with commas"
    )
    parser.add_argument(
        "--embedding-size", type=int, default=Architecture.embedding_size
    )
    parser.add_argument("--hidden-units", type=int, default=Architecture.hidden_units)


def architecture_from_args(args: Namespace) -> Architecture:
    classes = (
        tuple(args.class_names.split(","))
        if args.class_names
        else class_names(args.target, args.num_classes)
    )
    if len(classes) != args.num_classes:
        raise ValueError(
            f"{len(classes)} class names were given for {args.num_classes} classes"
        )
    return Architecture(
        layout_from_args(args),
        args.embedding_size,
        args.hidden_units,
        classes,
        args.target,
    )


def add_records_args(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help=RECORD_SOURCE)
    parser.add_argument(
        "--id-field",
        default=ReadOptions.id_field,
        help="the field that names a record's sample",
    )
    parser.add_argument(
        "--gzip",
        action=BooleanOptionalAction,
        help="for record files; without it, each file tells",
    )
    parser.add_argument(
        "--shard-by",
        choices=SHARD_RULES,
        default=ReadOptions.shard_by,
        help="what numbers shards that are not stored",
    )


def load_records_from_args(
    spark: SparkSession,
    args: Namespace,
    features: Sequence[str],
    target: str | None = None,
    path: str | None = None,
) -> DataFrame:
    read_options = ReadOptions(
        args.id_field, target, tuple(features), args.gzip, args.shard_by
    )
    return runtime.repartition_if_small(
        read_records(spark, path or args.input, reading=read_options), "record_id"
    )


def add_training_args(parser: ArgumentParser) -> None:
    add_records_args(parser)
    parser.add_argument(
        "--eval-input",
        help="evaluation records; without them, shards ending in 8 or 9 are held out",
    )
    parser.add_argument(
        "--job-dir",
        required=True,
        help="folder for exports, metrics, losses and checkpoints",
    )
    parser.add_argument("--learning-rate", type=float, default=Schedule.learning_rate)
    parser.add_argument("--momentum", type=float, default=Schedule.momentum)
    parser.add_argument(
        "--steps",
        type=int,
        default=Schedule.steps,
        help="the step at which training ends",
    )
    parser.add_argument(
        "--epochs",
        type=int,
        help="instead, end after this many passes over the training records",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        default=Schedule.batch_size,
        help="0 for all records in every step",
    )
    parser.add_argument("--evaluate-every", type=int, default=Schedule.evaluate_every)
    parser.add_argument(
        "--checkpoint-every",
        type=int,
        default=Schedule.checkpoint_every,
        help="0 for no checkpoints",
    )
    parser.add_argument("--seed", type=int, default=Schedule.seed)


def schedule_from_args(args: Namespace) -> Schedule:
    return Schedule(
        learning_rate=args.learning_rate,
        momentum=args.momentum,
        steps=args.steps,
        batch_size=args.batch_size or None,
        evaluate_every=args.evaluate_every,
        checkpoint_every=args.checkpoint_every or None,
        epochs=args.epochs,
        seed=args.seed,
    )


def load_train_eval_from_args(
    spark: SparkSession, args: Namespace, architecture: Architecture
) -> tuple[DataFrame, DataFrame]:
    def load_records(path: str) -> DataFrame:
        return load_records_from_args(
            spark, args, architecture.layout.features, architecture.target, path
        )

    return (
        (load_records(args.input), load_records(args.eval_input))
        if args.eval_input
        else split_by_shard(load_records(args.input))
    )

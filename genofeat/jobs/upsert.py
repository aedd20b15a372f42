"""Upsert newly sequenced and resequenced samples into a table of encoded records."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import DecimalType

from genofeat import runtime, schemas
from genofeat.jobs import options
from genofeat.operators.encode import Encoding, encode_records
from genofeat.operators.metadata import sample_labels
from genofeat.operators.revise import (
    get_latest_records,
    get_latest_run_calls,
    upsert,
    build_upsert_report,
    with_digest,
)
from genofeat.sources.records import read_records
from genofeat.sources.tables import read_source
from genofeat.sources.versions import BucketedTable, VersionedFolder

STORED = schemas.build_struct(
    schemas.RECORDS_SCHEMA, n_words=schemas.LONG, id_sum=DecimalType(38, 0)
)
DEFAULT_BUCKETS = 16


def open_table(
    spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Open the record table in ``folder``, hash-bucketed by sample name. An existing table keeps its bucket count."""
    versions = VersionedFolder(spark, folder)
    current_version = versions.newest() or versions.add(
        lambda _: None, {"n_buckets": n_buckets}
    )
    return BucketedTable(
        spark,
        folder,
        STORED,
        pmod(xxhash64("sample_name"), lit(current_version.details["n_buckets"])),
    )


def create_table(
    records: DataFrame, folder: str, n_buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Initialise the record table with the latest record for each sample."""
    table = open_table(records.sparkSession, folder, n_buckets)
    table.replace(
        with_digest(
            get_latest_records(
                schemas.validate_schema(records, schemas.RECORDS_SCHEMA, "records")
            )
        )
    )
    return table


def upsert_calls(
    table: BucketedTable, calls: DataFrame, metadata: DataFrame, encoding: Encoding
) -> DataFrame:
    """Encode each sample's latest run, upsert the records and return a report built from the updated table.

    Only buckets containing new or updated records are rewritten. The upsert is atomic and
    idempotent.
    """
    calls = get_latest_run_calls(
        schemas.validate_schema(calls, schemas.RUN_CALLS_SCHEMA, "calls")
    )
    labels = sample_labels(
        schemas.validate_schema(metadata, schemas.METADATA_SCHEMA, "metadata")
    )
    updates_df = runtime.checkpoint(
        with_digest(encode_records(calls, labels, encoding))
    )
    affected_buckets = table.buckets_of(updates_df)
    existing_df = table.read(affected_buckets)
    table.replace(upsert(existing_df, updates_df), affected_buckets)
    return build_upsert_report(table.read(), existing_df, updates_df)


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="folder of the table to merge into"
    )
    parser.add_argument(
        "--start-from",
        help=f"records for a table that does not exist yet: {options.RECORD_SOURCE}",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="of a new table; about one per gigabyte",
    )
    parser.add_argument(
        "--input", required=True, help=f"flat calls with run_id: {options.SOURCE}"
    )
    options.add_metadata_args(parser)
    options.add_encoding_args(parser)
    parser.set_defaults(zygosity_words=False)


def run(spark: SparkSession, args: Namespace) -> str:
    table = open_table(spark, args.table, args.buckets)
    if args.start_from and "buckets" not in table.details():
        table = create_table(read_records(spark, args.start_from), args.table)
    upsert_calls(
        table,
        read_source(spark, args.input),
        options.load_metadata_from_args(spark, args),
        options.encoding_from_args(args),
    )
    return args.table

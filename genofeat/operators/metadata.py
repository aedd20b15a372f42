"""Transform raw sample metadata into one row of labels per sample."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from genofeat import schemas
from genofeat.cohorts import Cohort
from genofeat.functions.labels import (
    NO_METADATA,
    REGION_TO_ANCESTRY,
    UNKNOWN_CODE,
    label_columns,
    map_with_lookup,
)
from genofeat.functions.words import spelled
from genofeat.operators.relational import latest_per_key, lookup_join, union_all

LOAD_ORDER_COLUMN = "row_id"


def get_latest_metadata(metadata: DataFrame) -> DataFrame:
    """Return the most recently loaded metadata row for each non-null sample key.

    Tables without a load order column are deduplicated deterministically by ordering on the value columns.
    """
    key, *value_columns = schemas.METADATA_SCHEMA.names
    load_order = [LOAD_ORDER_COLUMN] if LOAD_ORDER_COLUMN in metadata.columns else []
    keyed_rows = metadata.select(key, *value_columns, *load_order).filter(
        col(key).isNotNull()
    )
    return latest_per_key(keyed_rows, [key], load_order or value_columns)


def sample_labels(metadata: DataFrame) -> DataFrame:
    """Return ``sample_name`` and the six label columns, mapping null sample keys to the name 'None'."""
    return get_sample_labels(metadata.withColumn("sample_key", spelled("sample_key")))


def get_sample_labels(metadata: DataFrame) -> DataFrame:
    """Return ``sample_name`` and the six label columns, dropping rows with a null sample key."""
    return get_latest_metadata(metadata).select(
        col("sample_key").alias("sample_name"), *label_columns()
    )


def remap_regions(
    metadata: DataFrame, ancestries: Mapping[str, str] = REGION_TO_ANCESTRY
) -> DataFrame:
    """Map geographic regions to training labels, dropping rows from unmapped regions."""
    region = col("super_population")
    return metadata.filter(region.isin(*ancestries)).withColumn(
        "super_population", map_with_lookup(region, ancestries)
    )


def get_label_columns(labels: DataFrame) -> list[str]:
    """Return the label column names of a table keyed by ``sample_name``: the standard six and any custom ones."""
    return [name for name in labels.columns if name != "sample_name"]


def attach_labels(
    df: DataFrame, labels: DataFrame, one_row_each: bool = False
) -> DataFrame:
    """Left-join each sample's labels. Unlabelled samples get placeholder values, because they can still be scored.

    ``one_row_each`` rules out join key skew, so rows already partitioned by sample name are not reshuffled.
    """
    text_cols = [
        field.name
        for field in labels.schema
        if field.dataType == schemas.TEXT and field.name != "sample_name"
    ]
    code_cols = [
        field.name
        for field in labels.schema
        if field.dataType in schemas.INTEGERS_BY_WIDTH
    ]
    fill_values = dict.fromkeys(text_cols, NO_METADATA) | dict.fromkeys(
        code_cols, UNKNOWN_CODE
    )
    join = DataFrame.join if one_row_each else lookup_join
    return join(df, labels, ["sample_name"], "left").fillna(fill_values)


def coverage(sites: DataFrame, samples: DataFrame, cohort: Cohort) -> DataFrame:
    """Reconcile a cohort's site and sample tables, returning counts and a status for each sample in either."""
    call_names = sites.select(explode("calls.call_set_name").alias("name"))
    versions = samples.groupBy(*samples.drop(LOAD_ORDER_COLUMN).columns).agg(
        count("*").alias("_rows")
    )
    metadata_names = versions.select(
        col(cohort.metadata_columns["sample_key"]).alias("name"), "_rows"
    )
    by_name = union_all([call_names, metadata_names], fill=True).groupBy(
        spelled("name").alias("sample_name")
    )
    counts = by_name.agg(
        count_if(col("_rows").isNull()).alias("n_calls"),
        coalesce(F.sum("_rows"), lit(0)).alias("metadata_rows"),
        count("_rows").alias("metadata_versions"),
    )
    status = (
        when(col("metadata_rows") == 0, "no_metadata")
        .when(col("n_calls") == 0, "no_calls")
        .when(col("metadata_versions") > 1, "conflicting")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)

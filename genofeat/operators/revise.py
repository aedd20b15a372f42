"""Update encoded records without re-encoding their variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from genofeat.functions import bags
from genofeat.functions.numbers import exact_sum
from genofeat.operators.metadata import get_label_columns
from genofeat.operators.relational import broadcast_if_small, lookup_join


def revise(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter records to the samples in ``labels`` and add or overwrite their label columns from it."""
    revised = lookup_join(
        records.drop(*get_label_columns(labels)),
        broadcast_if_small(labels),
        ["sample_name"],
    )
    return revised.select(*dict.fromkeys(records.columns + labels.columns))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest stored record for each sample, selected using only sample names and record ids."""
    latest_ids = (
        records.groupBy("sample_name")
        .agg(F.max("record_id").alias("record_id"))
        .select("record_id")
    )
    return records.join(broadcast_if_small(latest_ids), "record_id", "left_semi")


def get_latest_run_calls(calls: DataFrame) -> DataFrame:
    """Return the calls from each sample's latest sequencing run, dropping null or empty sample keys."""
    named_calls = calls.filter(col("sample_key") != "")
    latest_runs = named_calls.groupBy("sample_key").agg(F.max("run_id").alias("run_id"))
    return lookup_join(
        named_calls,
        broadcast_if_small(latest_runs),
        ["sample_key", "run_id"],
        "left_semi",
    )


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by sample name, replacing matched records in full."""
    update_keys = broadcast_if_small(updates.select("sample_name"))
    return target.join(update_keys, "sample_name", "left_anti").unionByName(updates)


def with_digest(records: DataFrame) -> DataFrame:
    """Add each record's word id count (``n_words``) and exact id sum (``id_sum``) as a checksum."""
    ids_df = records.withColumn("_ids", bags.word_ids())
    return ids_df.withColumns(
        {"n_words": size("_ids").cast("long"), "id_sum": exact_sum(col("_ids"))}
    ).drop("_ids")


def build_upsert_report(
    merged: DataFrame, existing_records: DataFrame, updates: DataFrame
) -> DataFrame:
    """Report the upsert action and stored digest for each record, without reading the feature bags."""
    existing_samples = existing_records.select(
        "sample_name", lit("replaced").alias("action")
    )
    changes = (
        updates.select("sample_name")
        .join(existing_samples, "sample_name", "left")
        .fillna({"action": "inserted"})
    )
    report = merged.join(changes, "sample_name", "left").fillna({"action": "kept"})
    return report.select(
        "sample_name", "action", "super_population", "n_words", "id_sum"
    )

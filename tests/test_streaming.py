"""Tests that streaming jobs neither drop nor duplicate rows, regardless of arrival order or crashes."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from genofeat import schemas
from genofeat.plans import encoding, streams
from genofeat.sources.data_folder import DataFolder
from genofeat.sources.versions import BucketedTable, MergedTable, VersionedFolder
from genofeat.streaming.backfill import backfill
from genofeat.streaming.calls import CallArrivalsJob, EncodeCallsJob, LatestGenotypesJob
from tests import brute_force, invented
from tests.compare import assert_same_rows, query_views, collect_rows, run_sql


def test_bag_summaries(spark, data_dir):
    ids_by_bag = defaultdict(list)
    load_times = defaultdict(list)
    for call in query_views(data_dir, "SELECT * FROM flat_words"):
        bag_key = call["sample_name"], call["feature"]
        ids_by_bag[bag_key] += [
            brute_force.fingerprint(spark, word)
            for word in brute_force.call_to_words(call)
        ]
        load_times[bag_key].append(call["loaded_at"])
    expected = [
        {
            "sample_name": bag_key[0],
            "feature": bag_key[1],
            "n_words": len(ids),
            "distinct_words": len(set(ids)),
        }
        | {"id_sum": sum(ids), "last_loaded_at": max(load_times[bag_key])}
        for bag_key, ids in ids_by_bag.items()
    ]
    assert_same_rows(
        collect_rows(streams.stream_encode_calls(spark, data_dir)), expected
    )


@pytest.mark.parametrize("n_files", [1, 8])
def test_backfill_runs_multiple_batches_and_matches_batch_encoder(
    spark, awkward_dir, tmp_path, n_files
):
    job = EncodeCallsJob(spark, str(tmp_path))
    history_path = str(tmp_path / "calls")
    DataFolder(spark, awkward_dir).table("variant_calls").repartition(
        n_files
    ).write.parquet(history_path)
    backfill(job, history_path, min_batches=4)
    assert len(list((tmp_path / "_checkpoint" / "commits").glob("[0-9]*"))) == 4
    assert (tmp_path / "history").exists() == (n_files == 1)
    expected = (
        encoding.encode_flat_calls_job(spark, awkward_dir)
        .filter("n_words > 0")
        .select(job.bags().columns)
    )
    assert_same_rows(collect_rows(job.bags()), collect_rows(expected))


def test_backfill_preserves_partition_columns(spark, awkward_dir, tmp_path):
    history_path = str(tmp_path / "calls")
    DataFolder(spark, awkward_dir).table("variant_calls").write.partitionBy(
        "run_id"
    ).parquet(history_path)
    actual = backfill(LatestGenotypesJob(spark, str(tmp_path)), history_path)
    assert_same_rows(
        collect_rows(actual), run_sql(awkward_dir, streams.STREAM_LATEST_GENOTYPES_SQL)
    )


def test_backfill_deduplicates_keys_and_is_idempotent(spark, awkward_dir, tmp_path):
    history_path = str(tmp_path / "calls")
    DataFolder(spark, awkward_dir).table("variant_calls").repartition(3).write.parquet(
        history_path
    )
    counts = [
        backfill(LatestGenotypesJob(spark, str(tmp_path)), history_path).count()
        for _ in range(2)
    ]
    latest_version = VersionedFolder(spark, str(tmp_path / "genotypes")).newest()
    assert (
        len(latest_version.parts) == 1
        and counts == [spark.read.parquet(f"{latest_version.path}/rows").count()] * 2
    )


def test_late_row_reads_only_state_for_its_event_date(spark, tmp_path, monkeypatch):
    def make_calls(*sample_days: tuple[str, int]):
        rows = [
            invented.call(name, called_at=invented.BASE_TIMESTAMP + timedelta(day))
            for name, day in sample_days
        ]
        return invented.frame(spark, rows, CallArrivalsJob.schema)

    def read_and_track_files(table, buckets, read=BucketedTable.read):
        files_read.update(read(table, buckets).inputFiles())
        return read(table, buckets)

    job = CallArrivalsJob(spark, str(tmp_path))
    files_read = set()
    job.apply(make_calls(*(("a", day) for day in range(5))), 0)
    monkeypatch.setattr(BucketedTable, "read", read_and_track_files)
    job.apply(make_calls(("a", 0), ("b", 0), ("a", 5)), 1)
    assert {Path(path).parent.name for path in files_read} == {
        f"bucket={int(invented.BASE_TIMESTAMP.timestamp()) // 86_400}"
    }
    assert job.result().orderBy("hour_start").select(
        "n_rows", "n_samples"
    ).collect() == [(3, 2), *[(1, 1)] * 5]


def test_appends_keep_bucket_within_max_parts(spark, tmp_path):
    table = BucketedTable(
        spark,
        str(tmp_path),
        schemas.build_struct(id=schemas.LONG),
        col("id") % 2,
        max_parts=2,
    )
    for row_id in (1, 0, 2, 4, 6, 8, 10):
        table.append(spark.range(row_id, row_id + 1))
        assert len(table.read([0]).inputFiles()) <= 2
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 4, 6, 8, 10]


def test_merged_table_compacts_and_deletes_superseded_parts(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(
        spark,
        str(tmp_path),
        schemas.build_struct(id=schemas.LONG, n=schemas.LONG),
        sum_by_id,
        fan_in=2,
    )
    for batch_id, n_parts in (
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 2),
        (6, 3),
        (7, 1),
        (8, 2),
    ):
        table.merge(
            spark.range(2).withColumn("n", lit(10**batch_id).cast("long")), batch_id
        )
        assert len(table.folders()) == n_parts
    assert sorted(table.read().collect()) == [(0, 111_111_111), (1, 111_111_111)]
    # The latest four versions are retained, plus version 4, which two of them still reference.
    assert [int(path.name[:8]) for path in sorted(tmp_path.iterdir())] == [
        4,
        6,
        7,
        8,
        9,
    ]


def test_retention_preserves_versions_from_other_runs(spark, tmp_path):
    for run in ("earlier", "later"):
        folder = VersionedFolder(spark, str(tmp_path), keep=1)
        for i in range(2):
            folder.add(lambda path: None, {"made": f"{run} {i}"})
    assert [version.details["made"] for version in folder.newest_first()] == [
        "later 1",
        "earlier 1",
    ]

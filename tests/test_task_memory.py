"""Tests that peak task memory stays bounded as input size grows."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from genofeat import runtime, schemas
from genofeat.functions import vectors
from genofeat.functions.fingerprint import fingerprints
from genofeat.jobs.nest import nest
from genofeat.learning import explanations
from genofeat.linalg import matrix
from genofeat.operators import partial_bags
from genofeat.operators.features import compute_bucket_weights
from genofeat.plans import populations
from genofeat.sources.tables import write_with_quarantine
from genofeat.streaming.backfill import backfill
from genofeat.streaming.calls import EncodeCallsJob
from tests import invented
from tests.compare import get_executed_plan

LAYOUT = vectors.FeatureLayout(("variants_1",), 1_000)
N_RECORDS, IDS_PER_RECORD = 4_000, 500
TOTAL_ID_BYTES = 8 * N_RECORDS * IDS_PER_RECORD
KEYS = np.arange(1_000)
ROWS = np.random.default_rng(0).normal(size=(1_000, 2))


@pytest.fixture(scope="module")
def features():
    """Return an Arrow features array with one bag of random ids per record."""
    ids = np.random.default_rng(0).integers(0, 5_000, N_RECORDS * IDS_PER_RECORD)
    offsets = np.arange(N_RECORDS + 1, dtype=np.int32)
    entries = [
        pa.repeat("variants_1", N_RECORDS),
        pa.ListArray.from_arrays(offsets * IDS_PER_RECORD, ids),
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, ["feature", "word_ids"])
    )


def measure_peak_memory(func):
    """Return the result of ``func()`` and the peak bytes allocated by Python and numpy during the call."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_batch_is_explained_in_chunks(features):
    head = {
        "hidden_bias": np.ones((1, 2)),
        "logits": np.eye(2),
        "logits_bias": np.zeros((1, 2)),
    }
    batch = pa.record_batch(
        {
            "record_id": range(N_RECORDS),
            "sample_name": ["a"] * N_RECORDS,
            "features": features,
        }
    )

    def explain(records):
        return pa.concat_batches(
            list(
                explanations._explain_batches(
                    LAYOUT, head, lambda: [(KEYS, ROWS)], 2, [records]
                )
            )
        )

    actual, peak_bytes = measure_peak_memory(lambda: explain(batch))
    assert peak_bytes < 2 * TOTAL_ID_BYTES
    assert len(actual) == 2 * N_RECORDS and actual[-600:] == explain(batch[-300:])


def test_partial_aggregation_does_not_accumulate_word_strings():
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        row = {
            "sample_name": "sample1",
            "feature": "variants_9",
            "plain": "9_3500000_3500001_T_" + "G" * 80,
        }
        for _ in range(60):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch(
                {name: pa.repeat(value, 10_000) for name, value in row.items()}
            )

    bags = pa.concat_batches(
        list(partial_bags._aggregate_partition(generate_batches()))
    )
    assert (
        sum(run["occurrences"] for run in bags["repeated_ids"].flatten().to_pylist())
        == 600_000
    )
    assert max(allocated_bytes) < 16 * 2**20


def test_batch_is_multiplied_in_chunks(features):
    batch = LAYOUT.vectorise(features)
    products, peak_bytes = measure_peak_memory(
        lambda: matrix._multiply_vectors(batch, KEYS, ROWS, 1, 0)
    )
    ids = vectors.flatten_feature_ids(features, LAYOUT.features)[2].reshape(
        N_RECORDS, -1
    )
    assert products == pytest.approx(
        ROWS[ids % 1_000].sum(axis=1) / np.sqrt(IDS_PER_RECORD)
    )
    assert peak_bytes < TOTAL_ID_BYTES


def test_write_with_quarantine_does_not_sort(spark, tmp_path):
    written = write_with_quarantine(
        spark.range(90), col("id") % 3 > 0, str(tmp_path / "rows"), "sound", "faulty"
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert (
        written.count(),
        spark.read.parquet(str(tmp_path / "rows" / "table=sound")).count(),
    ) == (90, 60)


def test_batch_is_vectorised_in_chunks(features):
    actual, peak_bytes = measure_peak_memory(lambda: LAYOUT.vectorise(features))
    assert len(actual) == N_RECORDS and actual[-300:] == LAYOUT.vectorise(
        features[-300:]
    )
    assert peak_bytes < 3 * TOTAL_ID_BYTES


@pytest.fixture
def calls_dir(tmp_path):
    """Write three Parquet files of calls, one per sample, and return their directory."""
    folder = tmp_path / "calls"
    folder.mkdir()
    for name in "abc":
        rows = [invented.call(name, start_pos=position) for position in range(200)]
        invented.write_table(
            folder / f"{name}.parquet", rows, schemas.DELIVERED_CALLS_SCHEMA
        )
    return str(folder)


@pytest.fixture
def tiny_tasks(monkeypatch, settings):
    """Lower the partition size thresholds so that a few kilobytes count as a large input."""
    monkeypatch.setattr(
        runtime,
        "SMALL_TASK_BYTES",
        dict(zip(runtime.SMALL_TASK_BYTES, (2_000, 1, 1), strict=True)),
    )
    with settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}):
        yield


def test_stream_aggregation_and_compaction_tasks_scale_with_input(
    spark, calls_dir, tiny_tasks, tmp_path
):
    original_conf = {
        name: spark.conf.get(name, None) for name in runtime.SMALL_TASK_BYTES
    }
    bags = backfill(EncodeCallsJob(spark, str(tmp_path / "job")), calls_dir)
    assert dict(bags.select("sample_name", "n_words").collect()) == dict.fromkeys(
        "abc", 400
    )
    assert (
        min(
            len(list(part.glob("*.parquet")))
            for part in tmp_path.glob("job/word_ids/*/rows")
        )
        > 4
    )
    assert {name: spark.conf.get(name, None) for name in original_conf} == original_conf


def test_bucket_weights_use_one_shuffle_that_scales_with_input(
    spark, calls_dir, tiny_tasks
):
    weights = compute_bucket_weights(
        spark.read.parquet(calls_dir), vectors.FeatureLayout()
    )
    assert (
        get_executed_plan(weights).count("Exchange") == 1
        and weights.rdd.getNumPartitions() > 4
    )
    assert weights.agg(F.sum("n_words")).first()[0] == 1_200


def test_nest_partitions_scale_with_input(spark, calls_dir, tiny_tasks, tmp_path):
    sites = nest(spark.read.parquet(calls_dir), str(tmp_path / "sites")).rows
    assert len(sites.inputFiles()) > 4
    assert [len(site.calls) for site in sites.collect()] == [3] * 200


def test_hardy_weinberg_partitions_scale_with_input(
    spark, awkward_dir, tiny_tasks, settings
):
    with settings({"spark.sql.shuffle.partitions": "1"}):
        assert (
            populations.hardy_weinberg_check(spark, awkward_dir).rdd.getNumPartitions()
            > 1
        )


def test_presence_is_vectorised_in_chunks(features):
    actual, peak_bytes = measure_peak_memory(
        lambda: vectors.vectorise_presence(features)
    )
    assert len(actual) == N_RECORDS and actual[-300:] == vectors.vectorise_presence(
        features[-300:]
    )
    assert peak_bytes < 3 * TOTAL_ID_BYTES


def test_allele_frequency_partitions_scale_with_input(
    spark, awkward_dir, tiny_tasks, settings
):
    with settings({"spark.sql.shuffle.partitions": "1"}):
        assert (
            populations.allele_frequencies(spark, awkward_dir).rdd.getNumPartitions()
            > 1
        )


@pytest.fixture(scope="module")
def binned_words():
    """Return synthetic words for 200 samples in 500 bins, sorted by bag key, with one call per bag."""
    calls = [(sample, position) for sample in range(200) for position in range(500)]
    return pa.table(
        {
            "sample_name": [f"sample{sample:03}" for sample, _ in calls],
            "feature": [f"variants_9_{position:03}" for _, position in calls],
            "plain": [f"9_{position}_T_G" for _, position in calls],
            "zygosity": [f"9_{position}_T_G_het" for _, position in calls],
        }
    ).to_batches()[0]


def test_small_bin_bags_are_emitted_in_bounded_batches(binned_words):
    batches = list(partial_bags._aggregate_partition([binned_words]))
    assert max(map(len, batches)) <= 10_000
    bags = pa.concat_batches(batches)
    ids = np.column_stack(
        [fingerprints(binned_words[kind]) for kind in ("plain", "zygosity")]
    )
    assert bags.select(partial_bags.BAG_KEY) == binned_words.select(
        partial_bags.BAG_KEY
    )
    assert bags["single_ids"].to_pylist() == np.sort(ids).tolist() and not len(
        bags["repeated_ids"].flatten()
    )


def test_ids_are_counted_for_one_batch_of_bags_at_a_time(binned_words):
    n_bags, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, partial_bags._aggregate_partition([binned_words])))
    )
    assert n_bags == len(binned_words)
    assert peak_bytes < 90 * len(binned_words)


def count_word_shuffle_partitions(df) -> int:
    """Return the partition count of the shuffle on ``word`` in the executed plan."""
    return int(
        re.search(r"hashpartitioning\(word#\d+, (\d+)\)", get_executed_plan(df))[1]
    )


def test_informative_marker_partitions_scale_with_input(
    spark, awkward_dir, tiny_tasks, settings
):
    with settings({"spark.sql.shuffle.partitions": "2"}):
        assert (
            count_word_shuffle_partitions(
                populations.informative_markers(spark, awkward_dir)
            )
            > 2
        )


def test_population_distance_partitions_scale_with_input(
    spark, awkward_dir, tiny_tasks, settings
):
    with settings({"spark.sql.shuffle.partitions": "2"}):
        assert (
            count_word_shuffle_partitions(
                populations.population_distances(spark, awkward_dir)
            )
            > 2
        )

"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from genofeat import runtime
from genofeat.cohorts import DIVERSITY, PANEL
from genofeat.operators.encode import (
    PLAIN_WORDS,
    get_carrier_words,
    encode_bags,
    encode_records,
    partial_bags,
)
from genofeat.operators.extract import extract_calls
from genofeat.operators.predictions import parse_valid_lines
from genofeat.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
)
from genofeat.operators.revise import revise
from genofeat.plans import cohort_checks
from genofeat.sources.data_folder import DataFolder
from tests.compare import get_executed_plan
from tests.invented import call

SMALL_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def data(spark, small_dir):
    return DataFolder(spark, small_dir)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations(skewed, settings, how):
    with settings(SMALL_SKEW_LIMITS):
        joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_executed_plan(joined.groupBy("key").max())


def test_broadcasts_only_tables_within_size_threshold(skewed, settings, no_broadcasts):
    def get_join_plan() -> str:
        joined = lookup_join(
            skewed, broadcast_if_small(skewed.groupBy("key").count()), ["key"]
        )
        return get_executed_plan(joined.groupBy().max())

    with settings(SMALL_SKEW_LIMITS):
        assert "Exchange hashpartitioning" not in get_join_plan()
        with no_broadcasts():
            assert "SortMergeJoin(skew=true)" in get_join_plan()


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_executed_plan(latest_per_key(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_extraction_uses_one_codegen_stage_with_filter_pushdown(data):
    calls = extract_calls(data.table("diversity_variants"), DIVERSITY).filter(
        col("contig") == "7"
    )
    plan = get_executed_plan(calls)
    assert "Exchange" not in plan
    assert set(re.findall(r"\*\((\d+)\)", plan)) == {"1"}
    assert re.search(r"PushedFilters: \[[^\]]*reference_name", plan)


def test_encode_records_shuffles_once_after_map_side_aggregation(data):
    records = encode_records(data.table("variant_calls"), data.labels(PANEL))
    plan = get_executed_plan(records).split("BroadcastQueryStage")[0]
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert (
        plan.index("collect_list") < plan.index("Exchange") < plan.index("MapInArrow")
    )
    assert "run_id" not in plan


def test_encode_bags_encodes_once_and_partitions_by_sample_and_feature(data):
    plan = get_executed_plan(
        encode_bags(data.table("variant_calls"), data.labels(PANEL))
    )
    assert (
        len(re.findall(r"FileScan parquet \[sample_key#\d+,contig", plan))
        == plan.count("MapInArrow")
        == 1
    )
    assert re.search(
        r"partial_collect_list(.*\n){1,3}.*hashpartitioning\(sample_name#\d+, feature#",
        plan,
    )
    assert "run_id" not in plan


def test_duplicate_calls_are_preaggregated_to_one_count_per_task(spark):
    duplicates = spark.range(60_000, numPartitions=3).withColumns(
        {name: lit(value) for name, value in call().items()}
    )
    bags = partial_bags(duplicates, PLAIN_WORDS).collect()
    assert bags == [("sample1", "variants_9", [], [(-5153783975271321865, 20_000)])] * 3


def test_variant_word_is_built_before_exploding_calls(data):
    plan = get_executed_plan(
        get_carrier_words(data.calls(PANEL)).select("sample_name", "word")
    )
    assert plan.index("Generate explode(calls") < plan.index("concat_ws")


def test_revise_with_small_metadata_does_not_shuffle_records(data):
    plan = get_executed_plan(
        revise(data.table("stored_examples"), data.labels(DIVERSITY))
    )
    assert plan.index("FileScan parquet [record_id") < plan.index("Exchange")


def test_each_prediction_line_is_parsed_once(data):
    assert (
        get_executed_plan(parse_valid_lines(data.table("prediction_lines"))).count(
            "from_json"
        )
        == 1
    )


def test_metadata_coverage_prunes_genotype_column(spark, small_dir):
    assert "genotype" not in get_executed_plan(
        cohort_checks.metadata_coverage(spark, small_dir)
    )


def test_repartitions_only_inputs_with_few_partitions(spark):
    many_partitions_df = spark.range(100, numPartitions=50)
    one_partition_df = spark.range(100, numPartitions=1)
    assert runtime.repartition_if_small(many_partitions_df, "id") is many_partitions_df
    assert (
        runtime.repartition_if_small(one_partition_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_work_folder_uses_configured_shared_folder(spark, settings):
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings({runtime.SHARED_FOLDER_SETTING: "hdfs://cluster/shared/"}):
            assert runtime.work_folder(spark, "test").startswith(
                "hdfs://cluster/shared/genofeat/test-"
            )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

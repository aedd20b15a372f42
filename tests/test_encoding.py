"""Tests for the encode, revise and upsert jobs, using a brute-force encoder as the reference."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, inline, lit, raise_error, when

from genofeat import schemas
from genofeat.cohorts import DIVERSITY, PANEL
from genofeat.jobs import upsert
from genofeat.jobs.encode import encode, preview_encoding
from genofeat.jobs.revise import revise_records
from genofeat.jobs.validate import validate
from genofeat.operators.encode import (
    PLAIN_WORDS,
    Encoding,
    encode_counts,
    encode_records,
)
from genofeat.operators.extract import (
    extract_calls,
    repeat_per_match,
    restrict_to_known_sites,
)
from genofeat.operators.metadata import remap_regions, sample_labels
from genofeat.plans import encoding, extraction, model_inputs
from genofeat.sources.data_folder import DataFolder
from genofeat.sources.records import RecordSink, read_records
from tests import brute_force
from tests.compare import assert_same_rows, query_views, collect_rows, read_table_rows
from tests.invented import call, frame

IS_SINGLE_BASE = (
    "regexp_full_match(ref_bases, '[ACGT]') AND regexp_full_match(alt_bases, '[ACGT]')"
)
IS_KNOWN = """EXISTS (
    SELECT 1 FROM panel_variants p
    WHERE 'chr' || p.reference_name = c.contig AND p.start_pos = c.start_pos AND p.end_pos = c.end_pos
      AND p.reference_bases = c.ref_bases AND list_contains(p.alternate_bases, c.alt_bases))"""


def flat_calls(data_dir: str) -> list[dict]:
    return query_views(data_dir, "SELECT * FROM flat_spellings")


def encode_flat_calls(spark, data_dir: str) -> list[dict]:
    return brute_force.encode(
        spark,
        flat_calls(data_dir),
        brute_force.labels_by_name(data_dir, "panel"),
        zygosity=True,
    )


@pytest.mark.parametrize(
    ("plan", "cohort", "condition", "zygosity", "bin_size"),
    [
        (encoding.encode_panel_job, "panel", "true", False, None),
        (encoding.encode_diversity_job, "diversity", "true", False, None),
        (encoding.encode_volunteer_job, "volunteer", "true", True, None),
        (encoding.encode_known_sites_job, "volunteer", IS_KNOWN, False, None),
        (encoding.encode_biobank_binned_job, "biobank", "true", True, 1_000_000),
        (encoding.encode_panel_snps_job, "panel", IS_SINGLE_BASE, True, 100_000),
    ],
    ids=["panel", "diversity", "volunteer", "known sites", "biobank", "single bases"],
)
def test_cohort_records_match_reference(
    spark, data_dir, plan, cohort, condition, zygosity, bin_size
):
    calls = query_views(
        data_dir,
        f"SELECT * FROM cohort_spellings c WHERE cohort = '{cohort}' AND {condition}",
    )
    expected = brute_force.encode(
        spark, calls, brute_force.labels_by_name(data_dir, cohort), zygosity, bin_size
    )
    assert expected
    assert_same_rows(collect_rows(plan(spark, data_dir)), expected)


def test_flat_call_bags_match_reference(spark, data_dir):
    expected = [
        {"sample_name": record["sample_name"], "feature": entry["feature"]}
        | {name: record[name] for name in schemas.LABELS_SCHEMA.names}
        | {"n_words": len(entry["word_ids"]), "word_ids": entry["word_ids"]}
        for record in encode_flat_calls(spark, data_dir)
        for entry in record["features"] or [{"feature": None, "word_ids": []}]
    ]
    assert_same_rows(
        collect_rows(encoding.encode_flat_calls_job(spark, data_dir)), expected
    )


def test_merged_partial_bags_match_reference(spark, awkward_dir, settings, monkeypatch):
    monkeypatch.setattr("genofeat.operators.partial_bags.BYTES_PER_PACKING", 1)
    data = DataFolder(spark, awkward_dir)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_rows(
            encode_records(data.table("variant_calls"), data.labels(PANEL))
        )
    assert_same_rows(actual, encode_flat_calls(spark, awkward_dir))


def test_custom_encoding_and_labels_round_trip_through_tfrecord(spark, tmp_path):
    class SubstitutionEncoding(Encoding):
        def feature(self, contig):
            return lit("variants_all")

        def words_by_kind(self):
            return {"change": concat("ref_bases", lit(">"), "alt_bases")}

    custom_labels = {"blood_group": lit(-3), "height": lit(1.75), "clinic": lit("Nord")}
    labels_df = sample_labels(
        frame(spark, [{"sample_key": "a"}], schemas.METADATA_SCHEMA)
    ).withColumns(custom_labels)
    records_df = encode_records(
        frame(spark, [call("a"), call("b")], schemas.CALLS_SCHEMA),
        labels_df,
        SubstitutionEncoding(),
    )
    output_dir = RecordSink(str(tmp_path), "tfrecord").write(records_df).folder
    actual_df = read_records(
        spark,
        output_dir,
        {"blood_group": schemas.LONG, "height": schemas.FLOAT, "clinic": schemas.TEXT},
    )
    features = [("variants_all", [brute_force.fingerprint(spark, "T>G")])]
    assert sorted(
        actual_df.select("sample_name", *custom_labels, "features").collect()
    ) == [
        ("a", -3, 1.75, "Nord", features),
        ("b", -1, None, "NA", features),
    ]


def test_word_counts_group_by_word_and_count_calls_without_words_once(spark):
    calls_df = frame(
        spark,
        [call(alleles=(0, 1)), call(alleles=(1, 1)), call(alleles=(0, 0))],
        schemas.CALLS_SCHEMA,
    )
    counts_df = encode_counts(
        calls_df, sample_labels(frame(spark, [], schemas.METADATA_SCHEMA))
    )
    homozygous_id = brute_force.fingerprint(spark, "9_3500000_3500001_T_G_hom")
    assert Counter(
        counts_df.select("feature", "word_id", "occurrences").collect()
    ) == Counter(
        [
            ("variants_9", -5153783975271321865, 2),
            ("variants_9", 1206215103517908850, 1),
            ("variants_9", homozygous_id, 1),
            (None, None, 1),
        ]
    )


def test_expanded_word_counts_match_reference_records(spark, data_dir):
    bags_by_sample = defaultdict(lambda: defaultdict(list))
    rows = collect_rows(encoding.encode_word_counts_job(spark, data_dir))
    assert len(
        {(row["sample_name"], row["feature"], row["word_id"]) for row in rows}
    ) == len(rows)
    n_calls_without_words = sum(not row["copies"] for row in flat_calls(data_dir))
    assert (
        sum(row["occurrences"] for row in rows if row["word_id"] is None)
        == n_calls_without_words
    )
    for row in rows:
        bags = bags_by_sample[
            tuple((name, row[name]) for name in schemas.RECORDS_SCHEMA.names[:-1])
        ]
        if row["word_id"] is not None:
            bags[row["feature"]] += [row["word_id"]] * row["occurrences"]
    actual = [
        dict(sample) | {"features": brute_force.bags_to_features(bags)}
        for sample, bags in bags_by_sample.items()
    ]
    assert_same_rows(actual, encode_flat_calls(spark, data_dir))


def test_vocabulary(spark, data_dir):
    samples_by_word = defaultdict(list)
    for row in flat_calls(data_dir):
        for word in brute_force.call_to_words(row):
            samples_by_word[word].append(row["sample_name"])
    expected = [
        {"word": word, "word_id": brute_force.fingerprint(spark, word)}
        | {"occurrences": len(sample_names), "n_samples": len(set(sample_names))}
        for word, sample_names in samples_by_word.items()
    ]
    assert_same_rows(collect_rows(encoding.word_vocabulary(spark, data_dir)), expected)


def test_string_word_buckets(spark, data_dir):
    expected = [
        {
            "sample_name": record["sample_name"],
            "feature": entry["feature"],
            "bucket": bucket,
        }
        | {"n_words": count, "weight": count / math.sqrt(len(entry["word_ids"]))}
        for record in encode_flat_calls(spark, data_dir)
        for entry in record["features"]
        if entry["feature"] in brute_force.AUTOSOMES
        for bucket, count in Counter(
            word_id % 2**64 % 100_000 for word_id in entry["word_ids"]
        ).items()
    ]
    assert_same_rows(
        collect_rows(model_inputs.string_word_buckets(spark, data_dir)), expected
    )


def test_smoke_run_previews_ten_source_calls_per_cohort(spark, data_dir):
    preview_rows = collect_rows(encoding.encode_smoke_job(spark, data_dir))
    assert Counter(row["cohort"] for row in preview_rows) == {
        "panel": 10,
        "volunteer": 10,
    }
    source_rows_by_key = defaultdict(list)
    for row in query_views(data_dir, "SELECT * FROM cohort_spellings"):
        source_rows_by_key[
            tuple(row[name] for name in ("cohort", *schemas.CALLS_SCHEMA.names))
        ].append(row)
    labels = {
        cohort: brute_force.labels_by_name(data_dir, cohort)
        for cohort in ("panel", "volunteer")
    }
    for row in preview_rows:
        source = source_rows_by_key[
            tuple(row[name] for name in ("cohort", *schemas.CALLS_SCHEMA.names))
        ].pop()
        assert row["feature"] == source["feature"]
        assert row["word_ids"] == sorted(
            brute_force.fingerprint(spark, word)
            for word in brute_force.call_to_words(source)
        )
        assert (
            row["super_population_string"]
            == labels[row["cohort"]][source["sample_name"]]["super_population_string"]
        )


def test_smoke_run_output_matches_previewed_word_ids(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    preview_rows = collect_rows(
        preview_encoding(
            data.table("variant_calls"), data.metadata(PANEL), RecordSink(str(tmp_path))
        )
    )
    expected = Counter(
        (row["feature"], word_id) for row in preview_rows for word_id in row["word_ids"]
    )
    entries = collect_rows(
        read_records(spark, f"{tmp_path}/*").select(inline("features"))
    )
    assert expected and expected == Counter(
        (row["feature"], word_id) for row in entries for word_id in row["word_ids"]
    )


def test_each_run_writes_gzip_shards_to_new_timestamped_directory(spark, tmp_path):
    calls_df = frame(spark, [call()], schemas.CALLS_SCHEMA)
    metadata_df = frame(spark, [], schemas.METADATA_SCHEMA)
    first_run, second_run = (
        encode(calls_df, metadata_df, RecordSink(str(tmp_path))) for _ in range(2)
    )
    assert first_run.folder != second_run.folder
    assert collect_rows(first_run.rows) == collect_rows(second_run.rows)
    for run_dir in tmp_path.iterdir():
        assert re.fullmatch(r"\d{8}-\d{6}", run_dir.name)
        assert list(run_dir.glob("*.gz.parquet"))


def test_encode_applies_column_mappings(spark, tmp_path):
    calls_df = frame(spark, [call()], schemas.CALLS_SCHEMA).withColumnsRenamed(
        {"sample_key": "who", "contig": "chrom.name"}
    )
    calls_df = calls_df.withColumn("alt_num", lit(1).cast("byte"))
    metadata_df = spark.createDataFrame(
        [("sample1", "EUR", "f")], "id string, origin string, gender string"
    )
    result = encode(
        calls_df,
        metadata_df,
        RecordSink(str(tmp_path)),
        call_columns={"sample_key": "who", "contig": "chrom.name"},
        metadata_columns={
            "sample_key": "id",
            "population": "origin",
            "super_population": "origin",
        },
    )
    word_ids = [-5153783975271321865, 1206215103517908850]
    assert result.rows.collect() == [
        ("sample1", -1, "EUR", 3, "EUR", 1, "f", [("variants_9", word_ids)])
    ]


@pytest.mark.parametrize(
    ("damage", "mapping", "complaint"),
    [
        (lambda df: df.drop("end_pos"), {}, "end_pos is missing"),
        (
            lambda df: df.withColumn("start_pos", lit("5")),
            {},
            "start_pos is string, not bigint",
        ),
        (lambda df: df.withColumn("alt_num", lit(1.0)), {}, "alt_num is double"),
        (lambda df: df, {"contig": "chromosome"}, "chromosome is missing"),
        (lambda df: df, {"chromosome": "contig"}, "chromosome is not a field"),
    ],
)
def test_encode_rejects_invalid_schema_before_writing(
    spark, tmp_path, damage, mapping, complaint
):
    calls_df = damage(frame(spark, [call()], schemas.CALLS_SCHEMA))
    metadata_df = frame(spark, [], schemas.METADATA_SCHEMA)
    with pytest.raises(schemas.SchemaError, match=complaint):
        encode(calls_df, metadata_df, RecordSink(str(tmp_path)), call_columns=mapping)
    assert not list(tmp_path.iterdir())


def test_schema_validation_checks_nested_fields(spark, small_dir):
    panel_sites_df = DataFolder(spark, small_dir).table("panel_variants")
    with pytest.raises(schemas.SchemaError, match="calls is array"):
        schemas.validate_schema(
            panel_sites_df, schemas.TABLE_SCHEMAS["biobank_variants"], "sites"
        )


def test_extracting_nested_calls_returns_carrier_calls(spark, awkward_dir):
    extracted_df = extract_calls(
        extraction.nest_calls_by_site(spark, awkward_dir), PANEL
    )
    expected_sql = "SELECT sample_name AS sample_key, normal_contig AS contig, start_pos, alt_bases FROM flat_words"
    actual_df = extracted_df.select("sample_key", "contig", "start_pos", "alt_bases")
    assert_same_rows(collect_rows(actual_df), query_views(awkward_dir, expected_sql))


def test_repeat_per_match_reproduces_inner_join_row_count(spark, awkward_dir):
    known_df = extraction.extract_known_site_calls(spark, awkward_dir)
    assert (
        repeat_per_match(known_df).count()
        == known_df.agg(F.sum("panel_matches")).first()[0]
        > known_df.count()
    )


@pytest.mark.parametrize(
    ("prefix", "matching"),
    [("chr", {"chrMT"}), ("", {"MT"}), (None, {"chrM", "chrMT", "MT"})],
)
def test_known_sites_filter_respects_contig_prefix(spark, prefix, matching):
    site = {
        "start_pos": 5,
        "end_pos": 6,
        "reference_bases": "T",
        "alternate_bases": ["G"],
    }
    panel_df = frame(
        spark,
        [site | {"reference_name": name} for name in ("MT", None)],
        schemas.build_sites_schema(),
    )
    calls_df = frame(
        spark,
        [call(contig=name, start_pos=5) for name in ("chrM", "chrMT", "MT", None)],
        schemas.CALLS_SCHEMA,
    )
    assert {
        row.contig
        for row in restrict_to_known_sites(calls_df, panel_df, prefix).collect()
    } == matching


def test_validation_routes_every_row_to_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    calls_df = DataFolder(spark, awkward_dir).table("variant_calls")
    output_dir = validate(calls_df, str(tmp_path)).folder
    clean_df, quarantine_df = (
        spark.read.parquet(f"{output_dir}/table={name}")
        for name in ("clean", "quarantine")
    )
    assert {row.verdict for row in clean_df.collect()} == {"ok"}
    assert "ok" not in {row.verdict for row in quarantine_df.collect()}
    assert_same_rows(
        collect_rows(clean_df.union(quarantine_df).drop("verdict")),
        collect_rows(calls_df),
    )


def test_revise_is_idempotent(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    metadata_df = remap_regions(data.metadata(DIVERSITY))
    revised_df = revise_records(
        data.records(), metadata_df, RecordSink(str(tmp_path / "once"))
    ).rows
    assert_same_rows(
        collect_rows(
            revise_records(
                revised_df, metadata_df, RecordSink(str(tmp_path / "twice"))
            ).rows
        ),
        collect_rows(revised_df),
    )


def test_upsert_report(spark, data_dir):
    stored_records = sorted(
        read_table_rows(data_dir, "stored_examples"),
        key=lambda record: record["record_id"],
    )
    existing = {
        record["sample_name"]: record
        for record in stored_records
        if record["cohort"] == "panel"
    }
    latest_calls_sql = """
        SELECT * FROM flat_spellings WHERE sample_key <> ''
        QUALIFY run_id = max(run_id) OVER (PARTITION BY sample_key)"""
    labels = brute_force.labels_by_name(data_dir, "panel")
    encoded = brute_force.encode(
        spark, query_views(data_dir, latest_calls_sql), labels, zygosity=False
    )
    updates = {record["sample_name"]: record for record in encoded}
    expected = []
    for name, record in (existing | updates).items():
        bags = [entry["word_ids"] or [] for entry in record["features"] if entry]
        word_ids = [word_id for bag in bags for word_id in bag if word_id is not None]
        action = (
            "kept"
            if name not in updates
            else "replaced" if name in existing else "inserted"
        )
        expected.append(
            {
                "sample_name": name,
                "action": action,
                "super_population": record["super_population"],
            }
            | {"n_words": len(word_ids), "id_sum": sum(word_ids)}
        )
    assert_same_rows(collect_rows(encoding.upsert_examples(spark, data_dir)), expected)


def test_upsert_is_idempotent_and_atomic(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    table = upsert.create_table(data.records(PANEL), str(tmp_path))
    snapshots = []
    for _ in range(2):
        upsert.upsert_calls(
            table, data.table("variant_calls"), data.metadata(PANEL), PLAIN_WORDS
        )
        snapshots.append(collect_rows(table.read()))
    assert_same_rows(*snapshots)

    failing_expr = when(
        col("sample_name") == "control", raise_error("stopped")
    ).otherwise(lit(0).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().withColumn("gender", failing_expr))
    assert_same_rows(collect_rows(table.read()), snapshots[0])


def test_upsert_rewrites_only_affected_bucket(spark, small_dir, tmp_path):
    data = DataFolder(spark, small_dir)
    before_df = upsert.create_table(
        data.records(PANEL), str(tmp_path), n_buckets=4
    ).read()
    table = upsert.open_table(spark, str(tmp_path))
    upsert.upsert_calls(
        table,
        frame(spark, [call("new")], schemas.RUN_CALLS_SCHEMA),
        data.metadata(PANEL),
        PLAIN_WORDS,
    )
    after_df = read_records(spark, str(tmp_path))
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert (
        len({Path(path).parent.name for path in changed_files}) == 1
        and len(after_df.inputFiles()) == 4
    )
    assert after_df.count() == before_df.count() + 1

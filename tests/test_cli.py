"""End-to-end tests that chain CLI commands into typical user workflows."""

import gzip
import shlex

import pytest

from genofeat import schemas
from genofeat.cli import COMMANDS, main
from genofeat.plans import cohort_checks, encoding, extraction, model_inputs
from genofeat.session import DEFAULT_CONFIG, apply_default_config
from genofeat.sources.records import read_records
from genofeat.sources.tfrecord import write_record_files
from tests import invented
from tests.compare import assert_same_rows, collect_rows

ANCESTRY_OPTIONS = "--num-classes 5 --features all_not_x_y --target super_population"
SMALL_NETWORK_OPTIONS = f"{ANCESTRY_OPTIONS} --num-buckets 500 --embedding-size 4"
SPLITS = ("train", "eval")


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command and returns the output path it prints."""

    def run_command(command_line: str) -> str:
        main(shlex.split(command_line))
        return capsys.readouterr().out.strip()

    yield run_command
    for key in DEFAULT_CONFIG:
        spark.conf.unset(key)


@pytest.fixture
def imported_model(run, small_dir, tmp_path):
    model_options = f"{ANCESTRY_OPTIONS} --num-buckets 200 --embedding-size 16"
    return run(
        f"import-model --weights {small_dir}/model_weights.parquet --job-dir {tmp_path}/imported {model_options}"
    )


def build_cohort_options(data_dir: str, cohort: str) -> str:
    path_prefix = f"{data_dir}/{cohort}"
    return f"--cohort {cohort} --input {path_prefix}_variants.parquet --metadata {path_prefix}_samples.parquet"


@pytest.mark.parametrize("command", [*COMMANDS, "plan"])
def test_every_command_has_help_and_required_options(command, capsys):
    for args, exit_code in (([command, "--help"], 0), ([command], 2)):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == exit_code
    assert "required" in capsys.readouterr().err


@pytest.mark.parametrize(
    "left_out", ["--input", "--num-classes", "--features", "--target"]
)
def test_train_fails_when_required_option_is_missing(left_out, capsys):
    args = f"train --input records --job-dir job {ANCESTRY_OPTIONS}".split()
    del args[args.index(left_out) : args.index(left_out) + 2]
    with pytest.raises(SystemExit):
        main(args)
    assert f"required: {left_out}" in capsys.readouterr().err


def test_tfrecord_pipeline_from_variants_to_report(spark, run, small_dir, tmp_path):
    encode_command = "encode --no-zygosity-words --format tfrecord --shards 10"
    samples_path = f"{small_dir}/diversity_samples.parquet"
    panel_dir = run(
        f"{encode_command} {build_cohort_options(small_dir, 'panel')} --output {tmp_path}/panel"
    )
    diversity_dir = run(
        f"{encode_command} {build_cohort_options(small_dir, 'diversity')} --output {tmp_path}/diversity"
    )
    relabel_options = f"--metadata {samples_path} --cohort diversity --remap-regions"
    revised_dir = run(
        f"revise --input {diversity_dir} {relabel_options} --output {tmp_path}/r"
    )
    model_dir = run(
        f"train --input {panel_dir} --job-dir {tmp_path}/job {SMALL_NETWORK_OPTIONS} --steps 8"
    )
    metrics_dir = run(
        f"evaluate --model {tmp_path}/job --input {revised_dir} --batches 1 --batch-size 3 --output {tmp_path}/e"
    )
    predictions_dir = run(
        f"predict --model {model_dir} --input '{diversity_dir}/examples*' --output {tmp_path}/predictions"
    )
    report_dir = run(
        f"examine --predictions {predictions_dir} --attributes {samples_path} --output {tmp_path}/x"
    )
    report_df = spark.read.parquet(report_dir)

    loaded_dir = run(
        f"load-predictions --raw --input {tmp_path}/predictions --output {tmp_path}/loaded"
    )
    counts_by_job = (
        spark.read.parquet(f"{loaded_dir}/table=results")
        .groupBy("job_name")
        .count()
        .collect()
    )
    assert counts_by_job == [
        (predictions_dir.rpartition("/")[2], read_records(spark, diversity_dir).count())
    ]

    expected_df = encoding.encode_panel_job(spark, small_dir)
    converted_df = read_records(
        spark, run(f"convert --input {panel_dir} --output {tmp_path}/copy")
    )
    assert_same_rows(
        collect_rows(converted_df.select(expected_df.columns)),
        collect_rows(expected_df),
    )
    assert spark.read.json(metrics_dir).filter("label = 'all'").first().n_actual == 3
    assert (
        report_df.count()
        == report_df.filter("abs(afr + amr + eas + eur + sas - 1) < 1e-9").count()
        > 0
    )


def test_encode_options_match_plans(spark, run, small_dir, tmp_path):
    known_sites_options = (
        f"--known-sites {small_dir}/panel_variants.parquet --no-zygosity-words"
    )
    for plan, cohort, extra_options in (
        (encoding.encode_known_sites_job, "volunteer", known_sites_options),
        (encoding.encode_panel_snps_job, "panel", "--snps-only --bin-size 100000"),
    ):
        output_dir = run(
            f"encode {build_cohort_options(small_dir, cohort)} {extra_options} --output {tmp_path}/{cohort}"
        )
        assert_same_rows(
            collect_rows(spark.read.parquet(output_dir)),
            collect_rows(plan(spark, small_dir)),
        )
    smoke_options = "--smoke --layout counts --no-zygosity-words"
    smoke_dir = run(
        f"encode {build_cohort_options(small_dir, 'biobank')} {smoke_options} --output {tmp_path}/s"
    )
    assert spark.read.parquet(smoke_dir).groupBy().sum("occurrences").first()[0] == 10


def test_data_preparation_commands_match_plans(spark, run, small_dir, tmp_path):
    input_option = f"--input {small_dir}/stored_examples.parquet"
    for plan, command in (
        (
            extraction.extract_biobank_calls,
            f"extract --cohort biobank --input {small_dir}/biobank_variants.parquet",
        ),
        (
            model_inputs.select_features_wide,
            f"features {input_option} --features variants_2,variants_17,variants_Y",
        ),
        (
            model_inputs.bucket_vectors,
            f"features {input_option} --features all_not_x_y --form vectors --num-buckets 50000",
        ),
    ):
        output_dir = run(f"{command} --output {tmp_path}/{plan.__name__}")
        assert_same_rows(
            collect_rows(spark.read.parquet(output_dir)),
            collect_rows(plan(spark, small_dir)),
        )

    output_dir = run(f"split {input_option} --output {tmp_path}/split")
    shard_digits = [
        {
            row.shard % 10
            for row in read_records(spark, f"{output_dir}/split={name}").collect()
        }
        for name in SPLITS
    ]
    assert max(shard_digits[0]) < 8 <= min(shard_digits[1])


@pytest.mark.usefixtures("run")
def test_user_config_overrides_defaults(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    actual = {key: apply_default_config(spark).conf.get(key) for key in DEFAULT_CONFIG}
    assert actual == DEFAULT_CONFIG | {"spark.sql.files.maxPartitionBytes": "1g"}


def test_encode_accepts_sql_input_and_csv_metadata(spark, run, tmp_path):
    (tmp_path / "calls.sql").write_text(
        "SELECT 'me' AS who, 'chrX' AS contig, 5 AS start_pos, 6 AS end_pos, 'A' AS ref_bases, 'C' AS alt_bases,"
        " 1 AS alt_num, 1 AS first_allele, NULL AS second_allele"
    )
    (tmp_path / "people.csv").write_text(
        "name,population,super_population,gender\nme,FIN,EUR,m\n"
    )
    output_dir = run(
        f"encode --input {tmp_path}/calls.sql --call-columns sample_key=who --no-zygosity-words"
        f" --metadata csv:{tmp_path}/people.csv --metadata-columns sample_key=name --output {tmp_path}/out"
    )
    features = [("variants_X", [-740511242572613738])]
    assert spark.read.parquet(output_dir).collect() == [
        ("me", 9, "FIN", 3, "EUR", 0, "m", features)
    ]


def test_training_commands(spark, run, imported_model, small_dir, tmp_path):
    train_options = (
        f"--input {small_dir}/stored_examples.parquet --steps 2 --batch-size 0"
    )
    resumed_dir = run(
        f"resume --model {imported_model} {train_options} --job-dir {tmp_path}/resumed"
    )
    assert resumed_dir.startswith(f"{tmp_path}/resumed")
    assert (
        spark.read.json(
            run(
                f"tune {train_options} {SMALL_NETWORK_OPTIONS} --trials 2 --job-dir {tmp_path}/tuned"
            )
        ).count()
        == 2
    )
    logistic_options = (
        f"--eval-input {small_dir}/stored_examples.parquet --model logistic"
    )
    logistic_dir = run(
        f"train {train_options} {logistic_options} {ANCESTRY_OPTIONS} --job-dir {tmp_path}/logistic"
    )
    assert logistic_dir.startswith(f"{tmp_path}/logistic")
    (tmp_path / "STOP").touch()
    assert run(
        f"train-continuously {train_options} {SMALL_NETWORK_OPTIONS} --workers 1 --job-dir {tmp_path}"
    ) == str(tmp_path)


def test_commands_on_flat_calls_and_prediction_lines(spark, run, small_dir, tmp_path):
    input_option = f"--input {small_dir}/variant_calls.parquet"
    examples_path = f"{small_dir}/stored_examples.parquet"
    verdicts_df = spark.read.json(
        run(f"validate {input_option} --output {tmp_path}/v") + "/verdicts"
    )
    expected_df = cohort_checks.validate_flat_calls(spark, small_dir)
    assert_same_rows(
        collect_rows(verdicts_df.select(expected_df.columns)), collect_rows(expected_df)
    )
    assert (
        "calls"
        in spark.read.parquet(run(f"nest {input_option} --output {tmp_path}/n")).columns
    )
    metadata_options = f"--metadata {small_dir}/panel_samples.parquet --cohort panel"
    merged_df = read_records(
        spark,
        run(
            f"upsert {input_option} {metadata_options} --table {tmp_path}/t --start-from {examples_path}"
        ),
    )
    assert (
        merged_df.count()
        > spark.read.parquet(examples_path).select("sample_name").distinct().count()
    )
    predictions_path = f"{small_dir}/prediction_lines.parquet"
    loaded_dir = run(
        f"load-predictions --input {predictions_path} --output {tmp_path}/l"
    )
    assert (
        spark.read.parquet(loaded_dir).count()
        == spark.read.parquet(predictions_path).count()
    )


def test_train_and_predict_with_custom_field_names(spark, run, tmp_path):
    records_df = invented.frame(
        spark,
        invented.make_separable_records(60, features=("genes",)),
        schemas.RECORDS_SCHEMA,
    )
    renamed_df = records_df.select("sample_name", "super_population", "features").toDF(
        "donor", "kind", "features"
    )
    write_record_files(renamed_df, f"{tmp_path}/files", compress=False, bag_prefix="")
    input_options = f"--input '{tmp_path}/files/ex*' --id-field donor --no-gzip"
    task_options = "--features genes --target kind --num-classes 3"
    model_dir = run(
        f"train {input_options} {task_options} --model logistic --job-dir {tmp_path}/job"
    )
    rows = spark.read.json(
        run(f"predict {input_options} --model {model_dir} --output {tmp_path}/p")
    ).collect()
    predicted = {
        row.key: row.probabilities.index(max(row.probabilities)) for row in rows
    }
    assert predicted == {f"S{i}": i % 3 for i in range(60)}


def test_import_vcf_writes_extractable_sites_and_quarantines_malformed_lines(
    spark, run, tmp_path
):
    # The samples and the malformed line are synthetic test data.
    def build_vcf(sample_name: str, *lines: str) -> bytes:
        header = f"#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT {sample_name}"
        return (
            "\r\n".join(["##fileformat=VCFv4.2", header, *lines, ""])
            .replace(" ", "\t")
            .encode()
        )

    (tmp_path / "a.vcf").write_bytes(
        build_vcf(
            "ann", "chr1 6 . A C,G 9 PASS . GT 0|2", "chr1 x . A C 9 PASS . GT 1/1"
        )
    )
    (tmp_path / "b.vcf.gz").write_bytes(
        gzip.compress(build_vcf("bob", "2 11 . T <DEL> 9 . CIEND=0,1;END=40 DP:GT 7:1"))
    )
    import_dir = run(f"import-vcf --input '{tmp_path}/*.vcf*' --output {tmp_path}/out")
    calls_dir = run(
        f"extract --cohort biobank --input {import_dir}/table=sites --output {tmp_path}/calls"
    )
    assert sorted(spark.read.parquet(calls_dir).collect()) == [
        ("ann", "chr1", 5, 6, "A", "G", 2, 0, 2),
        ("bob", "2", 10, 40, "T", "<DEL>", 1, 1, None),
    ]
    (quarantined_row,) = spark.read.parquet(f"{import_dir}/table=quarantine").collect()
    assert quarantined_row.vcf_line == "chr1 x . A C 9 PASS . GT 1/1\r".replace(
        " ", "\t"
    )

"""Tests for reports, using small synthetic cohorts with hand-computed expected values."""

import json
from math import comb

import pytest

from genofeat.plans import cohort_checks, populations, results
from tests import invented
from tests.compare import assert_same_rows, collect_rows

HET = [0, 1]
HOM = [1, 1]
ANCESTRIES = ["AFR", "AMR", "EAS", "EUR", "SAS"]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a plan on the given tables and compares its optionally filtered rows with tuples."""

    def assert_plan_output(
        plan, tables: dict, expected: list[tuple], where: str = "true"
    ) -> None:
        df = plan(spark, invented.write_data_dir(tmp_path, tables)).filter(where)
        assert_same_rows(
            collect_rows(df),
            [dict(zip(df.columns, row, strict=True)) for row in expected],
        )

    return assert_plan_output


def make_variant_site(
    start: int, genotypes: dict, contig: str = "1", length: int = 1, **call_fields
) -> dict:
    calls = [
        {"call_set_name": name, "genotype": genotype} | call_fields
        for name, genotype in genotypes.items()
    ]
    locus = {"reference_name": contig, "start_pos": start, "end_pos": start + length}
    return locus | {"reference_bases": "A", "alternate_bases": ["G"], "calls": calls}


def panel(column: str, values: dict) -> list[dict]:
    return [
        {"row_id": i, "sample_id": name, column: value}
        for i, (name, value) in enumerate(values.items())
    ]


def lines(*predictions: tuple[str, str, str, float]) -> list[dict]:
    """Build prediction lines from (job, sample, predicted class, probability) tuples."""
    return [
        {"line_id": line_id, "job_name": job, "written_at": invented.BASE_TIMESTAMP}
        | {
            "json_line": json.dumps(
                {
                    "key": name,
                    "probabilities": [(label == pred) * prob for label in ANCESTRIES],
                }
            )
        }
        for line_id, (job, name, pred, prob) in enumerate(predictions)
    ]


def test_hardy_weinberg_excludes_no_calls_and_flags_only_miscalled_variant(check):
    sample_names = [f"p{i}" for i in range(30)]
    sites = [
        make_variant_site(1, dict.fromkeys(sample_names, HET)),
        make_variant_site(2, {"p0": HET}),
        make_variant_site(3, {"p0": HOM}),
        make_variant_site(
            4, {"p0": HOM, "p1": [-1, -1], "p2": [-1, 1], "p3": [1], "p4": [0, 0]}
        ),
    ]
    # Of the comb(60, 30) ways to assign 30 alternate alleles to 60 chromosomes, 2**30 make every sample
    # heterozygous and comb(30, 15) make none heterozygous; every other outcome is more likely.
    # With two alternate alleles among n samples, both fall in the same sample with probability 1 / (2n - 1).
    expected = [
        ("1_1_2_A_G", "EUR", 0, 30, 0, 0, -1.0, (2**30 + comb(30, 15)) / comb(60, 30)),
        ("1_2_3_A_G", "EUR", 29, 1, 0, 0, -1 / 59, 1.0),
        ("1_3_4_A_G", "EUR", 29, 0, 1, 0, 1.0, 1 / 59),
        ("1_4_5_A_G", "EUR", 26, 0, 1, 3, 1.0, 1 / 53),
    ]
    tables = {
        "panel_variants": sites,
        "panel_samples": panel("super_population", dict.fromkeys(sample_names, "EUR")),
    }
    check(populations.hardy_weinberg_check, tables, expected)


def test_population_distances(check):
    sites = [
        make_variant_site(1, {"a": HOM, "b": HOM}),
        make_variant_site(2, dict.fromkeys("abcd", HET)),
    ]
    samples = panel("population", {"a": "CEU", "b": "CEU", "c": "YRI", "d": "YRI"})
    # The fixed difference adds 1 to both the Fst numerator and denominator.
    # The shared variant adds 0 - 2 * 0.25 / 3 to the numerator and 0.5 to the denominator.
    expected = [("CEU", "YRI", 2, 2, 2, (1 - 1 / 6) / 1.5)]
    check(
        populations.population_distances,
        {"panel_variants": sites, "panel_samples": samples},
        expected,
    )


def test_reported_sex(check):
    sites = [
        make_variant_site(1, {"a": [1], "c": [1]}, "Y"),
        make_variant_site(1, {"a": [1], "b": HET, "c": HET}, "X"),
    ]
    tables = {
        "panel_variants": sites,
        "panel_samples": panel("gender", {"a": "female", "b": "F", "c": "male"}),
    }
    expected = [
        ("a", 1, 0, 0, 1, True),
        ("b", 0, 1, 1, 1, False),
        ("c", 1, 1, -1, 0, False),
    ]
    check(cohort_checks.reported_sex_check, tables, expected)


def test_calibration(check):
    predictions = lines(
        ("j", "a", "AFR", 0.3),
        ("j", "a", "EUR", 1),
        ("j", "b", "AFR", 0.9),
        ("j", "c", "EUR", 0.55),
    )
    tables = {
        "prediction_lines": predictions,
        "panel_samples": panel("super_population", dict.fromkeys("abc", "EUR")),
    }
    check(
        results.prediction_calibration,
        tables,
        [("j", 9, 2, 1, 0.95, 0.5), ("j", 5, 1, 1, 0.55, 1.0)],
    )


def test_suspect_labels(check):
    first_job = [("j", name, "AFR", 0.8) for name in "abc"]
    predictions = lines(*first_job, ("k", "a", "AFR", 0.6), ("k", "b", "EAS", 0.9))
    tables = {
        "prediction_lines": predictions,
        "panel_samples": panel("super_population", dict.fromkeys("abc", "EUR")),
    }
    check(results.suspect_labels, tables, [("a", "EUR", "AFR", 2, 0.7)])


def test_confusion_matrix(check):
    regions = enumerate(
        {"a": "Africa", "b": "Africa", "c": "Africa", "d": "Oceania"}.items()
    )
    tables = {
        "prediction_lines": lines(
            *(("j", name, "SAS" if name == "c" else "AFR", 1) for name in "abcd")
        ),
        "diversity_samples": [
            {"row_id": i, "id_from_vcf": name, "geo_region": region}
            for i, (name, region) in regions
        ],
    }
    expected = [("j", "AFR", "AFR", 2, 2 / 3), ("j", "AFR", "SAS", 1, 1 / 3)]
    check(results.confusion_matrix, tables, expected, where="n_samples > 0")


def test_call_rates_with_long_and_overlapping_reference_blocks(check):
    block_end = 10**9
    biobank = [
        *[make_variant_site(0, {"a": [0, 0], "b": [0, 0]}, "chr1", length=block_end)]
        * 2,
        make_variant_site(5, {"a": HET}, "chr1"),
        make_variant_site(5, {"b": HET, "c": HET}, "chr1", filters=["LowQual"]),
        make_variant_site(block_end, {"d": HOM}, "chr1", length=0),
    ]
    tables = {
        "panel_variants": [
            make_variant_site(start, {})
            for start in (5, 5, 6, block_end - 1, block_end)
        ],
        "biobank_variants": biobank,
    }
    expected = [
        ("1", 5, 1, 1, 1, 1, 0.5),
        ("1", 6, 0, 2, 0, 2, 0.5),
        ("1", block_end - 1, 0, 2, 0, 2, 0.5),
    ]
    check(
        cohort_checks.site_call_rates,
        tables,
        [*expected, ("1", block_end, 0, 0, 0, 4, 0.0)],
    )

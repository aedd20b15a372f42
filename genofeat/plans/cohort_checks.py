"""Data quality checks on calls, metadata and cohorts, to review before encoding or relying on predictions."""

from pyspark.sql import DataFrame, SparkSession

from genofeat.cohorts import BIOBANK, BIOBANK, COHORTS, DIVERSITY, PANEL, VOLUNTEER
from genofeat.functions.words import AUTOSOME_FEATURES
from genofeat.jobs.validate import validate
from genofeat.operators import call_quality, cohort_comparison, metadata
from genofeat.operators.call_rates import compute_call_rates
from genofeat.operators.extract import get_extraction_outcomes
from genofeat.plans.sql_views import with_view_ctes
from genofeat.runtime import work_folder
from genofeat.sources.data_folder import DataFolder

SCORED_COHORTS = (VOLUNTEER, BIOBANK, DIVERSITY)


def validate_flat_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid flat calls separately, and count validation results per sequencing run."""
    return validate(
        DataFolder(spark, data_dir).table("variant_calls"),
        work_folder(spark, "validated"),
    ).rows


VALIDATE_FLAT_CALLS_SQL = """
    SELECT run_id,
           CASE WHEN coalesce(sample_key, '') = '' THEN 'no_sample'
                WHEN coalesce(contig, '') = '' THEN 'no_contig'
                WHEN start_pos < 0 OR end_pos <= start_pos THEN 'bad_position'
                WHEN coalesce(ref_bases, '') = '' OR coalesce(alt_bases, '') = '' THEN 'no_bases'
                WHEN alt_num < 1 THEN 'bad_alt_num'
                WHEN coalesce(first_allele, second_allele) IS NULL THEN 'no_genotype'
                ELSE 'ok' END AS verdict,
           count(*) AS n_rows
    FROM variant_calls GROUP BY ALL
"""


def call_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (call, alternate allele) pairs removed by each extraction rule, per cohort."""
    data = DataFolder(spark, data_dir)
    outcomes = data.by_cohort(
        lambda cohort: get_extraction_outcomes(
            data.table(cohort.variants_table), cohort
        )
    )
    return cohort_comparison.count_filter_outcomes(outcomes)


CALL_FILTER_FUNNEL_SQL = with_view_ctes("""
    SELECT cohort, outcome, count(*) AS n_pairs, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
    FROM (SELECT cohort, CASE WHEN NOT named THEN 'not_carried' WHEN NOT complete THEN 'no_call'
                              WHEN NOT trusted THEN 'low_quality'
                              WHEN alt_num IN (first_allele, second_allele) THEN 'encoded'
                              ELSE 'no_word' END AS outcome FROM call_pairs)
    GROUP BY cohort, outcome
""")


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sample, flagging missing metadata, missing calls and conflicting metadata."""
    data = DataFolder(spark, data_dir)
    return data.by_cohort(
        lambda cohort: metadata.coverage(
            data.table(cohort.variants_table), data.table(cohort.samples_table), cohort
        )
    )


METADATA_COVERAGE_SQL = with_view_ctes("""
    SELECT cohort, coalesce(sample_key, 'None') AS sample_name, count(*) - count(version) AS n_calls,
           count(version) AS metadata_rows, count(DISTINCT version) AS metadata_versions,
           CASE WHEN count(version) = 0 THEN 'no_metadata' WHEN n_calls = 0 THEN 'no_calls'
                WHEN metadata_versions > 1 THEN 'conflicting' ELSE 'ok' END AS status
    FROM (SELECT cohort, sample_key, [sample_key, narrow, broad, sex, further] AS version FROM metadata_rows
          UNION ALL SELECT 'panel', unnest(calls).call_set_name, NULL FROM panel_variants
          UNION ALL SELECT 'volunteer', unnest(calls).call_set_name, NULL FROM volunteer_variants
          UNION ALL SELECT 'biobank', unnest(calls).call_set_name, NULL FROM biobank_variants
          UNION ALL SELECT 'diversity', unnest(calls).call_set_name, NULL FROM diversity_variants)
    GROUP BY cohort, sample_name
""")


def sample_call_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sample quality metrics from the flat calls to help identify failed or outlier samples."""
    return call_quality.profile_samples(
        DataFolder(spark, data_dir).table("variant_calls")
    )


SAMPLE_CALL_QUALITY_SQL = with_view_ctes("""
    SELECT sample_name, count(*) AS n_rows,
           count(*) FILTER (first_allele < 0 OR second_allele < 0) AS no_call_rows,
           count(*) FILTER (copies = 2) AS hom_rows, count(*) FILTER (copies = 1) AS het_rows,
           count(DISTINCT word) FILTER (copies > 0) AS distinct_variants,
           count(*) FILTER (change IN ('A>G', 'G>A', 'C>T', 'T>C'))
               / nullif(count(*) FILTER (regexp_full_match(change, '[AG]>[CT]|[CT]>[AG]')), 0) AS ti_tv
    FROM (SELECT *, if(copies > 0, ref_bases || '>' || alt_bases, NULL) AS change FROM flat_spellings)
    GROUP BY sample_name
""")


def replicate_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's concordance with the consensus variants of samples sequenced more than once."""
    return call_quality.compute_replicate_concordance(
        DataFolder(spark, data_dir).table("variant_calls")
    )


REPLICATE_CONCORDANCE_SQL = with_view_ctes("""
    SELECT sample_key, run_id, n_replicates, count(*) FILTER (usual) AS matched, count(*) - matched AS extra,
           n_usual - matched AS missed, matched / (matched + extra + missed) AS concordance
    FROM (SELECT *, count(DISTINCT word) FILTER (usual) OVER (PARTITION BY sample_key) AS n_usual
          FROM (SELECT *, count(DISTINCT run_id) OVER (PARTITION BY sample_key) AS n_replicates,
                       2 * count(*) OVER (PARTITION BY sample_key, word) > n_replicates AS usual
                FROM (SELECT DISTINCT sample_key, run_id, word FROM flat_words WHERE sample_key <> '')))
    WHERE n_replicates > 1 GROUP BY sample_key, run_id, n_replicates, n_usual
""")


def reported_sex_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training samples whose X and Y calls contradict their recorded gender code (likely sample swaps)."""
    data = DataFolder(spark, data_dir)
    return call_quality.check_sex(data.calls(PANEL), data.labels(PANEL))


REPORTED_SEX_CHECK_SQL = with_view_ctes("""
    SELECT sample_key, y_variants, x_het_variants,
           CASE sign(x_het_variants - y_variants) WHEN -1 THEN 0 WHEN 1 THEN 1 ELSE -1 END::bigint
               AS inferred_gender,
           coalesce(gender, -1) AS recorded_gender, inferred_gender + recorded_gender = 1 AS mismatch
    FROM (SELECT sample_key, count(DISTINCT word) FILTER (copies > 0 AND normal_contig = 'Y') AS y_variants,
                 count(DISTINCT word) FILTER (copies = 1 AND normal_contig = 'X'
                                              AND first_allele >= 0 AND second_allele >= 0) AS x_het_variants
          FROM cohort_spellings WHERE cohort = 'panel' AND sample_key IS NOT NULL GROUP BY ALL)
    LEFT JOIN sample_labels ON sample_name = sample_key AND cohort = 'panel'
""")


def cohort_variant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the variants in each combination of the four cohorts."""
    data = DataFolder(spark, data_dir)
    calls = data.by_cohort(data.calls)
    return cohort_comparison.compute_variant_overlap(calls, list(COHORTS))


COHORT_VARIANT_OVERLAP_SQL = with_view_ctes("""
    SELECT 'panel' IN cohorts AS in_panel, 'volunteer' IN cohorts AS in_volunteer,
           'biobank' IN cohorts AS in_biobank, 'diversity' IN cohorts AS in_diversity, count(*) AS n_variants
    FROM (SELECT list(DISTINCT cohort) AS cohorts FROM cohort_words GROUP BY word) GROUP BY ALL
""")


def training_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sample to be scored, compute the fraction of its autosomal variants seen in the training cohort."""
    data = DataFolder(spark, data_dir)
    calls = data.by_cohort(data.calls, SCORED_COHORTS)
    return cohort_comparison.compute_training_coverage(
        calls, data.calls(PANEL), AUTOSOME_FEATURES
    )


TRAINING_SITE_COVERAGE_SQL = with_view_ctes("""
    SELECT cohort, sample_name, count(DISTINCT word) AS n_variants,
           count(DISTINCT word) FILTER (known) AS known_variants, known_variants / n_variants AS coverage
    FROM (SELECT *, bool_or(cohort = 'panel') OVER (PARTITION BY word) AS known FROM cohort_words WHERE autosomal)
    WHERE cohort <> 'panel' GROUP BY cohort, sample_name
""")


def batch_effect_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants that are common in a cohort but rare in the training cohort, or vice versa."""
    data = DataFolder(spark, data_dir)
    calls = data.by_cohort(data.calls)
    return cohort_comparison.detect_batch_effects(
        calls, PANEL.name, [cohort.name for cohort in SCORED_COHORTS]
    )


BATCH_EFFECT_VARIANTS_SQL = with_view_ctes("""
    WITH carriers AS (SELECT cohort, word, count(DISTINCT sample_name) AS n FROM cohort_words GROUP BY ALL),
         sizes AS (SELECT cohort, count(DISTINCT sample_name) AS size FROM cohort_words GROUP BY ALL)
    SELECT cohort, word, own AS cohort_carriers, panel AS panel_carriers,
           own / own_size AS cohort_share, panel / panel_size AS panel_share
    FROM (SELECT cohort, word, coalesce(n, 0) AS own, panel, coalesce(size, 1) AS own_size,
                 coalesce((SELECT size FROM sizes WHERE cohort = 'panel'), 1) AS panel_size
          FROM (SELECT word, max(if(cohort = 'panel', n, 0)) AS panel,
                       unnest(['volunteer', 'biobank', 'diversity']) AS other FROM carriers GROUP BY word)
               AS words(word, panel, cohort)
          LEFT JOIN carriers USING (cohort, word) LEFT JOIN sizes USING (cohort))
    WHERE (5 * own >= own_size AND own * panel_size >= 10 * panel * own_size)
       OR (5 * panel >= panel_size AND panel * own_size >= 10 * own * panel_size)
""")


def site_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the biobank samples with variant, reference, failed or missing calls at each training position."""
    data = DataFolder(spark, data_dir)
    return compute_call_rates(
        data.table(PANEL.variants_table), data.table(BIOBANK.variants_table)
    )


SITE_CALL_RATES_SQL = r"""
    WITH sites AS (
            SELECT *, if(reference_name IN ('chrM', 'chrMT', 'M'), 'MT',
                         regexp_replace(reference_name, '^chr([1-9]|1[0-9]|2[0-2]|X|Y)$', '\1')) AS contig
            FROM (SELECT *, true AS in_panel FROM panel_variants UNION ALL BY NAME SELECT * FROM biobank_variants)
            WHERE reference_name IS NOT NULL),
        positions AS (SELECT DISTINCT contig, start_pos FROM sites WHERE in_panel),
        calls AS (
            SELECT contig, start_pos, end_pos, c.call_set_name AS name,
                   CASE WHEN len(list_filter(c.filters, lambda f: f NOT IN ('PASS', '.'))) > 0 THEN 1
                        WHEN len(list_filter(c.genotype, lambda g: g >= 0)) = nullif(len(c.genotype), 0)
                            THEN if(list_max(c.genotype) > 0, 3, 2)
                        ELSE 1 END AS state
            FROM (SELECT *, unnest(calls) AS c FROM sites WHERE in_panel IS NULL) WHERE name IS NOT NULL),
        states AS (
            SELECT p.contig, p.start_pos, name, max(state) AS state FROM positions p LEFT JOIN calls c
                ON c.contig = p.contig AND c.start_pos <= p.start_pos AND p.start_pos < c.end_pos GROUP BY ALL)
    SELECT contig, start_pos, count(*) FILTER (state = 3) AS n_variant, count(*) FILTER (state = 2) AS n_reference,
           count(*) FILTER (state = 1) AS n_failed, n_samples - count(state) AS n_uncovered,
           (n_variant + n_reference) / nullif(n_samples, 0) AS call_rate
    FROM (SELECT *, (SELECT count(DISTINCT name) FROM calls) AS n_samples FROM states)
    GROUP BY contig, start_pos, n_samples
"""

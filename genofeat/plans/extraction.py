"""Plans that normalise each cohort's variants and metadata to a common flat schema."""

from pyspark.sql import DataFrame, SparkSession

from genofeat.cohorts import BIOBANK, DIVERSITY, PANEL, VOLUNTEER, Cohort
from genofeat.functions import genotypes
from genofeat.jobs.import_vcf import import_vcf
from genofeat.jobs.nest import nest
from genofeat.operators.extract import extract_calls, restrict_to_known_sites
from genofeat.operators.metadata import get_sample_labels, remap_regions
from genofeat.plans.sql_views import with_view_ctes
from genofeat.runtime import repartition_if_small, work_folder
from genofeat.sources.data_folder import DataFolder


def _extract_cohort_calls(
    spark: SparkSession, data_dir: str, cohort: Cohort
) -> DataFrame:
    return extract_calls(
        DataFolder(spark, data_dir).table(cohort.variants_table), cohort
    )


def extract_panel_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the training cohort's calls, one row per sample and alternate allele in its genotype."""
    return _extract_cohort_calls(spark, data_dir, PANEL)


EXTRACT_PANEL_CALLS_SQL = with_view_ctes(
    "SELECT * EXCLUDE (cohort) FROM cohort_calls WHERE cohort = 'panel'"
)


def extract_panel_snp_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the training cohort's single-nucleotide variant calls, excluding ambiguous bases."""
    return extract_panel_calls(spark, data_dir).filter(genotypes.is_snv())


EXTRACT_PANEL_SNP_CALLS_SQL = with_view_ctes("""
    SELECT * EXCLUDE (cohort) FROM cohort_calls
    WHERE cohort = 'panel' AND regexp_full_match(ref_bases, '[ACGT]') AND regexp_full_match(alt_bases, '[ACGT]')
""")


def extract_volunteer_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the volunteer cohort's fully called genotypes with high-quality alleles."""
    return _extract_cohort_calls(spark, data_dir, VOLUNTEER)


EXTRACT_VOLUNTEER_CALLS_SQL = with_view_ctes(
    "SELECT * EXCLUDE (cohort) FROM cohort_calls WHERE cohort = 'volunteer'"
)


def extract_biobank_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the biobank cohort's fully called genotypes that have no failed filters."""
    return _extract_cohort_calls(spark, data_dir, BIOBANK)


EXTRACT_BIOBANK_CALLS_SQL = with_view_ctes(
    "SELECT * EXCLUDE (cohort) FROM cohort_calls WHERE cohort = 'biobank'"
)


def extract_diversity_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the validation cohort's calls that have a reliable filter level."""
    return _extract_cohort_calls(spark, data_dir, DIVERSITY)


EXTRACT_DIVERSITY_CALLS_SQL = with_view_ctes(
    "SELECT * EXCLUDE (cohort) FROM cohort_calls WHERE cohort = 'diversity'"
)


def extract_known_site_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the volunteer calls that match a training cohort variant, with the number of matches."""
    panel_sites = DataFolder(spark, data_dir).table(PANEL.variants_table)
    return restrict_to_known_sites(
        extract_volunteer_calls(spark, data_dir), panel_sites
    )


EXTRACT_KNOWN_SITE_CALLS_SQL = with_view_ctes("""
    SELECT * EXCLUDE (cohort) FROM cohort_calls
    JOIN (SELECT *, count(*) AS panel_matches
          FROM (SELECT 'chr' || reference_name AS contig, start_pos, end_pos, reference_bases AS ref_bases,
                       unnest(alternate_bases) AS alt_bases FROM panel_variants)
          GROUP BY ALL) USING (contig, start_pos, end_pos, ref_bases, alt_bases)
    WHERE cohort = 'volunteer'
""")


def nest_calls_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat calls as a nested table with one row per sequencing run and variant."""
    return nest(
        DataFolder(spark, data_dir).table("variant_calls"),
        work_folder(spark, "nested-sites"),
    ).rows


NEST_CALLS_BY_SITE_SQL = with_view_ctes("""
    SELECT run_id, normal_contig AS reference_name, start_pos, end_pos, ref_bases AS reference_bases,
           [alt_bases] AS alternate_bases,
           list({'call_set_name': sample_name, 'genotype': genotype} ORDER BY sample_name, genotype) AS calls
    FROM (SELECT *, [CASE WHEN a = alt_num THEN 1 WHEN a < 0 THEN -1 ELSE 0 END::bigint
                     FOR a IN [first_allele, second_allele] IF a IS NOT NULL] AS genotype FROM flat_words)
    GROUP BY ALL
""")


def sample_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current labels of every sample in the four cohorts, as both codes and strings."""
    data = DataFolder(spark, data_dir)
    return data.by_cohort(data.labels)


SAMPLE_METADATA_SQL = with_view_ctes("SELECT * FROM sample_labels")


def remap_diversity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the validation samples' regions to training ancestry labels, dropping samples from unmapped regions."""
    return get_sample_labels(
        remap_regions(DataFolder(spark, data_dir).metadata(DIVERSITY))
    )


REMAP_DIVERSITY_LABELS_SQL = with_view_ctes("SELECT * FROM remapped_labels")


def import_vcf_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import valid VCF lines into the nested sites schema and quarantine the invalid ones."""
    lines = repartition_if_small(
        DataFolder(spark, data_dir).table("vcf_lines"), "line_id"
    )
    return import_vcf(lines, work_folder(spark, "vcf")).rows


IMPORT_VCF_SITES_SQL = """
    WITH lines AS (
            SELECT line_id, file_id, if(ends_with(vcf_line, chr(13)), vcf_line[:-2], vcf_line) AS line,
                   string_split(line, chr(9)) AS f FROM vcf_lines),
        headers AS (SELECT file_id, arg_min(f, line_id) AS h FROM lines WHERE starts_with(line, '#CHROM') GROUP BY ALL),
        parsed AS (
            SELECT *, list_filter(string_split(f[8], ';'), lambda e: starts_with(e, 'END='))[1][5:] AS stated_end,
                   list_transform(f[10:], lambda s: coalesce(string_split_regex(
                       string_split(s, ':')[list_position(string_split(f[9], ':'), 'GT')], '[/|]'), [])) AS genotypes
            FROM lines JOIN headers USING (file_id)
            WHERE NOT starts_with(line, '#') AND len(f) >= 8 AND len(f) = len(h))
    SELECT line_id, file_id, f[1] AS reference_name, try_cast(f[2] AS bigint) - 1 AS start_pos,
           coalesce(try_cast(stated_end AS bigint), start_pos + length(f[4])) AS end_pos, f[4] AS reference_bases,
           if(f[5] = '.', [], string_split(f[5], ',')) AS alternate_bases,
           list_transform(genotypes, lambda g, n: {
               'call_set_name': h[9 + n],
               'genotype': list_transform(g, lambda a: if(a = '.', -1, try_cast(a AS bigint))),
               'filters': string_split(f[7], ';')}) AS calls
    FROM parsed
    WHERE len(list_filter([f[2], stated_end] || list_filter(flatten(genotypes), lambda a: a <> '.'),
                          lambda n: NOT regexp_full_match(n, '[0-9]{1,18}'))) = 0
"""

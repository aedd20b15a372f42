"""Supervised and unsupervised population structure analyses of the training cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genofeat.cohorts import PANEL
from genofeat.functions.labels import ANCESTRIES, POPULATIONS
from genofeat.functions.probabilities import split_into_class_columns
from genofeat.learning.admixture import estimate_admixture
from genofeat.learning.clusters import cluster_records
from genofeat.learning.components import compute_principal_axes
from genofeat.learning.markers import marker_panel, with_presence_vector
from genofeat.operators.equilibrium import run_hardy_weinberg_tests
from genofeat.operators.frequencies import AlleleCounts, count_alleles
from genofeat.operators.metadata import get_sample_labels
from genofeat.plans.sql_views import with_view_ctes
from genofeat.sources.data_folder import DataFolder

COMPONENTS = ("pc1", "pc2", "pc3", "pc4")


def _count_alleles_by_ancestry(data: DataFolder) -> AlleleCounts:
    return count_alleles(
        data.calls(PANEL),
        get_sample_labels(data.metadata(PANEL)),
        "super_population",
        ANCESTRIES,
    )


def allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the allele frequency of each autosomal variant in each of the five ancestries."""
    return _count_alleles_by_ancestry(DataFolder(spark, data_dir)).frequencies()


ALLELE_FREQUENCIES_SQL = with_view_ctes("SELECT * FROM ancestry_frequencies")


def hardy_weinberg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Hardy-Weinberg exact test on each variant. A very small p-value suggests genotyping errors."""
    data = DataFolder(spark, data_dir)
    labels_df = get_sample_labels(data.metadata(PANEL))
    return run_hardy_weinberg_tests(
        data.table(PANEL.variants_table), labels_df, "super_population", ANCESTRIES
    )


HARDY_WEINBERG_CHECK_SQL = with_view_ctes("""
    WITH doses AS (
            SELECT sample_key, broad AS super_population, word, autosomal, max(copies) FILTER (diploid) AS dose
            FROM panel_pairs JOIN current_metadata USING (cohort, sample_key)
            WHERE broad IN (SELECT name FROM ancestries) GROUP BY ALL),
        sizes AS (SELECT super_population, count(DISTINCT sample_key) AS n_members FROM doses GROUP BY ALL),
        counts AS (
            SELECT word, super_population, n_members - count(*) AS no_copy, count(*) FILTER (dose = 1) AS one_copy,
                   count(*) FILTER (dose = 2) AS two_copies, count(*) FILTER (dose IS NULL) AS uncalled,
                   one_copy + 2 * no_copy AS a, one_copy + 2 * two_copies AS b
            FROM doses JOIN sizes USING (super_population)
            WHERE autosomal AND dose IS DISTINCT FROM 0 GROUP BY word, super_population, n_members),
        chances AS (
            SELECT *, list_transform(range(a % 2, least(a, b) + 1, 2), lambda h:
                          h * ln(2) - lgamma(h + 1) - lgamma((a - h) / 2 + 1) - lgamma((b - h) / 2 + 1)) AS logs,
                   list_max(logs) AS top, logs[one_copy // 2 + 1] AS own
            FROM counts)
    SELECT word, super_population, no_copy, one_copy, two_copies, uncalled,
           1 - one_copy * (a + b) / nullif(a * b, 0) AS het_deficit,
           list_sum(list_transform(logs, lambda l: if(l <= own + 1e-7, exp(l - top), 0)))
               / list_sum(list_transform(logs, lambda l: exp(l - top))) AS p_value
    FROM chances
""")


def informative_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 variants that best distinguish each ancestry from the other four."""
    return _count_alleles_by_ancestry(DataFolder(spark, data_dir)).informative_markers(
        per_group=50
    )


INFORMATIVE_MARKERS_SQL = with_view_ctes("""
    SELECT super_population,
           row_number() OVER (PARTITION BY super_population
                              ORDER BY allele_count * n_others - elsewhere * n_members DESC, word)::int
               AS marker_rank,
           word, frequency AS frequency_inside, elsewhere / (2 * n_others) AS frequency_outside
    FROM (SELECT *, sum(allele_count) OVER (PARTITION BY word) - allele_count AS elsewhere,
                 greatest((SELECT count(*) FROM ancestry_members) - n_members, 1) AS n_others
          FROM ancestry_frequencies)
    QUALIFY marker_rank <= 50
""")


def population_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise genetic distance (Fst), which shows which populations a classifier can separate."""
    data = DataFolder(spark, data_dir)
    return count_alleles(
        data.calls(PANEL), data.labels(PANEL), "population", POPULATIONS
    ).distances()


POPULATION_DISTANCES_SQL = with_view_ctes("""
    WITH members AS (
            SELECT sample_key, population_string AS name, 2 * count(*) OVER (PARTITION BY population) AS m
            FROM panel_members JOIN sample_labels ON sample_name = sample_key
            WHERE cohort = 'panel' AND population >= 0),
         sizes AS (SELECT DISTINCT name, m FROM members),
         shares AS (
            SELECT name, word, sum(dose) / m AS p FROM panel_doses JOIN members USING (sample_key)
            GROUP BY name, word, m),
         terms AS (
            SELECT population_a, population_b, ma, mb, word,
                   coalesce(sum(p) FILTER (name = population_a), 0) AS pa,
                   coalesce(sum(p) FILTER (name = population_b), 0) AS pb
            FROM (SELECT a.name AS population_a, b.name AS population_b, a.m AS ma, b.m AS mb,
                         unnest([a.name, b.name]) AS name FROM sizes a JOIN sizes b ON a.name < b.name)
            LEFT JOIN shares USING (name) GROUP BY ALL)
    SELECT population_a, population_b, ma // 2 AS members_a, mb // 2 AS members_b, count(word) AS n_variants,
           sum((pa - pb) ** 2 - pa * (1 - pa) / (ma - 1) - pb * (1 - pb) / (mb - 1))
               / nullif(sum(pa * (1 - pb) + pb * (1 - pa)), 0) AS fst
    FROM terms GROUP BY ALL
""")


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all stored records onto the training cohort's top four PCs, the usual ancestry covariates."""
    records_df = DataFolder(spark, data_dir).records()
    with marker_panel(records_df.filter(col("cohort") == PANEL.name)) as panel:
        axes = compute_principal_axes(panel, len(COMPONENTS))
    projected_df = axes.project(with_presence_vector(records_df), "coordinates")
    return projected_df.select(
        "record_id",
        "cohort",
        "sample_name",
        *split_into_class_columns(col("coordinates"), COMPONENTS)
    )


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training records to five unsupervised clusters, keeping their labels for comparison."""
    clustered_df = cluster_records(DataFolder(spark, data_dir).records(PANEL), k=5)
    label_col = col("super_population").alias("label")
    return clustered_df.select(
        "record_id", "sample_name", label_col, "cluster_num", "squared_distance"
    )


def admixture_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored record's admixture proportions across the five ancestries."""
    records_df = DataFolder(spark, data_dir).records()
    admixture_df = estimate_admixture(
        records_df, records_df.filter(col("cohort") == PANEL.name), len(ANCESTRIES)
    )
    return admixture_df.select(
        "record_id", "sample_name", *split_into_class_columns(col("shares"))
    )

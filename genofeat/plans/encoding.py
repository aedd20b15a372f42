"""Plans that encode calls as records, and update, export and import encoded records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sort_array, transform

from genofeat import schemas
from genofeat.cohorts import BIOBANK, DIVERSITY, PANEL, VOLUNTEER, Cohort
from genofeat.functions import genotypes
from genofeat.functions.words import DEFAULT_BIN_SIZE
from genofeat.jobs import upsert
from genofeat.jobs.encode import encode, preview_encoding
from genofeat.jobs.revise import revise_records
from genofeat.operators.encode import (
    PLAIN_WORDS,
    WITH_ZYGOSITY,
    Encoding,
    list_words,
    vocabulary,
)
from genofeat.operators.extract import extract_calls, restrict_to_known_sites
from genofeat.operators.metadata import remap_regions
from genofeat.operators.relational import union_all
from genofeat.plans.sql_views import with_view_ctes
from genofeat.runtime import estimate_shuffle_partitions, run_concurrently, work_folder
from genofeat.sources.data_folder import DataFolder
from genofeat.sources.records import RecordSink


def _create_sink(spark: SparkSession, file_format: str = "parquet") -> RecordSink:
    return RecordSink(work_folder(spark, "records"), file_format)


def _encode_cohort(
    spark: SparkSession, data_dir: str, cohort: Cohort, encoding: Encoding
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    calls = data.calls(cohort)
    return encode(
        calls,
        data.metadata(cohort),
        _create_sink(spark),
        encoding,
        partitions=estimate_shuffle_partitions(calls),
    ).rows


def _encode_flat_calls(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    calls = data.table("variant_calls")
    samples = data.table(PANEL.samples_table)
    return encode(
        calls,
        samples,
        _create_sink(spark),
        layout=layout,
        metadata_columns=PANEL.metadata_columns,
    ).rows


def encode_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training cohort as one labelled record per sample, with a bag of plain words per contig."""
    return _encode_cohort(spark, data_dir, PANEL, PLAIN_WORDS)


def encode_diversity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the validation cohort with the training cohort's encoding, keeping its own labels."""
    return _encode_cohort(spark, data_dir, DIVERSITY, PLAIN_WORDS)


def encode_volunteer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the volunteer cohort with both plain and zygosity words."""
    return _encode_cohort(spark, data_dir, VOLUNTEER, WITH_ZYGOSITY)


def encode_biobank_binned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the biobank cohort with zygosity words and one feature per 1 Mb bin."""
    return _encode_cohort(spark, data_dir, BIOBANK, Encoding(bin_size=DEFAULT_BIN_SIZE))


def encode_known_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the volunteer cohort using only variants in the training cohort, to reduce platform effects."""
    data = DataFolder(spark, data_dir)
    calls = restrict_to_known_sites(
        data.calls(VOLUNTEER), data.table(PANEL.variants_table)
    )
    return encode(
        calls, data.metadata(VOLUNTEER), _create_sink(spark), PLAIN_WORDS
    ).rows


def encode_panel_snps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training cohort's single-nucleotide variants with one feature per 100 kb bin."""
    data = DataFolder(spark, data_dir)
    calls = data.calls(PANEL).filter(genotypes.is_snv())
    encoding = Encoding(bin_size=100_000)
    return encode(
        calls,
        data.metadata(PANEL),
        _create_sink(spark),
        encoding,
        partitions=estimate_shuffle_partitions(calls),
    ).rows


def encode_flat_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flat calls as one labelled row per sample and contig, to handle a very large control sample."""
    return _encode_flat_calls(spark, data_dir, "bags")


def encode_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flat calls as labelled counts per word id, a layout with no per-sample size limit."""
    return _encode_flat_calls(spark, data_dir, "counts")


def encode_smoke_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test the encoder end to end on ten calls each from the panel and volunteer cohorts."""
    data = DataFolder(spark, data_dir)

    def preview_cohort(cohort: Cohort) -> DataFrame:
        calls = extract_calls(data.table(cohort.variants_table), cohort)
        return preview_encoding(
            calls, data.metadata(cohort), _create_sink(spark)
        ).select(lit(cohort.name).alias("cohort"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(preview_cohort, PANEL), partial(preview_cohort, VOLUNTEER)]
        )
    )


def variant_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the human-readable plain and zygosity words for each flat call that carries its alternate allele."""
    return list_words(DataFolder(spark, data_dir).table("variant_calls"))


VARIANT_WORDS_SQL = with_view_ctes("""
    SELECT sample_name, feature, feature || '_' || floor(start_pos / 1000000)::bigint AS binned_feature,
           unnest(['plain', 'zygosity']) AS kind,
           unnest([word, word || if(copies = 2, '_hom', '_het')]) AS word, copies
    FROM flat_words
""")


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word-to-id vocabulary for the flat calls."""
    return vocabulary(DataFolder(spark, data_dir).table("variant_calls"))


def revise_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records of validation samples from known regions, relabelled with the training labels."""
    data = DataFolder(spark, data_dir)
    records = data.table("stored_examples").select(
        "record_id", *schemas.RECORDS_SCHEMA.names
    )
    return revise_records(
        records, remap_regions(data.metadata(DIVERSITY)), _create_sink(spark)
    ).rows


REVISE_EXAMPLES_JOB_SQL = with_view_ctes("""
    SELECT record_id, remapped_labels.*, features FROM stored_examples JOIN remapped_labels USING (sample_name)
""")


def upsert_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sample's latest run into a copy of the stored training records and return a summary."""
    data = DataFolder(spark, data_dir)
    table = upsert.create_table(
        data.records(PANEL), work_folder(spark, "training-table")
    )
    return upsert.upsert_calls(
        table, data.table("variant_calls"), data.metadata(PANEL), PLAIN_WORDS
    )


def example_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored records through compressed TFRecord files, with sorted ids and serialised sizes."""
    reloaded = (
        _create_sink(spark, "tfrecord")
        .write(DataFolder(spark, data_dir).records())
        .rows
    )
    features = transform(
        "features",
        lambda entry: entry.withField("word_ids", sort_array(entry["word_ids"])),
    )
    return reloaded.withColumn("features", features).select(
        *schemas.RECORDS_SCHEMA.names, "message_bytes"
    )

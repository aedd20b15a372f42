"""Streaming jobs that incrementally update tables from flat variant calls delivered by the sequencers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_micros

from genofeat import runtime
from genofeat.functions import genotypes
from genofeat.functions.numbers import (
    MICROS_PER_HOUR,
    exact_product,
    floor_div,
    truncate_to_utc_hour,
)
from genofeat.operators.encode import (
    WITH_ZYGOSITY,
    Encoding,
    count_words,
    collect_bags,
    with_variant_words,
)
from genofeat.operators.relational import latest_per_key
from genofeat.schemas import DELIVERED_CALLS_SCHEMA, LONG, TEXT, TIME, build_struct
from genofeat.sources.versions import BucketedTable
from genofeat.streaming.job import StreamJob


class EncodeCallsJob(StreamJob):
    """Maintains each sample's bags of words as counts per word id, so control samples don't add rows on every run."""

    schema = DELIVERED_CALLS_SCHEMA
    stored = build_struct(
        sample_name=TEXT, feature=TEXT, word_id=LONG, occurrences=LONG, loaded_at=TIME
    )

    def __init__(
        self, spark: SparkSession, folder: str, encoding: Encoding = WITH_ZYGOSITY
    ):
        super().__init__(spark, folder)
        self._encoding = encoding
        self._ids = self.table("word_ids", self.stored, self._combine)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("sample_name", "feature", "word_id")
        return grouped.agg(
            F.sum("occurrences").alias("occurrences"),
            F.max("loaded_at").alias("loaded_at"),
        )

    def apply(self, batch_df, batch_id):
        alt_calls_df = batch_df.filter(genotypes.has_alternate_allele())
        self._ids.merge(
            count_words(
                alt_calls_df, self._encoding, F.max("loaded_at").alias("loaded_at")
            ),
            batch_id,
        )

    def bags(self) -> DataFrame:
        """Return ``word_ids`` per sample and feature, in the batch encoder's output format."""
        return collect_bags(self._ids.read())

    def result(self):
        """Return each bag's total and distinct word counts, exact sum of word ids, and latest load time."""
        grouped = self._ids.read().groupBy("sample_name", "feature")
        return grouped.agg(
            F.sum("occurrences").alias("n_words"),
            count("*").alias("distinct_words"),
            F.sum(exact_product(col("word_id"), col("occurrences"))).alias("id_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )


class LatestGenotypesJob(StreamJob):
    """Maintains the latest genotype per sample and variant, by event time rather than arrival time."""

    schema = DELIVERED_CALLS_SCHEMA
    key = build_struct(sample_key=TEXT, variant=TEXT)
    precedence = build_struct(
        called_at=TIME, run_id=LONG, alt_num=LONG, first_allele=LONG, second_allele=LONG
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._genotypes = self.table(
            "genotypes",
            build_struct(self.key, self.precedence),
            lambda df: latest_per_key(df, self.key.names, self.precedence.names),
        )

    def apply(self, batch_df, batch_id):
        variants_df = with_variant_words(batch_df.filter(col("sample_key") != ""))
        self._genotypes.merge(
            variants_df.withColumnRenamed("word", "variant"), batch_id
        )

    def result(self):
        """Return the latest genotypes with their alternate allele counts."""
        return self._genotypes.read().withColumn("copies", genotypes.copies())


class CallArrivalsJob(StreamJob):
    """Maintains hourly call metrics that show when a period is complete enough to encode.

    Each micro-batch adds its counts to the hourly table. A sample is counted once per hour, when first seen.
    Seen (hour, sample) pairs are bucketed by day, so a batch reads only the days it has calls for.
    """

    schema = build_struct(
        sample_key=TEXT,
        alt_num=LONG,
        first_allele=LONG,
        second_allele=LONG,
        called_at=TIME,
        loaded_at=TIME,
    )
    counters = build_struct(
        n_rows=LONG, carried_rows=LONG, late_rows=LONG, n_samples=LONG
    )
    per_hour = build_struct(build_struct(hour_start=TIME), counters, complete_at=TIME)
    sighting = build_struct(hour_start=TIME, sample_key=TEXT)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        day_bucket = floor_div(unix_micros("hour_start"), 24 * MICROS_PER_HOUR)
        self._seen = BucketedTable(
            spark, f"{folder}/samples_by_day", self.sighting, day_bucket
        )
        self._hours = self.table("hours", self.per_hour, self._combine)

    def _combine(self, df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self.counters.names)
        return df.groupBy("hour_start").agg(
            *sum_exprs, F.max("complete_at").alias("complete_at")
        )

    def apply(self, batch_df, batch_id):
        # Seen samples are committed last, so a batch replayed before that commit detects the same new samples.
        if self._seen.details().get("batch_id", -1) >= batch_id:
            return
        calls_df = batch_df.filter(col("called_at").isNotNull()).withColumn(
            "hour_start", truncate_to_utc_hour(col("called_at"))
        )
        counts_df = runtime.checkpoint(
            calls_df.groupBy(*self.sighting.names).agg(
                count("*").alias("n_rows"),
                count_if(genotypes.has_alternate_allele()).alias("carried_rows"),
                count_if(
                    col("loaded_at") > col("called_at") + expr("INTERVAL 1 HOUR")
                ).alias("late_rows"),
                F.max("loaded_at").alias("complete_at"),
            )
        )
        seen_df = self._seen.read(self._seen.buckets_of(counts_df)).withColumn(
            "is_seen", lit(True)
        )
        is_new = col("is_seen").isNull() & col("sample_key").isNotNull()
        updates_df = counts_df.join(seen_df, self.sighting.names, "left").withColumn(
            "n_samples", is_new.cast("long")
        )
        self._hours.merge(updates_df, batch_id)
        self._seen.append(updates_df.filter(is_new), batch_id=batch_id)

    def result(self):
        """Return the hourly metrics."""
        return self._hours.read()

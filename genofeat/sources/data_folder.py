"""Access to a directory of cohort tables, each stored as ``NAME.parquet``; see :data:`genofeat.schemas.TABLE_SCHEMAS`."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from genofeat import runtime, schemas
from genofeat.cohorts import COHORTS, Cohort
from genofeat.operators.extract import extract_for_encoding
from genofeat.operators.metadata import sample_labels
from genofeat.operators.relational import union_all
from genofeat.sources.tables import map_columns


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables under ``path``, with common preprocessing steps."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table and validate its schema."""
        return schemas.validate_schema(
            self.spark.read.parquet(self.location(name)),
            schemas.TABLE_SCHEMAS[name],
            name,
        )

    def calls(self, cohort: Cohort) -> DataFrame:
        """Return the cohort's filtered variant calls, flattened for encoding as words."""
        return extract_for_encoding(self.table(cohort.variants_table), cohort)

    def by_cohort(
        self,
        load_fn: Callable[[Cohort], DataFrame],
        cohorts: Iterable[Cohort] | None = None,
    ) -> DataFrame:
        """Load the cohorts (all by default) concurrently and union them, with a leading ``cohort`` column."""

        def load_with_cohort_column(cohort: Cohort) -> DataFrame:
            return load_fn(cohort).select(lit(cohort.name).alias("cohort"), "*")

        loaders = [
            partial(load_with_cohort_column, cohort)
            for cohort in cohorts or COHORTS.values()
        ]
        return union_all(runtime.run_concurrently(self.spark, loaders))

    def metadata(self, cohort: Cohort) -> DataFrame:
        """Return the cohort's sample table with its columns mapped to the four metadata fields."""
        return map_columns(
            self.table(cohort.samples_table),
            cohort.metadata_columns,
            schemas.METADATA_SCHEMA,
            "metadata",
        )

    def labels(self, cohort: Cohort) -> DataFrame:
        """Return the current labels for each sample in the cohort."""
        return sample_labels(self.metadata(cohort))

    def records(self, cohort: Cohort | None = None) -> DataFrame:
        """Read the stored encoded records for one or all cohorts, repartitioning small inputs for parallelism."""
        records = runtime.repartition_if_small(
            self.table("stored_examples"), "record_id"
        )
        return records.filter(col("cohort") == cohort.name) if cohort else records

"""Cohort definitions: call quality rules and metadata column mappings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from genofeat import schemas
from genofeat.functions import genotypes


@dataclass(frozen=True)
class Cohort:
    """Configuration for samples sequenced on one platform. To support a new dataset, add an instance."""

    name: str
    metadata_columns: Mapping[str, str]
    drops_no_calls: bool = False
    quality_rule: Callable[[Column], Column] | None = None

    @property
    def variants_table(self) -> str:
        return f"{self.name}_variants"

    @property
    def samples_table(self) -> str:
        return f"{self.name}_samples"


def _build_metadata_mapping(*source_columns: str) -> dict[str, str]:
    return dict(zip(schemas.METADATA_SCHEMA.names, source_columns, strict=True))


PANEL = Cohort(
    "panel",
    _build_metadata_mapping("sample_id", "population", "super_population", "gender"),
)
VOLUNTEER = Cohort(
    "volunteer",
    _build_metadata_mapping(
        "participant", "race_ethnicity", "race_ethnicity", "sex_gender"
    ),
    drops_no_calls=True,
    quality_rule=genotypes.has_high_quality_alleles,
)
BIOBANK = Cohort(
    "biobank",
    _build_metadata_mapping("catalog_id", "description", "race", "gender"),
    drops_no_calls=True,
    quality_rule=genotypes.failed_no_filter,
)
DIVERSITY = Cohort(
    "diversity",
    _build_metadata_mapping("id_from_vcf", "population", "geo_region", "sex"),
    quality_rule=genotypes.has_reliable_level,
)

COHORTS = {cohort.name: cohort for cohort in (PANEL, VOLUNTEER, BIOBANK, DIVERSITY)}

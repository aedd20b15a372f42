"""Integer encoding of training labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, when

from genofeat.functions.words import spelled

# The code for unrecognised labels, and the label string for samples without metadata.
UNKNOWN_CODE = -1
NO_METADATA = "NA"

# Label strings, ordered by code.
ANCESTRIES = ("AFR", "AMR", "EAS", "EUR", "SAS")
SUPER_POPULATIONS = (*ANCESTRIES, "UNK")
POPULATIONS = tuple(
    "ACB ASW BEB CDX CEU CHB CHS CLM ESN FIN GBR GIH GWD "
    "IBS ITU JPT KHV LWK MSL MXL PEL PJL PUR STU TSI YRI".split()
)
GENDERS = ("male", "female")

# The accepted spellings of each gender.
MALE_ALIASES = ("male", "Male", "m", "M")
FEMALE_ALIASES = ("female", "Female", "f", "F")

# Geographic regions that map to an ancestry in the training cohort.
REGION_TO_ANCESTRY = {
    "Africa": "AFR",
    "America": "AMR",
    "EastAsia": "EAS",
    "WestEurasia": "EUR",
    "SouthAsia": "SAS",
}

CLASS_NAMES = {
    "population": POPULATIONS,
    "super_population": SUPER_POPULATIONS,
    "gender": GENDERS,
}


def encode_label(label: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``names``, or ``UNKNOWN_CODE`` if it is null or not found."""
    return coalesce(array_position(lit(list(names)), label) - 1, lit(UNKNOWN_CODE))


def encode_gender(gender: Column) -> Column:
    """Encode male as 0, female as 1 and any other value as ``UNKNOWN_CODE``."""
    code = when(gender.isin(*MALE_ALIASES), 0).when(gender.isin(*FEMALE_ALIASES), 1)
    return code.otherwise(UNKNOWN_CODE).cast("long")


def map_with_lookup(key: Column, lookup: Mapping[str, str]) -> Column:
    """Return the value for ``key`` in ``lookup``, or null if there is no match."""
    return get(lit(list(lookup.values())), encode_label(key, list(lookup)).cast("int"))


def label_columns() -> list[Column]:
    """Build the six label columns for a metadata row: each integer code, followed by its label string."""
    population, super_population, gender = map(
        spelled, ("population", "super_population", "gender")
    )
    return [
        encode_label(population, POPULATIONS).alias("population"),
        population.alias("population_string"),
        encode_label(super_population, SUPER_POPULATIONS).alias("super_population"),
        super_population.alias("super_population_string"),
        encode_gender(gender).alias("gender"),
        gender.alias("gender_string"),
    ]


def class_names(target: str, num_classes: int) -> tuple[str, ...]:
    """Return the target's first ``num_classes`` class names, falling back to the code for unnamed classes."""
    known_names = CLASS_NAMES.get(target, ())[:num_classes]
    return (*known_names, *map(str, range(len(known_names), num_classes)))

"""Column expressions for bags of word ids and the ``features`` array of an encoded record."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_repeat,
    col,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def repeated(value_counts: Column) -> Column:
    """Expand an array of ``(value, occurrences)`` into a sorted array with each value repeated by its count."""
    expanded = transform(
        sort_array(value_counts),
        lambda x: array_repeat(x["value"], x["occurrences"].cast("int")),
    )
    return when(
        array_max(value_counts["occurrences"]) > 1, flatten(expanded)
    ).otherwise(sort_array(value_counts["value"]))


def drop_null_ids(ids: Column) -> Column:
    """Remove null ids. Skip compaction when ``array_contains`` returns false (not null), which rules out nulls."""
    return when(~array_contains(ids, 0), ids).otherwise(array_compact(ids))


def word_ids(
    feature_filter: Callable[[Column], Column] = lambda feature: lit(True),
) -> Column:
    """Return the non-null ids, including duplicates, of all entries whose name passes ``feature_filter``."""
    entries = F.filter(
        "features",
        lambda entry: feature_filter(entry["feature"]) & entry["word_ids"].isNotNull(),
    )
    return drop_null_ids(flatten(entries["word_ids"]))


def bag(feature: str | Column) -> Column:
    """Return the record's word ids for one feature, or an empty array if the feature is missing."""
    return word_ids(lambda name: name == feature)


def merge_entries_by_name() -> Column:
    """Merge the record's ``features`` entries that share a feature name."""
    names = array_distinct("features.feature")
    merged = transform(
        names, lambda name: struct(name.alias("feature"), bag(name).alias("word_ids"))
    )
    return when(size(names) == size("features"), col("features")).otherwise(merged)

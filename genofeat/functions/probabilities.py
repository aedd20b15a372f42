"""Column expressions for classifier output: an array with one probability per class."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, get, lit, size, when

from genofeat.functions.labels import ANCESTRIES


def argmax_class(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def class_name(code: Column, names: Sequence[str] = ANCESTRIES) -> Column:
    """Return the class name for ``code``, or null if it is out of range."""
    return get(lit(list(names)), code)


def split_into_class_columns(
    values: Column, names: Sequence[str] = ANCESTRIES
) -> list[Column]:
    """Split ``values`` into one column per class, aliased to the lowercase class name."""
    return [values[index].alias(name.lower()) for index, name in enumerate(names)]


def cross_entropy(log_probabilities: Column, label: Column) -> Column:
    """Compute a record's cross-entropy loss. Null or out-of-range labels contribute zero."""
    is_valid_label = (label >= 0) & (label < size(log_probabilities))
    return when(is_valid_label, -get(log_probabilities, label.cast("int"))).otherwise(
        0.0
    )

"""Select markers: variants common enough in the training cohort to describe its population structure."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from genofeat.functions.vectors import presence_vector, vectorise_presence
from genofeat.linalg.blocks import Blocks, cached_blocks, pack_blocks
from genofeat.linalg.matrix import KeyedMatrix, load_matrix

MIN_MARKER_FREQUENCY = Fraction(1, 20)


def with_presence_vector(records: DataFrame) -> DataFrame:
    """Replace ``features`` with ``vector``, a multi-hot encoding of the record's autosomal words."""
    return records.withColumn("vector", presence_vector()).drop("features")


@dataclass(frozen=True)
class MarkerPanel:
    """The training cohort's records, their cached presence vectors, and each marker's carrier frequency."""

    records: DataFrame
    blocks: Blocks
    means: KeyedMatrix


@contextmanager
def marker_panel(
    training_records: DataFrame, inputs: Sequence[Column] = ()
) -> Iterator[MarkerPanel]:
    """Select the markers and cache the cohort's vectors and ``inputs`` on the executors for repeated passes."""
    with cached_blocks(pack_blocks(training_records, vectorise_presence, inputs)) as (
        blocks,
    ):
        markers_df = blocks.common_keys(
            math.ceil(blocks.n_records * MIN_MARKER_FREQUENCY)
        )
        frequencies_df = markers_df.select(
            "key", array(col("holders") / max(blocks.n_records, 1)).alias("row")
        )
        yield MarkerPanel(
            training_records,
            blocks,
            load_matrix(frequencies_df, 1, max_rows=blocks.n_listed_keys),
        )

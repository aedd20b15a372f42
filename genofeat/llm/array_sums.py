"""Sum fixed-size arrays from many tasks without collecting them all on the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from genofeat.llm.batches import matrix_to_column, numbers

PARTIAL_SUM_SCHEMA = "values array<long>"


def to_partial_sum_batch(values: np.ndarray) -> pa.RecordBatch:
    """Wrap a task's partial sum in a record batch. Integers keep the total independent of task completion order."""
    return pa.record_batch(
        {"values": matrix_to_column(values.astype(np.int64).reshape(1, -1))}
    )


def merge_partial_sums(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Return the element-wise sum of the per-task arrays, or zeros if there are none."""
    cells = partials.select(posexplode("values").alias("cell", "value")).filter(
        "value != 0"
    )
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[numbers(sums["cell"])] = numbers(sums["value"])
    return total

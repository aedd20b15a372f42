"""Relational operators that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc_nulls_last,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    xxhash64,
)

from genofeat import runtime

# monotonically_increasing_id stores the row number in this many low bits and the partition id above them.
ROW_NUMBER_BITS = 33

# Estimated memory overhead of a broadcast row, excluding its string data.
BYTES_PER_FIELD, HASH_TABLE_BYTES_PER_ROW = 16, 64


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def values_to_dataframe(
    spark: SparkSession, column_name: str, values: Sequence
) -> DataFrame:
    """Create a DataFrame with one row per value, so reports can include values absent from the data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row for each key, sorting by ``order_by`` descending with nulls last.

    Each task deduplicates its own rows first, so it shuffles at most one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(name) for name in order_by)
    )
    return (
        rows.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` of any size.

    Spark broadcasts the table if its measured size allows. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle and no downstream operator
    relies on their partitioning. A table just aggregated by the same keys does not qualify; adding a
    hash of the keys as an extra join key ensures both conditions.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a flat table and hint a broadcast join if it fits the memory budget, else a sort-merge join.

    Spark learns the size of an aggregated table only after it starts shuffling the other side of the
    join. When that side holds all calls or records, measuring up front avoids a large shuffle. The hint
    also prevents Spark from broadcasting that side based on the small size of its compressed files.
    """
    checkpointed = runtime.checkpoint(table)
    string_data = concat_ws(
        "", *(name for name, dtype in table.dtypes if dtype == "string")
    )
    row_bytes = (
        octet_length(string_data)
        + BYTES_PER_FIELD * len(table.columns)
        + HASH_TABLE_BYTES_PER_ROW
    )
    (n_bytes,) = checkpointed.agg(F.sum(row_bytes)).first()
    return checkpointed.hint(
        "broadcast"
        if runtime.fits_in_memory(table.sparkSession, n_bytes or 0)
        else "merge"
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 0
) -> DataFrame:
    """Sort ``rows`` and add consecutive row numbers without moving the data to a single partition.

    The sorted data is checkpointed because recomputing the sort could change the partition boundaries.
    Only one count per partition is collected to the driver.
    """
    sorted_df = runtime.checkpoint(
        rows.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_NUMBER_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=first
    )
    # Sending one JSON literal to the JVM is much faster than sending one literal per partition.
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)
    return sorted_df.withColumn(
        output_col, offset + col(output_col) % 2**ROW_NUMBER_BITS
    )

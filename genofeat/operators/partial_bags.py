"""Map-side partial aggregation of words into bags per sample and feature.

Shuffling one row per word would be the most expensive step. Words already pass through Python to be
hashed into ids, so the same step counts them and packs them into one row of ids per bag.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from genofeat.functions.bags import repeated
from genofeat.functions.fingerprint import fingerprints
from genofeat.schemas import LONG, TEXT, build_struct

BAG_KEY = ["sample_name", "feature"]

# Rows are buffered in encoded form, which takes about a quarter of the memory of the original strings.
BYTES_PER_PACKING = 8 * 2**20

# With small bins nearly every call forms its own bag, whose key columns take more memory than its ids.
BAGS_PER_BATCH = 10_000

# Spark sorts and copies arrays of non-nullable elements as primitives, which is much faster.
RUN_LENGTH_SCHEMA = (
    StructType()
    .add("value", LONG, nullable=False)
    .add("occurrences", LONG, nullable=False)
)
PARTIAL_BAGS_SCHEMA = build_struct(
    sample_name=TEXT,
    feature=TEXT,
    single_ids=ArrayType(LONG, containsNull=False),
    repeated_ids=ArrayType(RUN_LENGTH_SCHEMA, containsNull=False),
)


def build_partial_bags(words: DataFrame) -> DataFrame:
    """Build partial bags from ``sample_name``, ``feature`` and one or more word columns, ignoring null words."""
    return words.mapInArrow(_aggregate_partition, PARTIAL_BAGS_SCHEMA)


def explode_id_counts(partials: DataFrame) -> DataFrame:
    """Explode each partial bag into one row per id, with ``word_id`` and ``occurrences``."""
    ids = posexplode(concat("repeated_ids.value", "single_ids")).alias(
        "place", "word_id"
    )
    exploded = partials.withColumn("counts", col("repeated_ids.occurrences")).select(
        *BAG_KEY, "counts", ids
    )
    return exploded.select(
        *BAG_KEY,
        "word_id",
        coalesce(get("counts", "place"), lit(1)).alias("occurrences"),
    )


def expand_partial_ids() -> Column:
    """Return the ids in a partial bag, each repeated by its occurrence count."""
    with_repeats = concat("single_ids", repeated(col("repeated_ids")))
    return when(size("repeated_ids") > 0, with_repeats).otherwise(col("single_ids"))


def merge_partial_bags(partials: DataFrame) -> DataFrame:
    """Merge partial bags into one sorted ``word_ids`` array per sample and feature."""
    return partials.groupBy(*BAG_KEY).agg(
        sort_array(flatten(collect_list(expand_partial_ids()))).alias("word_ids")
    )


def _aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in map(_encode_batch, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_PACKING:
            yield from _aggregate_batch(pa.concat_batches(buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield from _aggregate_batch(pa.concat_batches(buffer))


def _encode_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode the key columns and replace words with ids, hashing each distinct word once."""
    columns = {name: pc.dictionary_encode(rows[name]) for name in rows.column_names}
    word_columns = {
        name: encoded for name, encoded in columns.items() if name not in BAG_KEY
    }
    ids = {
        name: fingerprints(encoded.dictionary).take(encoded.indices)
        for name, encoded in word_columns.items()
    }
    return pa.record_batch(columns | ids)


def _aggregate_batch(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Aggregate rows into bags. Bags and ids are emitted in order, so downstream sorts only merge sorted runs."""
    (samples, row_sample_idx), (features, row_feature_idx) = (
        _dense_rank_dictionary(rows[name]) for name in BAG_KEY
    )
    bag_keys, row_bag_idx = np.unique(
        row_sample_idx * len(features) + row_feature_idx, return_inverse=True
    )
    ids, pair_keys = _build_sorted_pair_keys(
        row_bag_idx, rows.drop_columns(BAG_KEY).columns
    )

    for start in range(0, len(bag_keys), BAGS_PER_BATCH):
        bag_sample_idx, bag_feature_idx = np.divmod(
            bag_keys[start : start + BAGS_PER_BATCH], len(features)
        )
        batch_slice = slice(
            *np.searchsorted(
                pair_keys, [start * len(ids), (start + BAGS_PER_BATCH) * len(ids)]
            )
        )
        distinct_keys, counts = np.unique(pair_keys[batch_slice], return_counts=True)
        pair_bag_idx, pair_id_idx = np.divmod(distinct_keys, max(len(ids), 1))
        key_columns = samples.take(bag_sample_idx), features.take(bag_feature_idx)
        yield _build_bag_batch(
            *key_columns, pair_bag_idx - start, pa.array(ids[pair_id_idx]), counts
        )


def _build_bag_batch(
    samples: pa.Array,
    features: pa.Array,
    bag_idx: np.ndarray,
    ids: pa.Array,
    counts: np.ndarray,
) -> pa.RecordBatch:
    def group_by_bag(values: pa.Array, mask: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(bag_idx[mask], np.arange(len(samples) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values.filter(mask))

    return pa.record_batch(
        {
            "sample_name": samples,
            "feature": features,
            "single_ids": group_by_bag(ids, counts == 1),
            "repeated_ids": group_by_bag(
                pa.StructArray.from_arrays([ids, counts], RUN_LENGTH_SCHEMA.names),
                counts > 1,
            ),
        }
    )


def _build_sorted_pair_keys(
    row_bag_idx: np.ndarray, id_columns: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and one packed (bag index, id index) key per word, both sorted ascending."""
    ids = np.sort(pa.chunked_array(id_columns).unique().drop_null().to_numpy())
    pair_keys = np.empty(
        sum(len(column) - column.null_count for column in id_columns), np.int64
    )
    offset = 0
    for column in id_columns:
        id_idx = pc.index_in(column.drop_null(), pa.array(ids)).to_numpy()
        keys_view = pair_keys[offset : offset + len(id_idx)]
        np.multiply(
            row_bag_idx[column.is_valid().to_numpy(zero_copy_only=False)],
            len(ids),
            out=keys_view,
        )
        keys_view += id_idx
        offset += len(id_idx)
    pair_keys.sort()
    return ids, pair_keys


def _dense_rank_dictionary(encoded: pa.DictionaryArray) -> tuple[pa.Array, np.ndarray]:
    """Apply :func:`_dense_rank` to a dictionary array without decoding every element."""
    codes, row_code_idx = _dense_rank(encoded.indices)
    values, code_ranks = _dense_rank(encoded.dictionary.take(codes))
    return values, code_ranks[row_code_idx]


def _dense_rank(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in ascending order, nulls first, and each element's zero-based dense rank."""
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    order = pc.array_sort_indices(
        encoded.dictionary, null_placement="at_start"
    ).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]

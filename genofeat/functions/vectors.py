"""Convert a record's bags of words into a sparse vector for model input.

A vector is a struct of ascending ``indices`` and their ``weights``. It is built per record, with
no shuffle, from the flat buffers of Arrow batches, because Spark's higher-order array functions
are interpreted element by element and are several times slower.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from genofeat import schemas
from genofeat.functions.words import AUTOSOME_FEATURES

ALL_AUTOSOMES = "all_not_x_y"
DEFAULT_BUCKETS = 100_000
MAX_DIMENSION = 2**31 - 1
MLLIB_SPARSE_TAG = 0

# Processing ids takes about 12x their size in memory, so batches are split into slices of roughly this many ids.
MAX_IDS_PER_SLICE = 2**17

BUCKET_VECTOR = schemas.build_struct(
    indices=ArrayType(schemas.INT), weights=ArrayType(schemas.DOUBLE)
)
PRESENCE_VECTOR = schemas.build_struct(
    indices=ArrayType(schemas.LONG), weights=ArrayType(schemas.DOUBLE)
)


def parse_features(text: str) -> tuple[str, ...]:
    """Parse a comma-separated list into distinct feature names, expanding ``all_not_x_y`` to the 22 autosomes."""
    names = []
    for name in filter(None, map(str.strip, text.split(","))):
        names.extend(AUTOSOME_FEATURES if name == ALL_AUTOSOMES else [name])
    if not names:
        raise ValueError("name at least one feature")
    return tuple(dict.fromkeys(names))


@dataclass(frozen=True)
class FeatureLayout:
    """Feature hashing layout: ``num_buckets`` vector indices per feature, with features sorted by name.

    With ``text_words``, fingerprints are interpreted as unsigned integers, so each id maps to the
    same bucket as hashing its word as a string.
    """

    features: tuple[str, ...] = AUTOSOME_FEATURES
    num_buckets: int = DEFAULT_BUCKETS
    text_words: bool = False

    def __post_init__(self):
        object.__setattr__(self, "features", tuple(sorted(set(self.features))))
        if not 0 < self.dimension <= MAX_DIMENSION:
            raise ValueError(
                f"features times buckets must be from 1 to {MAX_DIMENSION}, not {self.dimension}"
            )

    @property
    def dimension(self) -> int:
        return len(self.features) * self.num_buckets

    def vector(self) -> Column:
        """Build a sparse vector column from the ``features`` column."""
        return arrow_udf(lambda features: self.vectorise(features), BUCKET_VECTOR)(
            "features"
        )

    def buckets(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's bucket index within its feature."""
        return (
            (ids.view(np.uint64) if self.text_words else ids) % self.num_buckets
        ).astype(np.int64)

    def vectorise(self, records: pa.Array) -> pa.StructArray:
        """Vectorise a batch of ``features``, weighting each bucket by its id count divided by sqrt(bag size)."""
        return pa.concat_arrays(
            [
                self._vectorise_slice(records[row_slice])
                for row_slice in slice_records(records)
            ]
        )

    def _vectorise_slice(self, records: pa.Array) -> pa.StructArray:
        record_idx, feature_idx, ids = flatten_feature_ids(records, self.features)
        bag_idx = record_idx * len(self.features) + feature_idx
        flat_idx, counts = np.unique(
            bag_idx * self.num_buckets + self.buckets(ids), return_counts=True
        )
        weights = counts / np.sqrt(np.bincount(bag_idx))[flat_idx // self.num_buckets]
        record_idx, indices = np.divmod(flat_idx, self.dimension)
        return _build_sparse_vectors(
            len(records), record_idx, indices.astype(np.int32), weights
        )


def presence_vector() -> Column:
    """Build a binary presence vector column from the ``features`` column."""
    return arrow_udf(lambda features: vectorise_presence(features), PRESENCE_VECTOR)(
        "features"
    )


def vectorise_presence(records: pa.Array) -> pa.StructArray:
    """Vectorise a batch of ``features``, giving weight 1 to each distinct autosomal word id in a record."""
    return pa.concat_arrays(
        [
            _build_presence_vectors(records[row_slice])
            for row_slice in slice_records(records)
        ]
    )


def _build_presence_vectors(records: pa.Array) -> pa.StructArray:
    record_idx, _, ids = flatten_feature_ids(records, AUTOSOME_FEATURES)
    encoded = pc.dictionary_encode(ids)
    distinct_ids, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    flat_idx = np.sort(
        record_idx * len(distinct_ids) + ranks[encoded.indices.to_numpy()]
    )
    record_idx, word_idx = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], max(len(distinct_ids), 1)
    )
    return _build_sparse_vectors(
        len(records), record_idx, distinct_ids[word_idx], np.ones(len(word_idx))
    )


def to_mllib_vectors(
    indices: pa.Array, weights: pa.Array, dimension: int
) -> pa.StructArray:
    """Convert a batch of sparse vectors to the Arrow representation of an MLlib vector column."""
    tags = np.full(len(indices), MLLIB_SPARSE_TAG, np.int8)
    sizes = np.full(len(indices), dimension, np.int32)
    return pa.StructArray.from_arrays(
        [tags, sizes, indices, weights], ["type", "size", "indices", "values"]
    )


def flatten_feature_ids(
    records: pa.Array, names: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the named features into parallel arrays of record index, feature index and id, skipping null ids."""
    feature_names, bags = (
        pc.struct_field(records.flatten(), name) for name in ("feature", "word_ids")
    )
    feature_idx = pc.fill_null(
        pc.index_in(feature_names, pa.array(names, feature_names.type)), -1
    ).to_numpy()
    entry_idx = _list_parent_indices(bags)
    ids = bags.flatten()
    valid_mask = (feature_idx[entry_idx] >= 0) & ids.is_valid().to_numpy(
        zero_copy_only=False
    )
    entry_idx = entry_idx[valid_mask]
    return (
        _list_parent_indices(records)[entry_idx],
        feature_idx[entry_idx],
        ids.filter(valid_mask).to_numpy().astype(np.int64, copy=False),
    )


def slice_by_size(sizes: np.ndarray) -> list[slice]:
    """Split rows into one or more contiguous slices based on their id counts. A row never spans slices."""
    boundaries = 1 + np.flatnonzero(np.diff(np.cumsum(sizes) // MAX_IDS_PER_SLICE))
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_records(records: pa.Array) -> list[slice]:
    """Apply :func:`slice_by_size` to a batch of ``features``."""
    bag_sizes = _list_lengths(pc.struct_field(records.flatten(), "word_ids"))
    return slice_by_size(
        np.bincount(_list_parent_indices(records), bag_sizes, len(records))
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(lists.value_lengths(), 0).to_numpy()


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), _list_lengths(lists))


def _build_sparse_vectors(
    num_records: int, record_idx: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> pa.Array:
    offsets = np.searchsorted(record_idx, np.arange(num_records + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (indices, weights)]
    return pa.StructArray.from_arrays(lists, ["indices", "weights"])

"""Map-side token counting with a two-tier lookup.

The first tier is a broadcast table of token counts for frequent pre-tokens. Lookup misses are encoded
through the worker-local cache. Pre-tokens are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from genofeat.llm import frames
from genofeat.llm.arrays import row_sums
from genofeat.llm.batches import Texts, numbers, iter_text_chunks
from genofeat.llm.fingerprint_table import MISSING, FingerprintTable
from genofeat.llm.tokenizing import Encoder

SAMPLE_PORTION_BYTES = 2**22


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**16,
    sample_size: int = 2_000,
) -> DataFrame:
    """Return ``docs`` with ``n_tokens``, the exact number of ids the tokenizer produces for the full ``text``.

    The broadcast table holds up to ``table_size`` of the most frequent pre-tokens in a sample of
    about ``sample_size`` documents. Both parameters affect performance only.

    Each row is counted independently, including duplicates. Null or empty text has zero tokens. Other
    columns pass through unchanged, but an existing ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    encoder = frames.share(spark, Encoder(tokenizer_path))
    lookup_table = frames.share(
        spark, build_token_count_table(docs, encoder, table_size, sample_size)
    )

    @arrow_udf("long")
    def count_tokens_udf(column: pa.Array) -> pa.Array:
        counts = [
            _count_tokens_per_text(texts, lookup_table.value, encoder.value)
            for texts in Texts.of(column).portions()
        ]
        return pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", count_tokens_udf(frames.text()))


def build_token_count_table(
    docs: DataFrame, encoder: Broadcast, table_size: int, sample_size: int
) -> FingerprintTable:
    """Build a table of token counts for the most frequent pre-tokens in a sample, processed by a single task."""

    def find_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0)
        lengths = np.zeros(0, np.int64)
        for _, texts in iter_text_chunks(batches, SAMPLE_PORTION_BYTES):
            new_keys, new_counts, new_lengths = _find_frequent_pre_tokens(
                texts, encoder.value
            )
            keys, first_idx, inverse = np.unique(
                np.append(keys, new_keys), return_index=True, return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, new_counts))
            lengths = np.append(lengths, new_lengths)
            top_idx = np.argsort(-counts)[:table_size]
            keys = keys[top_idx]
            counts = counts[top_idx]
            lengths = lengths[first_idx[top_idx]]
        yield pa.record_batch(
            {"key": keys.view(np.int64), "length": lengths.astype(np.int32)}
        )

    sample = docs.select(frames.text()).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    table = (
        sample.repartition(1)
        .mapInArrow(find_top_pre_tokens, "key long, length int")
        .toArrow()
    )
    return FingerprintTable.of(numbers(table["key"]), numbers(table["length"]))


def _find_frequent_pre_tokens(
    texts: Texts, encoder: Encoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint, frequency and token count of each pre-token that occurs more than twice."""
    pre_tokens = encoder.pre_tokens(texts)
    fingerprints = pre_tokens.fingerprints()
    keys, first_idx, counts = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    is_frequent = counts > 2
    return (
        keys[is_frequent],
        counts[is_frequent],
        encoder.count(pre_tokens, fingerprints, first_idx[is_frequent]),
    )


def _count_tokens_per_text(
    texts: Texts, lookup_table: FingerprintTable, encoder: Encoder
) -> np.ndarray:
    pre_tokens = encoder.pre_tokens(texts)
    fingerprints = pre_tokens.fingerprints()
    lengths = lookup_table.get(fingerprints)
    miss_idx = np.flatnonzero(lengths == MISSING)
    lengths[miss_idx] = encoder.count(pre_tokens, fingerprints, miss_idx)
    return row_sums(lengths, pre_tokens.offsets)

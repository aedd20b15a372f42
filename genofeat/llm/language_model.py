"""Score documents with a recurrent language model trained on the whole corpus.

A document is tokenized into ASCII-lowercased words followed by an end token. The network predicts
*symbols*: each frequent word has a dedicated symbol, and other words are hashed into shared symbols by
their leading and trailing bytes. Within a symbol, word probabilities are training counts with add-one
smoothing, with one extra count reserved for out-of-vocabulary words. Counts are exact for all words:
those of frequent words are broadcast, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    xxhash64,
)

from genofeat.llm import frames
from genofeat.llm.array_sums import (
    PARTIAL_SUM_SCHEMA,
    merge_partial_sums,
    to_partial_sum_batch,
)
from genofeat.llm.arrays import mix64, lengths_to_offsets, row_sums
from genofeat.llm.batches import Texts, to_list_column, numbers, iter_text_chunks
from genofeat.llm.fingerprint_table import MISSING, FingerprintTable
from genofeat.llm.gru import END, Network, NetworkShape, Trainer
from genofeat.llm.words import split_lowercase_words
from genofeat.operators.relational import lookup_join

END_WORD = 0
SPELLING_SYMBOL_DIVISOR = 4
TOKENS_PER_BATCH = 2**21
SINGLE_WORKER_TOKENS = 2**18
# Weights and logarithms are summed in these fixed-point units, so results do not depend on summation order.
WEIGHT_UNIT, LOG_UNIT = 2.0**-40, 2.0**-32
PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, of_counts double, of_symbols double, rare array<long>"


class Tokens(NamedTuple):
    """Concatenated tokens of a batch of documents: word fingerprints, spelling hashes and document offsets."""

    words: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shape: NetworkShape) -> "Tokens":
        """Tokenize each text into words and append an end token."""
        words = split_lowercase_words(texts)
        affixes = (
            words.byte_at(0).astype(np.uint64) << 16
            | words.byte_at(1).astype(np.uint64) << 8
            | words.byte_at(-1)
        )
        spellings = (
            mix64(affixes) % (shape.n_symbols // SPELLING_SYMBOL_DIVISOR)
        ).astype(np.int32)
        ends = words.offsets[1:]
        fingerprints = np.insert(words.fingerprints().view(np.int64), ends, END_WORD)
        return cls(
            fingerprints,
            np.insert(spellings, ends, 0),
            words.offsets + np.arange(len(words.offsets)),
        )


class Lexicon(NamedTuple):
    """Ranked vocabulary of the end token and the most frequent words, with corpus-level statistics."""

    shape: NetworkShape
    ranks: FingerprintTable
    counts: np.ndarray
    symbol_totals: np.ndarray
    n_tokens: int
    n_distinct: int

    def symbols(self, tokens: Tokens, ranks: np.ndarray) -> np.ndarray:
        """Map tokens to symbols, using the rank for top-ranked words and the spelling hash bucket otherwise."""
        n_dedicated = _n_word_symbols(self.shape)
        symbols = np.where(
            (ranks != MISSING) & (ranks < n_dedicated),
            ranks,
            n_dedicated + tokens.spellings,
        )
        return symbols.astype(np.min_scalar_type(self.shape.n_symbols))


class LanguageModel(NamedTuple):
    """Network weights, the broadcastable lexicon, and a ``word``/``count`` table of all remaining words."""

    weights: np.ndarray
    lexicon: Lexicon
    rare_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    window: int = 24,
    rounds: int = 3,
    learning_rate: float = 0.02,
    lexicon_size: int = 2**19,
) -> LanguageModel:
    """Count the words in ``text``, then train the network for one epoch.

    The epoch is split into ``rounds``. In each round, workers train replicas on their own partitions,
    backpropagating through ``window`` tokens, and the weights are averaged. The number of workers depends
    only on the corpus, so the result is independent of the cluster. At most ``lexicon_size`` words
    are broadcast.

    Null text is treated as empty and yields only an end token. Rows are not deduplicated, and only
    ``doc_id`` and ``text`` are read. A model trained on empty input treats every token as unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(
        frames.text(), xxhash64(frames.doc_id(), frames.text()).alias("lot")
    )
    counts = texts.select("text").mapInArrow(
        partial(_count_words, shape), "word long, spelling int, count long"
    )
    counts = counts.groupBy("word").agg(
        F.min("spelling").alias("spelling"), F.sum("count").alias("count")
    )
    lexicon, rare_counts = _split_by_frequency(
        frames.checkpoint_and_free_shuffles(counts), shape, lexicon_size
    )

    lexicon_bc = frames.share(spark, lexicon)
    weights = Network.from_frequencies(shape, lexicon.symbol_totals).values
    n_workers = math.ceil(
        math.sqrt(max(lexicon.n_tokens / rounds / SINGLE_WORKER_TOKENS, 1))
    )
    partition_id = pmod(F.hash("lot"), lit(n_workers))
    for round_index in range(rounds):
        round_texts = texts.filter(
            pmod("lot", lit(rounds)) == round_index
        ).repartitionById(n_workers, partition_id)
        train = partial(
            _train_partition,
            lexicon_bc,
            frames.share(spark, weights),
            window,
            learning_rate / 2**round_index,
        )
        sums = merge_partial_sums(
            round_texts.sortWithinPartitions("lot").mapInArrow(
                train, PARTIAL_SUM_SCHEMA
            ),
            (len(weights) + 1,),
        )
        if sums[-1]:
            weights = (sums[:-1] / sums[-1]).astype(np.float32)
    return LanguageModel(weights, lexicon, rare_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the full text, with the hidden state carried across all
    its tokens. ``base_score`` is the log10 probability under a unigram model with add-one smoothing, and
    ``n_known`` counts the tokens seen in training.

    Null text is treated as empty and yields only an end token. Every row is scored, including those with
    null or duplicate ids. Other columns are ignored, and empty input produces no rows.
    """
    spark, lexicon = docs.sparkSession, model.lexicon
    score = partial(
        _score_partition,
        frames.share(spark, lexicon),
        frames.share(spark, model.weights),
    )
    scored = docs.select(frames.doc_id(), frames.text()).mapInArrow(
        score, PARTIAL_SCORE_SCHEMA
    )
    with frames.Scratch(docs.sparkSession) as scratch:
        scored = scratch.table(scored.withColumn("row", monotonically_increasing_id()))
        rare_words = lookup_join(
            scored.select("row", explode("rare").alias("word")),
            model.rare_counts,
            ["word"],
        )
        rare_log_sum = (
            F.sum(rint(log10(col("count") + 1) / LOG_UNIT).cast("long")) * LOG_UNIT
        )
        rare_words = rare_words.groupBy("row").agg(
            count("*").alias("n_rare"), rare_log_sum.alias("of_rare")
        )
        log_count_sum = col("of_counts") + coalesce("of_rare", lit(0.0))
        log_unigram_total = math.log10(lexicon.n_tokens + lexicon.n_distinct + 1)
        return frames.checkpoint_and_free_shuffles(
            scored.join(rare_words, "row", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
                (log_count_sum - col("n_tokens") * log_unigram_total).alias(
                    "base_score"
                ),
                (log_count_sum + col("of_symbols")).alias("score"),
            )
        )


def _n_word_symbols(shape: NetworkShape) -> int:
    return shape.n_symbols - shape.n_symbols // SPELLING_SYMBOL_DIVISOR


def _split_by_frequency(
    counts: DataFrame, shape: NetworkShape, lexicon_size: int
) -> tuple[Lexicon, DataFrame]:
    """Collect the words in the highest frequency buckets that fit the lexicon; leave the rest distributed."""
    bucket = floor(8 * log2("count")).alias("band")
    histogram = counts.groupBy(bucket, "spelling").agg(
        count("*").alias("n_words"), F.sum("count").alias("n_tokens")
    )
    buckets, spellings, n_words, n_tokens = map(numbers, histogram.toArrow().columns)
    n_words_at_or_above = np.bincount(buckets, n_words)[::-1].cumsum()[::-1]
    is_frequent = (bucket >= int((n_words_at_or_above > lexicon_size).sum())) | (
        col("word") == END_WORD
    )

    frequent = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words, frequent_spellings, frequent_counts = map(numbers, frequent.columns)
    is_word = words != END_WORD
    ranked_words = np.append(END_WORD, words[is_word])
    ranked_counts = np.append(frequent_counts[~is_word].sum(), frequent_counts[is_word])

    # Count all tokens under their spelling symbol first, then move those that have a dedicated symbol.
    n_dedicated = _n_word_symbols(shape)
    totals = np.bincount(
        n_dedicated + spellings, n_words + n_tokens, shape.n_symbols
    ).astype(float)
    totals[n_dedicated:] += 1
    is_dedicated = ~is_word | (is_word.cumsum() < n_dedicated)
    np.subtract.at(
        totals,
        n_dedicated + frequent_spellings[is_dedicated],
        frequent_counts[is_dedicated] + 1,
    )
    totals[END : min(n_dedicated, len(ranked_counts))] = ranked_counts[:n_dedicated] + 1

    ranks = FingerprintTable.of(
        ranked_words, np.arange(len(ranked_words), dtype=np.int32)
    )
    lexicon = Lexicon(
        shape, ranks, ranked_counts, totals, int(n_tokens.sum()), int(n_words.sum())
    )
    return lexicon, counts.filter(~is_frequent).select("word", "count")


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], shape: NetworkShape
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield rows (without ``text``) and their tokens, in chunks large enough to fill the network's lanes."""

    def flush_buffer() -> tuple[pa.RecordBatch, Tokens]:
        rows, words, spellings, offsets = zip(*buffer, strict=True)
        buffer.clear()
        lengths = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
        return pa.concat_batches(rows), Tokens(
            np.concatenate(words),
            np.concatenate(spellings),
            lengths_to_offsets(lengths),
        )

    buffer = []
    for rows, texts in iter_text_chunks(batches):
        buffer.append((rows.drop_columns("text"), *Tokens.of(texts, shape)))
        if sum(len(chunk[1]) for chunk in buffer) >= TOKENS_PER_BATCH:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _count_words(
    shape: NetworkShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tokens in _iter_token_chunks(batches, shape):
        encoded = pa.array(tokens.words).dictionary_encode()
        indices = numbers(encoded.indices)
        spellings = np.empty(len(encoded.dictionary), np.int32)
        spellings[indices] = tokens.spellings
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "spelling": spellings,
                "count": np.bincount(indices),
            }
        )


def _train_partition(
    lexicon_bc: Broadcast,
    weights: Broadcast,
    window: int,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its contribution to the weighted average.

    A 1 is appended to the weights as the denominator, and all values are scaled by the partition's
    fraction of the corpus tokens.
    """
    lexicon = lexicon_bc.value
    trainer = Trainer(Network(lexicon.shape, weights.value.copy()), window)
    n_tokens = 0
    for _, tokens in _iter_token_chunks(batches, lexicon.shape):
        trainer.read(
            lexicon.symbols(tokens, lexicon.ranks.get(tokens.words)), learning_rate
        )
        n_tokens += len(tokens.words)
    if n_tokens:
        yield to_partial_sum_batch(
            np.rint(
                np.append(trainer.network.values, 1)
                * (n_tokens / lexicon.n_tokens / WEIGHT_UNIT)
            )
        )


def _score_partition(
    lexicon_bc: Broadcast, weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document scores, excluding the counts of ``rare`` words, which are not in the lexicon."""
    lexicon = lexicon_bc.value
    network = Network(lexicon.shape, weights.value)
    log_totals = np.log10(np.maximum(lexicon.symbol_totals, 1))
    # The MISSING rank indexes the appended zero count.
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
    for rows, tokens in _iter_token_chunks(batches, lexicon.shape):
        ranks = lexicon.ranks.get(tokens.words)
        offsets = tokens.offsets
        symbols = lexicon.symbols(tokens, ranks)
        token_log_counts = log_counts[ranks]
        is_rare = ranks == MISSING
        network_log_probs = row_sums(
            network.log_probabilities(symbols, offsets), offsets, float
        ) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(token_log_counts > 0, offsets),
                "of_counts": row_sums(token_log_counts, offsets, float),
                "of_symbols": network_log_probs
                - row_sums(log_totals[symbols], offsets, float),
                "rare": to_list_column(
                    tokens.words[is_rare],
                    lengths_to_offsets(row_sums(is_rare, offsets)),
                ),
            }
        )

"""Queries that run each corpus operator on a full table in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
)

from genofeat import runtime
from genofeat.llm import frames
from genofeat.llm.curriculum import (
    build_annealed_schedule,
    plan_curriculum,
    build_training_order,
)
from genofeat.llm.embedding_dedup import find_near_duplicate_vectors
from genofeat.llm.language_model import score_documents, train_language_model
from genofeat.llm.minhash import near_duplicates
from genofeat.llm.neighbour_search import find_nearest_neighbours
from genofeat.llm.packing import pack_documents
from genofeat.llm.quality import fit_quality_model, score_quality
from genofeat.llm.repeats import remove_duplicate_substrings
from genofeat.llm.tables import read_documents, read_table
from genofeat.llm.token_counts import count_tokens
from genofeat.llm.token_store import read_token_store, write_token_store
from genofeat.llm.tokenizing import get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context limit."""
    counted = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(TOKENIZER)
    )
    n_bytes = octet_length(frames.text()).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store with end token id 1, then read back each one's offset and checksum."""
    store_dir = runtime.work_folder(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir,
        get_tokenizer_path(TOKENIZER),
        end_id=1,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding a third of the labels out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in a curriculum with mean source weights 1, 2, 3, ..."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    plan = plan_curriculum(docs, build_annealed_schedule(docs), with_text=False)
    plan = frames.checkpoint_and_free_shuffles(
        plan.withColumn("doc", monotonically_increasing_id())
    )
    training_order = frames.checkpoint_and_free_shuffles(
        build_training_order(plan.select("doc", "doc_id", "size", "positions"))
    )
    doc_usage = training_order.groupBy("doc").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    report = plan.join(doc_usage, "doc", "left").fillna({"taken": 0})
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return near_duplicates(
        read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
    WITH RECURSIVE words AS (
            SELECT doc_id, regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+') AS w
            FROM documents),
        shingles AS (
            SELECT DISTINCT doc_id, concat_ws(' ', one, other) AS shingle
            FROM (SELECT doc_id, unnest(w[:greatest(len(w) - 1, 1)]) AS one, unnest(w[2:]) AS other FROM words)),
        sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
        links AS (
            SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
            GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
        reached AS (
            SELECT doc_id, doc_id AS other FROM documents
            UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id, n
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 20 == 0, k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the recurrent and unigram models, holding a seventh out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.lexicon.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster, using a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
            SELECT vec_id, embedding::double[] AS v FROM embeddings
            WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
              AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
        links AS (
            SELECT a.vec_id, b.vec_id AS other FROM usable a
            JOIN usable b ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95),
        reached AS (
            SELECT vec_id, vec_id AS other FROM embeddings
            UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
    SELECT vec_id, coalesce(n, 0) AS n_links, min(other) AS component_id, vec_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT vec_id, count(*) AS n FROM links GROUP BY ALL) USING (vec_id) GROUP BY vec_id, n
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes; report each document's removed bytes and remaining text hash."""
    n_bytes = octet_length(frames.text()).cast("long")
    return remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), min_bytes=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
        chunks AS MATERIALIZED (
            SELECT doc_id, origin, bytes[origin + 1:origin + 399] AS chunk
            FROM (SELECT *, unnest(range(0, n_bytes - 199, 200)) AS origin FROM texts)),
        windows AS MATERIALIZED (
            SELECT doc_id, origin + step AS place, md5_number(chunk[step + 1:step + 200]) AS digest
            FROM (SELECT *, unnest(range(octet_length(chunk) - 199)) AS step FROM chunks)),
        repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1),
        gaps AS (
            SELECT *, lag(place + 200) OVER (PARTITION BY doc_id ORDER BY place) AS covered_until
            FROM (SELECT * FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
            QUALIFY covered_until IS NULL OR covered_until < place)
    SELECT doc_id, n_bytes, n_bytes - sum(place - coalesce(covered_until, 0))::bigint AS n_removed,
           count(*) FILTER (place < n_bytes) AS n_spans,
           sha256(unhex(string_agg(hex(bytes[coalesce(covered_until, 0) + 1:place]), '' ORDER BY place))) AS kept_sha256
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id, n_bytes
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences with end token id 2, and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

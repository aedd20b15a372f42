"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve their input columns. Handling of nulls, duplicates, very long texts and empty tables
is defined by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, length, octet_length, size, when

from genofeat import runtime
from genofeat.llm import frames
from genofeat.llm.curriculum import (
    build_annealed_schedule,
    plan_curriculum,
    build_training_order,
)
from genofeat.llm.minhash import drop_near_duplicates
from genofeat.llm.packing import pack_documents
from genofeat.llm.quality import drop_low_quality, fit_quality_model
from genofeat.llm.queries import TOKENIZER
from genofeat.llm.repeats import remove_duplicate_substrings
from genofeat.llm.tables import read_documents, read_table
from genofeat.llm.tokenizing import get_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the ``labels`` table and drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity threshold on five-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, update ``n_chars`` and drop documents that become empty."""
    deduped_df = remove_duplicate_substrings(
        frames.nest_input_columns(docs, "doc_id", "text"),
        min_bytes=200,
        whole_characters=True,
    )
    is_unchanged = size("spans") == 0
    text = col("kept").cast("string")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(is_unchanged | (octet_length("kept") > 0))
    return frames.restore_input_columns(
        filtered_df.withColumn(
            "row", when(is_unchanged, col("row")).otherwise(updated_row)
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to source weights 1, 2, 3, ..., and sort them into training order."""
    plan = plan_curriculum(
        frames.nest_input_columns(docs, "doc_id", "text", "source"),
        build_annealed_schedule(docs),
    )
    return frames.restore_input_columns(build_training_order(plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 4,096 token ids, in input file order."""
    return pack_documents(
        docs, get_tokenizer_path(TOKENIZER), end_id=2, phase=input_file_name()
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, persisting each output as Parquet in the shared work directory."""
    docs = read_documents(spark, sf_dir)
    work_dir = runtime.work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs

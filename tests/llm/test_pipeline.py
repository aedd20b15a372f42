"""End-to-end tests for the corpus pipeline, with synthetic documents injected to exercise each stage."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from genofeat import runtime
from tests.compare import collect_rows, read_table_rows
from tests.llm import brute_force
from tests.llm.invented import CONFLICTING_COLUMN_NAMES, Doc, replace_random_words

JUNK, ORIGINAL, COPY, NEAR_COPY, QUOTING, QUOTING_TOO = range(9_000, 9_006)


def write_data_dir(output_dir: Path, template_dir: str, rows: list[dict]) -> str:
    table = pa.Table.from_pylist(
        rows, pq.read_schema(f"{template_dir}/documents.parquet")
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("own", len(rows)))
    pq.write_table(table, output_dir / "documents.parquet")
    shutil.copy(f"{template_dir}/labels.parquet", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, medium_dir, odd_rows, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    base_rows = read_table_rows(medium_dir, "documents")[:500]
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(medium_dir, "labels") if row["quality"]
    }
    words = [
        word
        for row in base_rows
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
        for word in row["text"].split()
    ]
    original, passage, *other_texts = (
        " ".join(sample) for sample in np.random.default_rng(0).choice(words, (5, 200))
    )
    passage = " ".join(passage.split()[:51])
    low_quality_text = other_texts[0].upper().replace(" ", "!! ")
    injected_texts = [
        low_quality_text,
        original,
        original,
        replace_random_words(original, 2, 0),
        f"{other_texts[1]} {passage}",
        f"{passage} {other_texts[2]}",
    ]
    rows = base_rows + [
        {"doc_id": doc_id, "text": text, "source": "src0"}
        for doc_id, text in enumerate(injected_texts, JUNK)
    ]
    rows += [
        row._asdict() | {"doc_id": row.doc_id and row.doc_id + 20_000}
        for row in odd_rows
    ]

    data_dir = write_data_dir(tmp_path_factory.mktemp("corpus"), medium_dir, rows)
    work_dir = tmp_path_factory.mktemp("work")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "work_folder", lambda *_: str(work_dir))
        corpus_pipeline.run(spark, data_dir)
    results = (
        pq.read_table(work_dir / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    )
    return [read_table_rows(data_dir, "documents"), *results]


def as_docs(rows: list[dict]) -> list[Doc]:
    return [Doc(row["doc_id"], row["text"], row["source"]) for row in rows]


def test_all_stages_except_last_preserve_columns(stages):
    for rows in stages[1:-1]:
        assert list(rows[0]) == list(stages[0][0]) and {
            row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES
        } == {"own"}


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    stages, medium_dir
):
    retained_ids = {row["doc_id"] for row in stages[1]}
    labels = [
        row for row in read_table_rows(medium_dir, "labels") if row["doc_id"] < 500
    ]
    assert JUNK not in retained_ids and retained_ids >= {
        ORIGINAL,
        COPY,
        NEAR_COPY,
        QUOTING,
        QUOTING_TOO,
    }
    assert (
        np.mean([(row["doc_id"] in retained_ids) == row["quality"] for row in labels])
        > 0.98
    )


def test_deduplication_keeps_one_document_per_group(stages):
    before, after = map(as_docs, stages[1:3])
    expected = {
        doc
        for doc, result in zip(before, brute_force.near_duplicates(before, 5))
        if result["kept"]
    }
    assert Counter(after) == Counter(expected)
    assert {doc.doc_id for doc in after} & {ORIGINAL, COPY, NEAR_COPY} == {ORIGINAL}


def test_removes_repeated_passages_and_leaves_other_texts_unchanged(stages):
    before, after = map(as_docs, stages[2:4])
    expected = brute_force.repeats([doc.text for doc in before], 200)
    unchanged = {doc for doc, result in zip(before, expected) if not result["spans"]}
    assert set(before) & set(after) == unchanged and ORIGINAL in {
        doc.doc_id for doc in unchanged
    }
    for row in (row for row in stages[3] if row["doc_id"] in (QUOTING, QUOTING_TOO)):
        assert len(row["text"].split()) == 200 and row["n_chars"] == len(row["text"])


def test_mixing_upsamples_some_documents_and_drops_others(stages):
    before = set(as_docs(stages[3]))
    sample_counts = Counter(as_docs(stages[4]))
    assert set(sample_counts) < before and 1 < max(sample_counts.values()) <= 3


def test_every_sampled_document_is_packed(stages, ids_of):
    packed_ids = np.concatenate(
        [np.frombuffer(chunk["ids"], "<u4") for chunk in stages[5]]
    )
    assert Counter(packed_ids.tolist()) == Counter(
        token for row in stages[4] for token in [*ids_of(row["text"]), 2]
    )


def test_empty_input_returns_no_sequences(spark, medium_dir, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_data_dir(tmp_path, medium_dir, []))
        )
        == []
    )

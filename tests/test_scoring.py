"""Tests for scoring, ablation, nearest neighbours and prediction line parsing."""

import json
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from genofeat import schemas
from genofeat.functions.vectors import FeatureLayout
from genofeat.jobs.examine import examine
from genofeat.jobs.load_predictions import load_predictions, read_result_files
from genofeat.operators.features import to_sparse_vectors
from genofeat.operators.predictions import parse_lines
from tests import invented
from tests.brute_force import AUTOSOMES, bags_of

PROBABILITIES_JSON_FIELD = '"probabilities": [0, 1e-1, 0.25, 1, 1.0]'

# Synthetic prediction lines mapped to the expected sample name. Most are deliberately invalid and map to None.
JSON_LINE_CASES = {
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}}}': "a",
    f' \t{{ {PROBABILITIES_JSON_FIELD} , "more": [{{"key": 1}}], "more": 2, "key" : " a " }}\r\n': " a ",
    f'{{"k\\u0065y": "\\u00e9\\n\\"\\ud834\\udd1e", {PROBABILITIES_JSON_FIELD}}}': 'é\n"\U0001d11e',
    f'{{"key": "", "_end": "anything", {PROBABILITIES_JSON_FIELD}}}': "",
    f'{{"key": "a", "_end": {{"x": [1]}}, {PROBABILITIES_JSON_FIELD}}}': "a",
    f'{{"key": 5, {PROBABILITIES_JSON_FIELD}}}': None,
    f'{{"key": ["a"], {PROBABILITIES_JSON_FIELD}}}': None,
    f'{{"key": null, {PROBABILITIES_JSON_FIELD}}}': None,
    f'{{"KEY": "a", {PROBABILITIES_JSON_FIELD}}}': None,
    f"{{'key': 'a', {PROBABILITIES_JSON_FIELD}}}": None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD},}}': None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}}} x': None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}}}]': None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}}},{{"_end": 1}}]': None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}}},{{"key": "b", {PROBABILITIES_JSON_FIELD}}}': None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}}}{{"key": "b", {PROBABILITIES_JSON_FIELD}}}': None,
    f'[{{"key": "a", {PROBABILITIES_JSON_FIELD}}}]': None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}, "more": [1': None,
    f'{{"key": "a", {PROBABILITIES_JSON_FIELD}, "more": tru}}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, NaN]}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, "NaN"]}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, "1"]}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, true]}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, [1]]}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, 1, "x"]}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, .5]}': None,
    '{"key": "a", "probabilities": [0, 0, 0, 0, 1.0001]}': None,
    '{"key": "a", "probabilities": 1}': None,
    "": None,
}


def test_only_strict_json_lines_are_valid(spark):
    parsed = parse_lines(
        spark.createDataFrame([(line,) for line in JSON_LINE_CASES], "json_line string")
    ).collect()
    assert {row.json_line: row.sample_name for row in parsed} == JSON_LINE_CASES
    assert {(row.is_valid, row.predicted) for row in parsed} == {
        (True, "EUR"),
        (False, None),
    }


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    rows = [
        {
            "line_id": line_id,
            "job_name": "job",
            "written_at": invented.BASE_TIMESTAMP,
            "json_line": line,
        }
        for line_id, line in enumerate(JSON_LINE_CASES)
    ]
    output_dir = load_predictions(
        invented.frame(spark, rows, schemas.PREDICTION_LINES_SCHEMA), str(tmp_path)
    ).folder
    quarantined = {
        row.json_line
        for row in spark.read.parquet(f"{output_dir}/table=quarantine").collect()
    }
    assert quarantined == {
        line for line, name in JSON_LINE_CASES.items() if name is None
    }
    assert spark.read.parquet(f"{output_dir}/table=results").count() == len(
        JSON_LINE_CASES
    ) - len(quarantined)


def test_report_files_are_globally_sorted(spark, settings, tmp_path):
    predictions = spark.range(500).selectExpr(
        "string(id) AS sample_name", "array(1d, 0d) AS probabilities"
    )
    attributes = spark.range(500).selectExpr(
        "string(id) AS name", "id * 7919 % 500 AS place"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output_dir = examine(
            predictions, attributes, str(tmp_path), "name", ["place"], ["yes", "no"]
        ).folder
    parts = [
        spark.read.parquet(str(path)).collect()
        for path in sorted(Path(output_dir).glob("*.parquet"))
    ]
    assert len(parts) > 1
    assert [(row.place, row.sort_position) for part in parts for row in part] == [
        (n, n + 1) for n in range(500)
    ]


def test_text_words_are_bucketed_as_unsigned(spark):
    records = invented.frame(
        spark,
        [invented.record(1, {"variants_X": [-740511242572613738]})],
        schemas.STORED_RECORDS_SCHEMA,
    )
    layouts = (
        FeatureLayout(("variants_X",), text_words=text_words)
        for text_words in (True, False)
    )
    assert [
        to_sparse_vectors(records, layout).first().indices for layout in layouts
    ] == [[37878], [86262]]


def check_neighbours_and_get_precision(
    neighbours: list[dict], queries: dict, candidates: dict, top_k: int
) -> float:
    """Validate ranks and similarities, and return the fraction of neighbours among the exact ``top_k`` nearest."""
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in candidates.values()]
    )
    rows_by_query, hits = defaultdict(list), []
    for row in neighbours:
        rows_by_query[row["record_id"]].append(row)
    assert rows_by_query.keys() == queries.keys()
    for record_id, rows in rows_by_query.items():
        similarities = dict(
            zip(
                candidates,
                unit_vectors @ queries[record_id] / np.linalg.norm(queries[record_id]),
                strict=True,
            )
        )
        rows.sort(key=lambda row: (-row["similarity"], row["neighbour_id"]))
        assert [row["neighbour_rank"] for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row["neighbour_id"] for row in rows}) == len(rows)
        assert [row["similarity"] for row in rows] == pytest.approx(
            [similarities[row["neighbour_id"]] for row in rows]
        )
        threshold = sorted(similarities.values(), reverse=True)[:top_k][-1]
        hits += [similarities[row["neighbour_id"]] >= threshold - 1e-12 for row in rows]
    return np.mean(hits)


def test_current_prediction_is_last_line_of_latest_file(spark, tmp_path):
    def make_json_line(predicted: int) -> str:
        return (
            json.dumps({"key": "a", "probabilities": np.eye(5)[predicted].tolist()})
            + "\n"
        )

    (tmp_path / "job").mkdir()
    for name, mtime, text in (
        ("a.json", 2_000, make_json_line(1) * 50 + make_json_line(2)),
        ("b.json", 1_000, make_json_line(3)),
    ):
        (tmp_path / "job" / name).write_text(text)
        os.utime(tmp_path / "job" / name, (mtime, mtime))
    loaded = load_predictions(
        read_result_files(spark, f"{tmp_path}/job"), f"{tmp_path}/out"
    ).rows
    assert [row.predicted for row in loaded.filter("is_current").collect()] == ["EAS"]

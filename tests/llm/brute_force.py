"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(ids: list, edges) -> list:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def near_duplicates(rows, shingle_size: int) -> list[dict]:
    shingle_sets = [get_shingles(row.text, shingle_size) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 0 < 80 * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        {
            "doc_id": row.doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": row.doc_id == component_id,
        }
        for row, shingles, component_id in zip(
            rows,
            shingle_sets,
            find_connected_components([row.doc_id for row in rows], edges),
            strict=True,
        )
    ]


def repeats(texts: list, window_size: int) -> list[dict]:
    """Return each text's duplicate ``spans`` and the bytes ``kept`` after removing them."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = True
        runs = [
            [*run]
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        spans = [{"start": run[0], "length": len(run)} for run in runs]
        results.append(
            {
                "spans": spans,
                "kept": np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            }
        )
    return results


def get_best_fit_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted remaining capacities of the windows after best-fit-decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return sorted(remaining_capacities)

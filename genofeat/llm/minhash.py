"""Near-duplicate document detection with bottom-k MinHash.

1. Sketch each document as the k smallest hashes of its shingles, using a single hash function.
   Documents with identical shingle sets are deduplicated into one *node*.
2. Build an inverted index of sketch values to find overlapping nodes. Near duplicates share so many
   values that they must have one of their rarest in common, so a node is indexed only under those
   (prefix filtering) and only with sets of similar size (length filtering). This keeps common
   shingles from producing long posting lists.
3. Pick the most representative node of each posting list as its leader, and merge lists with the same
   leader into a *group*. Compare all members with the leader first, which connects a large cluster of
   near duplicates in linear time. Then compare members that are still in different components pairwise.
4. For each candidate pair, estimate the similarity from the sketch of the union. Unless the estimate
   rules the pair out, compute the exact similarity from the full texts.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from genofeat.llm import frames
from genofeat.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from genofeat.llm.batches import (
    Texts,
    to_binary_column,
    to_list_column,
    numbers,
    iter_text_chunks,
)
from genofeat.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_sets,
    with_component_ids,
)
from genofeat.llm.sketches import PADDING, Similarity, build_shingle_sets
from genofeat.llm.tiles import Tiles, assign_tiles, map_tiles
from genofeat.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
)

SKETCH_FIELDS = f"doc {frames.DOC_KEY_TYPE}, n_shingles long, digest binary, sketch array<long>, rounded binary"
CANDIDATE_FIELDS = f"tile long, node long, component long, doc {frames.DOC_KEY_TYPE}, partners array<int>"

# One side of a tile holds about a thousand short documents, or half a million shingles.
WEIGHT_PER_DOCUMENT, BLOCK_WEIGHT = 2**9, 2**19


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle
    is ``shingle_words`` ASCII-lowercased words, or all words of a shorter text. Each connected component
    is identified by its smallest document id, and that document is kept. There are no false positives. A
    pair exactly at the threshold is missed with probability at most ``miss_rate``, and more similar pairs
    are missed far less often.

    Texts that are null or have no words never match. Rows with null or duplicate ids are processed like
    any other; ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    similarity = Similarity.of(shingle_words, threshold, sketch_size, miss_rate)
    doc_id = col("doc.doc_id")
    return _assign_components(docs, similarity).select(
        doc_id,
        "n_shingles",
        "component_id",
        doc_id.eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all input columns, deduplicated by id and text."""
    components = _assign_components(
        docs, Similarity.of(shingle_words, threshold, sketch_size, miss_rate)
    )
    representatives = components.filter(
        col("doc.doc_id").eqNullSafe(col("component_id"))
    )
    deduplicated = latest_per_key(
        frames.nest_input_columns(docs, frames.document_key()), ["doc"], ["doc"]
    )
    return frames.restore_input_columns(
        deduplicated.join(representatives.select("doc"), "doc", "semi")
    )


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each row to a connected component, returning ``doc``, ``n_shingles`` and ``component_id``."""
    texts = docs.select(frames.document_key(), frames.text())
    with frames.Scratch(docs.sparkSession) as scratch:
        sketches = scratch.table(
            texts.mapInArrow(partial(_compute_sketches, similarity), SKETCH_FIELDS)
        )
        nodes, rows = scratch.table(_deduplicate_shingle_sets(sketches)), scratch.table(
            sketches.drop("sketch", "rounded")
        )
        scratch.drop(sketches)
        postings = scratch.table(
            _apply_prefix_filter(
                _build_inverted_index(scratch, nodes), nodes, similarity
            )
        )
        members = scratch.table(_build_candidate_groups(postings, similarity))
        find_edges = partial(_find_similarity_edges, scratch, texts, nodes, similarity)

        leader_components = connected_components(
            find_edges(_pair_with_leaders(members))
        )
        edges = find_edges(
            scratch.table(_pair_across_components(members, leader_components))
        ).union(leader_components)
        labeled_nodes = with_component_ids(
            nodes.select("node", "digest", col("doc.doc_id").alias("first_id")), edges
        )
        rows = lookup_join(rows, labeled_nodes, ["digest"], "left")
        component_id = coalesce("component_id", "doc.doc_id").alias("component_id")
        return frames.checkpoint_and_free_shuffles(
            rows.select("doc", "n_shingles", component_id)
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the document with the smallest id for each non-empty shingle set and assign it a node id."""
    digest_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("doc.doc_id"), "doc.text_hash"
    )
    ranked = sketches.filter("n_shingles > 0").withColumn(
        "place", row_number().over(digest_window)
    )
    return (
        ranked.filter("place = 1")
        .drop("place")
        .withColumn("node", monotonically_increasing_id())
    )


def _build_inverted_index(scratch: frames.Scratch, nodes: DataFrame) -> DataFrame:
    """Return the posting lists with at least two nodes, as rows of ``value``, ``node`` and list ``length``."""
    postings = nodes.select("node", explode("sketch").alias("value"))
    list_lengths = scratch.table(
        postings.groupBy("value").agg(count("*").alias("length")).filter("length > 1")
    )
    return scratch.table(lookup_join(postings, list_lengths, ["value"]))


def _apply_prefix_filter(
    postings: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the postings for each node's rarest shared values. The dropped values are too few for a match alone."""
    values_by_frequency = sort_array(collect_list(struct("length", "value")))["value"]
    shared_values = postings.groupBy("node").agg(values_by_frequency.alias("values"))
    threshold = similarity.threshold
    min_overlap = least(
        ceil(col("n_shingles") * threshold.numerator / threshold.denominator),
        lit(similarity.min_shared),
    )
    prefix = F.slice(
        "values", 1, greatest(size("values") - min_overlap + 1, lit(0)).cast("int")
    )
    return shared_values.join(nodes, "node").select(
        "node",
        "n_shingles",
        size("values").alias("n_shared"),
        explode(prefix).alias("value"),
    )


def _build_candidate_groups(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Group posting lists by leader, returning ``group``, ``node`` and ``n_shingles``.

    A list's leader is its node with the most shared values. Lists are bucketed by set size, and each node
    is placed in its own bucket and in that of its largest possible match.
    """
    max_log_ratio = 1e-9 - math.log(similarity.threshold)
    size_buckets = sequence(
        *(
            floor((log("n_shingles") + offset) / (2 * max_log_ratio))
            for offset in (0, max_log_ratio)
        )
    )
    postings = postings.withColumn("band", explode(size_buckets)).withColumn(
        "list", xxhash64("value", "band")
    )
    leader = F.max(struct("n_shared", "node"))["node"].alias("group")
    leaders = (
        postings.groupBy("list")
        .agg(leader, count("*").alias("length"))
        .filter("length > 1")
    )
    return (
        lookup_join(postings, leaders, ["list"])
        .select("group", "node", "n_shingles")
        .distinct()
    )


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    is_leader = col("node") == col("group")
    return members.withColumns(
        {"component": col("node"), "is_left": is_leader, "is_right": ~is_leader}
    )


def _pair_across_components(
    members: DataFrame, leader_components: DataFrame
) -> DataFrame:
    """Pair non-leaders outside their group's largest component (left) with all of its non-leaders (right)."""
    non_leaders = members.filter("node != group").join(
        leader_components, "node", "left"
    )
    non_leaders = non_leaders.withColumn("component", coalesce("root", "node")).drop(
        "root"
    )
    sizes = non_leaders.groupBy("group", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    split_groups = (
        sizes.groupBy("group")
        .agg(largest, count("*").alias("n_components"))
        .filter("n_components > 1")
    )
    side_flags = {"is_left": col("component") != col("largest"), "is_right": lit(True)}
    return (
        lookup_join(non_leaders, split_groups, ["group"])
        .withColumns(side_flags)
        .drop("largest", "n_components")
    )


def _find_similarity_edges(
    scratch: frames.Scratch,
    texts: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    members: DataFrame,
) -> DataFrame:
    """Return edges between the components of matching left and right members.

    Each text is shuffled once per tile rather than once per pair.
    """
    tiled = assign_tiles(members, col("n_shingles") + WEIGHT_PER_DOCUMENT, BLOCK_WEIGHT)
    sketches = tiled.drop("group").join(nodes.select("node", "doc", "rounded"), "node")
    candidates = scratch.table(
        map_tiles(
            sketches, partial(_filter_candidate_pairs, similarity), CANDIDATE_FIELDS
        )
    )

    candidate_hashes = broadcast_if_small(candidates.select("doc.text_hash").distinct())
    candidate_texts = latest_per_key(
        texts.join(candidate_hashes, col("doc.text_hash") == col("text_hash"), "semi"),
        ["doc"],
        ["doc"],
    )
    return scratch.table(
        map_tiles(
            candidates.join(candidate_texts, "doc"),
            partial(_verify_candidate_pairs, similarity),
            EDGE_SCHEMA,
        )
    )


def _compute_sketches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        sketches = shingle_sets.bottom(similarity.sketch_size)
        yield pa.record_batch(
            {
                "doc": rows["doc"],
                "n_shingles": shingle_sets.sizes,
                "digest": to_binary_column(
                    shingle_sets.digests().ravel(), 2 * np.arange(len(rows) + 1)
                ),
                "sketch": to_list_column(*sketches),
                "rounded": to_binary_column(sketches.rounded(), sketches.offsets),
            }
        )


def _filter_candidate_pairs(
    similarity: Similarity, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of pairs that pass the length and sketch filters.

    Each left row lists its ``partners`` as relative offsets within the output rows.
    """
    rows = tiles.rows
    components, sizes, is_left = (
        numbers(rows[name]) for name in ("component", "n_shingles", "is_left")
    )
    sketches = np.full((len(rows), similarity.sketch_size), PADDING)
    sketches[np.arange(similarity.sketch_size) < sizes[:, None]] = Texts.of(
        rows["rounded"]
    ).data.view(PADDING.dtype)

    candidate_pairs = [np.zeros((2, 0), np.int32)]
    for left, right in tiles.pairs():
        is_eligible = (components[left] != components[right]) & (
            (left < right) | ~is_left[right]
        )
        is_eligible &= similarity.reached(
            np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        )
        pairs = np.array([left[is_eligible], right[is_eligible]], np.int32)
        candidate_pairs.append(pairs[:, similarity.is_plausible(*sketches[pairs])])

    left, right = pairs = np.concatenate(candidate_pairs, axis=1)
    is_candidate = np.zeros(len(rows), bool)
    is_candidate[pairs] = True
    positions = is_candidate.cumsum(dtype=np.int32)
    partners = to_list_column(
        positions[right] - positions[left],
        lengths_to_offsets(np.bincount(left, minlength=len(rows))),
    )
    yield rows.select(["tile", "node", "component", "doc"]).append_column(
        "partners", partners
    ).filter(is_candidate)


def _verify_candidate_pairs(
    similarity: Similarity, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity and yield a reduced edge set with the same connectivity."""
    rows = tiles.rows
    shingle_sets = [
        build_shingle_sets(texts, similarity.shingle_words)
        for texts in Texts.of(rows["text"]).portions()
    ]
    sizes = np.concatenate([chunk.sizes for chunk in shingle_sets])
    encoded = pa.array(
        np.concatenate([chunk.values for chunk in shingle_sets])
    ).dictionary_encode()
    shingles = numbers(encoded.indices)
    offsets = lengths_to_offsets(sizes)
    components, component_indices = np.unique(
        numbers(rows["component"]), return_inverse=True
    )
    roots = np.arange(len(components))
    in_row = np.zeros(len(encoded.dictionary), bool)

    partner_offsets = lengths_to_offsets(numbers(rows["partners"].value_lengths()))
    all_partners = offsets_to_row_indices(partner_offsets) + numbers(
        rows["partners"].flatten()
    )
    for row in np.flatnonzero(np.diff(partner_offsets)).tolist():
        partners = all_partners[partner_offsets[row] : partner_offsets[row + 1]]
        partners = partners[
            roots[component_indices[partners]] != roots[component_indices[row]]
        ]
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        n_shared = row_sums(
            in_row[shingles[concat_ranges(offsets[partners], sizes[partners])]],
            lengths_to_offsets(sizes[partners]),
        )
        in_row[row_shingles] = False
        matches = partners[
            similarity.reached(n_shared, sizes[row] + sizes[partners] - n_shared)
        ]
        union_sets(
            roots,
            component_indices[matches],
            np.full(len(matches), component_indices[row]),
        )
    yield pa.record_batch({"node": components, "other": components[roots]}).filter(
        components != components[roots]
    )

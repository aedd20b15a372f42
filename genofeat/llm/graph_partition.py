"""Split the k-nearest-neighbour graph of a bounded sample into balanced partitions with a small edge cut."""

import numpy as np

from genofeat.llm.arrays import concat_ranges, run_offsets
from genofeat.llm.vectors import PRODUCT_BATCH_SIZE

SMOOTHING_STEPS, SWAP_ROUNDS = 20, 20


def build_knn_graph(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest neighbours, including itself."""
    unit_vectors, k = unit_vectors.astype(np.float32), min(k, len(unit_vectors))
    blocks = np.array_split(
        unit_vectors, len(unit_vectors) ** 2 // PRODUCT_BATCH_SIZE + 1
    )
    return np.concatenate(
        [np.argpartition(block @ unit_vectors.T, -k)[:, -k:].copy() for block in blocks]
    )


def partition_graph(neighbours: np.ndarray, depth: int, seed: int = 0) -> np.ndarray:
    """Assign each node to one of ``2 ** depth`` partitions. Partition sizes differ by at most one."""
    rng = np.random.default_rng(seed)
    sources = np.arange(len(neighbours)).repeat(neighbours.shape[1])
    sources, targets = np.append(sources, neighbours), np.append(neighbours, sources)
    sources, targets = sources[sources != targets], targets[sources != targets]
    part_ids = np.zeros(len(neighbours), np.int64)
    for level in range(depth):
        is_internal = part_ids[sources] == part_ids[targets]
        part_ids = _bisect(part_ids, sources[is_internal], targets[is_internal], rng)
        for _ in range(SWAP_ROUNDS if level == depth - 1 else SWAP_ROUNDS // 4):
            _refine_by_swaps(part_ids, 2 << level, sources, targets, rng)
    return part_ids


def _bisect(
    part_ids: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Approximate spectral bisection: smooth random noise along edges, then split each partition at its median."""
    signal = rng.standard_normal(len(part_ids))
    sizes = np.bincount(part_ids)
    degrees = np.bincount(sources, minlength=len(part_ids)) + 1
    for _ in range(SMOOTHING_STEPS):
        signal = (
            signal + np.bincount(sources, signal[targets], len(part_ids))
        ) / degrees
        signal -= (np.bincount(part_ids, signal) / sizes)[part_ids]
    rank = np.empty_like(part_ids)
    rank[np.lexsort((signal, part_ids))] = concat_ranges(0, sizes)
    return 2 * part_ids + (2 * rank >= sizes[part_ids])


def _refine_by_swaps(
    part_ids: np.ndarray,
    n_parts: int,
    sources: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Swap pairs of nodes between partitions in place when doing so reduces the edge cut.

    Only a random half of the nodes are candidates, since moving all neighbours at once would cancel their gains.
    """
    candidates = np.flatnonzero(rng.random(len(part_ids)) < 0.5)
    edge_counts = np.bincount(
        sources * n_parts + part_ids[targets], minlength=len(part_ids) * n_parts
    ).reshape(-1, n_parts)[candidates]
    rows = np.arange(len(candidates))
    from_part = part_ids[candidates]
    internal_degree = edge_counts[rows, from_part]
    edge_counts[rows, from_part] = -1
    to_part = edge_counts.argmax(axis=1)
    gains = edge_counts[rows, to_part] - internal_degree

    # Pair candidates moving in opposite directions between the same two partitions, highest gain first.
    order = np.lexsort((-gains, from_part * n_parts + to_part))
    candidates = candidates[order]
    from_part = from_part[order]
    to_part = to_part[order]
    gains = gains[order]
    rank = concat_ranges(0, np.diff(run_offsets(from_part * n_parts + to_part)))
    boundary_id = np.minimum(from_part, to_part) * n_parts + np.maximum(
        from_part, to_part
    )
    _, pair_ids, pair_sizes = np.unique(
        boundary_id * len(part_ids) + rank, return_inverse=True, return_counts=True
    )
    should_swap = ((pair_sizes == 2) & (np.bincount(pair_ids, gains) > 0))[pair_ids]
    part_ids[candidates[should_swap]] = to_part[should_swap]

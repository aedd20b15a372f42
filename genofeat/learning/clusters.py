"""k-means clustering of marker vectors.

With thousands of noisy markers, randomly initialised k-means quickly gets stuck in a local minimum.
Centroids are therefore initialised on the leading principal axes, where the populations are well
separated, and then refined with Lloyd's algorithm on the full vectors.
"""

import logging
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from genofeat import runtime
from genofeat.learning.components import PrincipalAxes, compute_principal_axes
from genofeat.learning.markers import MarkerPanel, marker_panel, with_presence_vector
from genofeat.linalg.matrix import KeyedMatrix

MAX_ITERATIONS = 50
REASSIGNMENT_TOLERANCE = 0.002
DISTANCE_TOLERANCE = 1e-9

# The panel is summarised on a grid of at most 16**4 cells, each half a standard deviation wide.
GRID_AXES = 4
GRID_REACH = 8
CELLS_PER_DEVIATION = 2
GRID_CELLS = (2 * GRID_REACH) ** GRID_AXES
SEEDING_RESTARTS, SEEDING_ITERATIONS = 20, 20

log = logging.getLogger(__name__)


def cluster_records(records: DataFrame, k: int) -> DataFrame:
    """Replace ``features`` with ``cluster_num`` and the ``squared_distance`` to the cluster mean.

    Clusters are numbered in order of their smallest ``record_id``. Fewer than ``k`` clusters are
    returned only if there are fewer than ``k`` distinct vectors.
    """
    with marker_panel(records) as panel:
        axes = compute_principal_axes(panel, GRID_AXES)
        seeds = _init_centroids(*_summarise_grid(panel, axes), k)
        centroids = panel.means.map(
            lambda _, mean, directions: mean + directions @ seeds.T, k, axes.directions
        )
        stacked_centroids = _refine_centroids(panel, centroids)

    assigned_df = stacked_centroids.multiply(
        with_presence_vector(records),
        "_placed",
        partial(_get_cluster_and_distance, _squared_norms(stacked_centroids), k),
    )
    clustered_df = runtime.checkpoint(
        assigned_df.withColumns(
            {
                "cluster_num": col("_placed")[0].cast("int"),
                "squared_distance": col("_placed")[1],
            }
        )
    )
    cluster_min_ids = sorted(
        clustered_df.groupBy("cluster_num").agg(F.min("record_id")).collect(),
        key=lambda row: row[1],
    )
    cluster_order = lit([row.cluster_num for row in cluster_min_ids]).cast("array<int>")
    new_cluster_num = (array_position(cluster_order, col("cluster_num")) - 1).cast(
        "int"
    )
    return clustered_df.withColumn("cluster_num", new_cluster_num).drop("_placed")


def _refine_centroids(panel: MarkerPanel, centroids: KeyedMatrix) -> KeyedMatrix:
    """Run Lloyd's algorithm until the reassignment rate is within tolerance, up to ``MAX_ITERATIONS``.

    Returns the centroids used for assignment, stacked with the resulting cluster means and a column of ones.
    """
    k, prev_centroids = centroids.width, None
    for _ in range(MAX_ITERATIONS):
        stacked_centroids = (prev_centroids or centroids).map(
            _stack_centroids, 2 * k + 1, centroids
        )
        sums, totals = stacked_centroids.feed_back(
            panel.blocks,
            partial(_assign_clusters, _squared_norms(stacked_centroids), k),
            k,
            k + 1,
        )
        cluster_sizes = totals[:k]
        n_reassigned = totals[k]
        farthest = (
            None
            if cluster_sizes.all()
            else _find_farthest_vector(panel, stacked_centroids, k)
        )
        if (
            prev_centroids
            and farthest is None
            and n_reassigned <= REASSIGNMENT_TOLERANCE * panel.blocks.n_records
        ):
            break
        prev_centroids = centroids
        centroids = centroids.map(partial(_update_centroids, cluster_sizes), k, sums)
        if farthest is not None:
            prev_centroids = None
            centroids = centroids.map(
                partial(_reseed_centroid, farthest, int(cluster_sizes.argmin())), k
            )
    else:
        log.warning("the clusters have not settled after %d passes", MAX_ITERATIONS)
    return stacked_centroids


def _find_farthest_vector(
    panel: MarkerPanel, stacked_centroids: KeyedMatrix, k: int
) -> np.ndarray | None:
    """Return the marker ids of the record farthest from its nearest centroid, or None if all lie on a centroid."""
    squared_norms = _squared_norms(stacked_centroids)
    distances_df = stacked_centroids.multiply(
        with_presence_vector(panel.records).select(
            "vector", col("vector.indices").alias("ids")
        ),
        "distance",
        lambda products: _squared_distances(squared_norms, products)[:, k:].min(
            axis=1, keepdims=True
        ),
    )
    farthest = distances_df.orderBy(desc("distance"), "ids").first()
    return (
        np.array(farthest.ids, np.int64)
        if farthest and farthest.distance[0] > DISTANCE_TOLERANCE
        else None
    )


def _summarise_grid(
    panel: MarkerPanel, axes: PrincipalAxes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean coordinates and record count of each non-empty grid cell."""
    cell_widths = (
        np.sqrt(np.where(axes.variances > 0, axes.variances, 1)) / CELLS_PER_DEVIATION
    )
    aggregate_cells = partial(_aggregate_grid_cells, axes.centre, cell_widths)
    cells = axes.directions.feed_back(
        panel.blocks, aggregate_cells, 1, GRID_CELLS * (GRID_AXES + 1)
    )[1].reshape(GRID_CELLS, -1)
    nonempty_cells = cells[cells[:, -1] > 0]
    return nonempty_cells[:, :-1] / nonempty_cells[:, -1:], nonempty_cells[:, -1]


def _aggregate_grid_cells(
    centre: np.ndarray, cell_widths: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return placeholder zeros for ``feed_back``, plus the coordinate sums and record count of each cell."""
    coordinates = products - centre
    bin_indices = np.floor(coordinates / cell_widths).astype(np.int64) + GRID_REACH
    cell_indices = np.ravel_multi_index(
        tuple(bin_indices.T), (2 * GRID_REACH,) * GRID_AXES, mode="clip"
    )
    sums = np.zeros((GRID_CELLS, GRID_AXES + 1))
    np.add.at(
        sums, cell_indices, np.column_stack([coordinates, np.ones(len(cell_indices))])
    )
    return np.zeros((len(cell_indices), 1)), sums.ravel()


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on the grid summary."""
    if len(points) <= k:
        return np.resize(points, (k, GRID_AXES))
    rng = np.random.default_rng(0)

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centroids) < k:
            sampling_weights = weights * compute_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(SEEDING_ITERATIONS):
            membership = (
                np.eye(k)[compute_distances(centroids).argmin(axis=1)]
                * weights[:, None]
            )
            centroids = _update_centroids(
                membership.sum(axis=0), None, centroids.T, points.T @ membership
            ).T
        return centroids

    candidates = (run_kmeans() for _ in range(SEEDING_RESTARTS))
    return min(
        candidates,
        key=lambda centroids: weights @ compute_distances(centroids).min(axis=1),
    )


def _squared_norms(matrix: KeyedMatrix) -> np.ndarray:
    return matrix.total(lambda _, rows: (rows**2).sum(axis=0), matrix.width)


def _stack_centroids(_, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    return np.hstack([previous, current, np.ones((len(current), 1))])


def _squared_distances(squared_norms: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids. The last product is the vector's marker count (its squared norm)."""
    return np.maximum(products[:, -1:] - 2 * products[:, :-1] + squared_norms[:-1], 0)


def _find_nearest_centroid(distances: np.ndarray) -> np.ndarray:
    """Return the first centroid index within tolerance of the nearest, so floating-point error never breaks a tie."""
    return (
        distances <= distances.min(axis=1, keepdims=True) + DISTANCE_TOLERANCE
    ).argmax(axis=1)


def _assign_clusters(
    squared_norms: np.ndarray, k: int, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _squared_distances(squared_norms, products)
    prev_assignments = _find_nearest_centroid(distances[:, :k])
    assignments = _find_nearest_centroid(distances[:, k:])
    membership = np.eye(k)[assignments]
    return membership, np.append(
        membership.sum(axis=0), (prev_assignments != assignments).sum()
    )


def _get_cluster_and_distance(
    squared_norms: np.ndarray, k: int, products: np.ndarray
) -> np.ndarray:
    distances = _squared_distances(squared_norms, products)
    assignments = _find_nearest_centroid(distances[:, :k])
    return np.column_stack(
        [assignments, distances[np.arange(len(assignments)), k + assignments]]
    )


def _update_centroids(
    cluster_sizes: np.ndarray, _, centroids: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    return np.where(cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids)


def _reseed_centroid(
    ids: np.ndarray, cluster: int, keys: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.where(
        np.arange(centroids.shape[1]) == cluster, np.isin(keys, ids)[:, None], centroids
    )

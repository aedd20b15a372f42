"""Principal component analysis (PCA) of marker vectors using subspace iteration.

A genome has millions of markers, so the covariance matrix is never materialised. Instead, each pass
applies it to a tall-and-skinny basis as ``X.T @ (X @ basis)``, until the leading axes converge.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from genofeat.learning.markers import MarkerPanel
from genofeat.linalg.batches import keyed_noise
from genofeat.linalg.matrix import KeyedMatrix

N_OVERSAMPLES = 12
MAX_ITERATIONS = 100
RESIDUAL_TOLERANCE = 0.01
EPSILON = 1e-12

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit-length axes as the columns of ``directions``, by descending variance. Zero-variance axes are all zeros."""

    directions: KeyedMatrix
    centre: np.ndarray
    variances: np.ndarray

    def project(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace each row's presence ``vector`` with an array of its projected coordinates in ``output_col``."""
        centre = self.centre
        return self.directions.multiply(
            df, output_col, lambda products: products - centre
        )


def compute_principal_axes(panel: MarkerPanel, n_components: int) -> PrincipalAxes:
    """Compute the top ``n_components`` principal axes of the panel."""
    means = panel.means
    width = n_components + N_OVERSAMPLES
    subspace = means.map(lambda keys, _: keyed_noise(keys, width, seed=0), width)
    gram = _inner_products(subspace, subspace)
    for _ in range(MAX_ITERATIONS):
        basis = _right_multiply(subspace, _whitening_matrix(gram))
        centre_block = partial(
            _centre_projections,
            _inner_products(means, basis),
            max(panel.blocks.n_records, 1),
        )
        subspace, covariance = basis.feed_back(
            panel.blocks, centre_block, width, width * width
        )
        gram = _inner_products(subspace, subspace)

        eigendecomposition = np.linalg.eigh(covariance.reshape(width, width))
        variances, rotation = (
            part[..., ::-1][..., :n_components] for part in eigendecomposition
        )
        residuals = np.diag(rotation.T @ gram @ rotation) - variances**2
        if np.all(residuals <= (RESIDUAL_TOLERANCE * variances) ** 2 + EPSILON):
            break
    else:
        log.warning(
            "the principal axes have not settled after %d passes", MAX_ITERATIONS
        )
    has_variance = variances > EPSILON * max(variances[0], 1)
    directions = _right_multiply(basis, rotation * has_variance)
    return PrincipalAxes(
        directions, _inner_products(means, directions), variances * has_variance
    )


def _centre_projections(
    centre: np.ndarray, n_records: int, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coordinates = products - centre
    return coordinates / n_records, (coordinates.T @ coordinates).ravel() / n_records


def _inner_products(left: KeyedMatrix, right: KeyedMatrix) -> np.ndarray:
    return left.total(lambda _, a, b: a.T @ b, left.width * right.width, right).reshape(
        left.width, right.width
    )


def _right_multiply(matrix: KeyedMatrix, local_matrix: np.ndarray) -> KeyedMatrix:
    return matrix.map(lambda _, rows: rows @ local_matrix, local_matrix.shape[1])


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalises columns with this Gram matrix, zeroing linearly dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > EPSILON * max(eigenvalues[-1], EPSILON)
    return (
        eigenvectors
        * is_independent
        / np.sqrt(np.where(is_independent, eigenvalues, 1))
    )

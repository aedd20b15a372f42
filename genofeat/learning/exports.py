"""Convert networks to and from weights tables, and export models for downstream jobs.

A weights table (:data:`genofeat.schemas.WEIGHTS_SCHEMA`) has one row per matrix row: one per feature
and bucket for ``embedding``, one per feature and component for ``hidden``, one per hidden unit for
``logits``, and one for each of the two biases. Missing rows and missing or null values default to zero.
"""

import logging
from dataclasses import asdict
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
)

from genofeat import runtime, schemas
from genofeat.functions.labels import encode_label
from genofeat.functions.vectors import FeatureLayout
from genofeat.learning.network import Architecture, Layers, Network
from genofeat.linalg.matrix import load_matrix
from genofeat.sources.versions import Version, VersionedFolder, read_version

EXPORTS_TO_KEEP = 5

log = logging.getLogger(__name__)


def network_from_weights(weights: DataFrame, architecture: Architecture) -> Network:
    """Build a network from a weights table, ignoring rows that do not match the architecture."""
    weights = schemas.validate_schema(weights, schemas.WEIGHTS_SCHEMA, "model weights")
    layout = architecture.layout
    embedding_df = weights.filter(
        _is_layer_row("embedding", layout.features, layout.num_buckets)
    ).select(
        (
            encode_label(col("feature"), layout.features) * layout.num_buckets
            + col("row_num")
        ).alias("key"),
        _pad_with_zeros(col("weights"), architecture.embedding_size).alias("row"),
    )
    loaders = [
        partial(
            load_matrix,
            embedding_df,
            architecture.embedding_size,
            max_rows=layout.dimension,
        ),
        partial(_load_dense_layers, weights, architecture),
    ]
    return Network(
        architecture, *runtime.run_concurrently(weights.sparkSession, loaders)
    )


def network_to_weights(network: Network) -> DataFrame:
    """Convert a network to a weights table."""
    layout = network.architecture.layout
    hidden = network.dense["hidden"]
    embedding_df = network.embedding.frame().select(
        lit("embedding").alias("layer"),
        get(
            lit(list(layout.features)), (col("key") / layout.num_buckets).cast("int")
        ).alias("feature"),
        (col("key") % layout.num_buckets).cast("int").alias("row_num"),
        col("row").alias("weights"),
    )
    matrices = [("hidden", *pair) for pair in zip(layout.features, hidden, strict=True)]
    matrices += [(layer, "", matrix) for layer, matrix in network.head.items()]
    dense_rows = [
        {"layer": layer, "feature": feature, "row_num": row_num, "weights": row}
        for layer, feature, matrix in matrices
        for row_num, row in enumerate(matrix)
    ]
    dense_df = embedding_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(dense_rows), schemas.WEIGHTS_SCHEMA
    )
    return embedding_df.unionByName(dense_df.coalesce(1))


def get_export_folder(spark: SparkSession, job_dir: str) -> VersionedFolder:
    """Return a training job's model export folder, which retains the latest five versions."""
    return VersionedFolder(spark, f"{job_dir}/export", EXPORTS_TO_KEEP)


def export_model(network: Network, export_folder: VersionedFolder, **metadata) -> str:
    """Save the network with its architecture and any extra ``metadata``, and return the export path.

    Exports older than the latest five are deleted if this run created them; otherwise a warning is logged.
    """
    version = _save_version(
        export_folder,
        {"weights": network_to_weights(network)},
        network.architecture,
        metadata,
    )
    for stale_version in islice(export_folder.newest_first(), EXPORTS_TO_KEEP, None):
        log.warning(
            "%s is no longer among the newest exports and can be deleted",
            stale_version.path,
        )
    return version.path


def load_model(spark: SparkSession, path: str) -> Network:
    """Load the export at ``path``, or the latest one if ``path`` is an exports folder or a job directory."""
    version = (
        read_version(spark, path)
        or VersionedFolder(spark, path).newest()
        or get_export_folder(spark, path).newest()
    )
    if version is None:
        raise FileNotFoundError(f"no complete model export in {path}")
    return load_network(spark, version, "weights")


def save_networks(
    folder: VersionedFolder, networks: dict[str, Network], metadata: dict
) -> Version:
    """Save a new version with one weights table per named network."""
    tables = {name: network_to_weights(network) for name, network in networks.items()}
    return _save_version(folder, tables, networks["weights"].architecture, metadata)


def load_network(spark: SparkSession, version: Version, name: str) -> Network:
    """Load a network from an export's weights or from a table written by :func:`save_networks`."""
    config = version.details["architecture"]
    architecture = Architecture(
        **{
            **config,
            "layout": FeatureLayout(**config["layout"]),
            "classes": tuple(config["classes"]),
        }
    )
    return network_from_weights(
        spark.read.schema(schemas.WEIGHTS_SCHEMA).parquet(f"{version.path}/{name}"),
        architecture,
    )


def _save_version(
    folder: VersionedFolder,
    tables: dict[str, DataFrame],
    architecture: Architecture,
    metadata: dict,
) -> Version:
    def write_tables(path: str) -> None:
        writers = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        runtime.run_concurrently(folder.spark, writers)

    return folder.add(write_tables, {"architecture": asdict(architecture), **metadata})


def _load_dense_layers(weights: DataFrame, architecture: Architecture) -> Layers:
    """Collect the dense layers to the driver. Their size depends only on the architecture."""
    shapes = architecture.dense_shapes
    features = architecture.layout.features
    layers = {layer: np.zeros(shape) for layer, shape in shapes.items()}
    is_dense_row = lit(False)
    for layer, shape in shapes.items():
        is_dense_row |= _is_layer_row(
            layer, features if layer == "hidden" else ("",), shape[-2]
        )
    hidden_by_feature = dict(zip(features, layers["hidden"], strict=True))
    for row in weights.filter(is_dense_row).collect():
        matrix = (
            hidden_by_feature[row.feature]
            if row.layer == "hidden"
            else layers[row.layer]
        )
        values = [value or 0.0 for value in (row.weights or [])[: matrix.shape[1]]]
        matrix[row.row_num, : len(values)] = values
    return layers


def _is_layer_row(layer: str, features: tuple[str, ...], n_rows: int) -> Column:
    return (
        (col("layer") == layer)
        & col("feature").isin(*features)
        & col("row_num").between(0, n_rows - 1)
    )


def _pad_with_zeros(values: Column, width: int) -> Column:
    """Pad or truncate an array to ``width`` elements, filling missing or null values with zero."""
    # Searching for a value that is never a weight makes array_contains return null iff the array has a null.
    is_complete = (size(values) == width) & array_contains(
        values, float("inf")
    ).isNotNull()
    indices = sequence(lit(0), lit(width - 1))
    return when(is_complete, values).otherwise(
        transform(indices, lambda i: coalesce(get(values, i), lit(0.0)))
    )

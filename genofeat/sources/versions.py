"""Versioned outputs, such as checkpoints, exports and incrementally updated tables.

Nothing is overwritten. Each version is written to a new folder and committed by writing a small marker
file, so an interrupted run leaves the previous version current. Concurrent writers to the same folder
are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from genofeat import runtime
from genofeat.sources import files

VERSION_MARKER_FILE = "_version.json"


@dataclass(frozen=True)
class Version:
    """The path and metadata of a committed version."""

    path: str
    details: dict

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parts(self) -> list[str]:
        """The names of the earlier versions that this one extends, followed by its own."""
        return [*self.details.get("adds_to", []), self.name]


def read_version(spark: SparkSession, path: str) -> Version | None:
    """Return the committed version at ``path``, or None if there is none."""
    marker_path = f"{path}/{VERSION_MARKER_FILE}"
    return (
        Version(path, json.loads(files.read_text(spark, marker_path)))
        if files.exists(spark, marker_path)
        else None
    )


class VersionedFolder:
    """Numbered versions under ``root``.

    Of the versions added by this instance, only the latest ``keep`` are retained, along with the parts
    they reference. Versions written by other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 5):
        self.spark, self.root = spark, root.rstrip("/")
        self._kept: deque[Version] = deque(maxlen=keep)
        self._own: dict[str, files.OwnedFolder] = {}

    def add(self, write_fn: Callable[[str], dict | None], details: dict) -> Version:
        """Commit a new version. ``write_fn`` populates its folder and may return additional metadata."""
        version_number = 1 + max(self._numbered().values(), default=0)
        folder = files.OwnedFolder(self.spark, self.root, f"{version_number:08d}")
        details = details | (write_fn(folder.path) or {})
        files.write_text(
            self.spark, f"{folder.path}/{VERSION_MARKER_FILE}", json.dumps(details)
        )
        self._own[folder.name] = folder
        self._kept.append(Version(folder.path, details))
        for name in self._own.keys() - {
            part for version in self._kept for part in version.parts
        }:
            self._own.pop(name).remove()
        return self._kept[-1]

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in sorted(self._numbered(), reverse=True):
            if version := read_version(self.spark, f"{self.root}/{name}"):
                yield version

    def newest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def _numbered(self) -> dict[str, int]:
        prefixes = {
            name: name.partition("-")[0]
            for name in files.list_folder(self.spark, self.root)
        }
        return {
            name: int(prefix) for name, prefix in prefixes.items() if prefix.isdecimal()
        }


class MergedTable:
    """A merge-on-read Parquet table that applies each micro-batch atomically and exactly once.

    ``combine`` reduces rows with the same key to one, and must be commutative and associative.
    A merge writes only the batch's own combined rows, and readers combine the parts.
    Whenever ``fan_in`` parts cover the same number of batches, they are compacted into one, so both
    the part count and write amplification grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        self.spark, self.schema = spark, schema
        self._folder = VersionedFolder(spark, root, keep=2 * fan_in)
        self._combine = combine
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        parts = self._parts(self._folder.newest())
        return self._combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def folders(self) -> list[str]:
        """Return the table's current Parquet folders. A key may appear in several until :meth:`compact` runs."""
        return self._paths(self._parts(self._folder.newest()))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch idempotently, skipping it if an interrupted run committed it without acknowledging it."""
        current = self._folder.newest()
        if current and current.details["batch_id"] >= batch_id:
            return
        parts = self._parts(current)
        rows = batch_df.select(*self.schema.names)
        n_batches = batch_id + 1
        while n_batches % self._fan_in == 0:
            parts, parts_to_compact = (
                parts[: 1 - self._fan_in],
                parts[1 - self._fan_in :],
            )
            rows = rows.unionByName(self._scan(parts_to_compact))
            n_batches = n_batches // self._fan_in
        self._commit(self._combine(rows), {"batch_id": batch_id, "adds_to": parts})

    def compact(self) -> None:
        """Compact all parts into one, so that tools reading :meth:`folders` directly see no duplicate keys."""
        current = self._folder.newest()
        if len(self._parts(current)) > 1:
            with runtime.small_tasks(self._scan(self._parts(current))):
                self._commit(self.read(), {"batch_id": current.details["batch_id"]})

    def _commit(self, rows: DataFrame, details: dict) -> None:
        self._folder.add(
            lambda path: rows.select(*self.schema.names).write.parquet(f"{path}/rows"),
            details,
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        return _scan(self.spark, self.schema, self._paths(parts))

    def _paths(self, parts: list[str]) -> list[str]:
        return [f"{self._folder.root}/{part}/rows" for part in parts]

    @staticmethod
    def _parts(version: Version | None) -> list[str]:
        return version.parts if version else []


class BucketedTable:
    """A Parquet table with atomic updates that rewrite only the affected buckets.

    ``bucket`` assigns each row an integer bucket ID. The marker file lists the versions that hold each
    bucket's files, so the bucket count should not exceed a table's typical file count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        bucket: Column,
        max_parts: int = 8,
    ):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self._folder = VersionedFolder(spark, root)
        self._bucket = bucket.cast("long")
        self._max_parts = max_parts

    def details(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if nothing has been written yet."""
        current = self._folder.newest()
        return current.details if current else {}

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of ``rows``."""
        return [bucket for (bucket,) in rows.select(self._bucket).distinct().collect()]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally scanning only the given buckets."""
        return _scan(
            self.spark, self.schema, list_bucket_folders(self.spark, self.root, buckets)
        )

    def replace(
        self, rows: DataFrame, buckets: Collection[int] | None = None, **details
    ) -> None:
        """Add ``rows`` and drop the previous contents of ``buckets``, or of the whole table if ``buckets`` is None."""
        previous_parts = _parts_by_bucket(self._folder.newest())
        parts = (
            {}
            if buckets is None
            else {
                bucket: previous_parts[bucket]
                for bucket in previous_parts.keys() - buckets
            }
        )

        def write_buckets(path: str) -> dict:
            bucketed_df = (
                rows.select(*self.schema.names)
                .withColumn("bucket", self._bucket)
                .hint("rebalance", "bucket")
            )
            bucketed_df.write.partitionBy("bucket").parquet(f"{path}/rows")
            for name in files.list_folder(self.spark, f"{path}/rows"):
                parts.setdefault(int(name.partition("=")[2]), []).append(
                    path.rpartition("/")[2]
                )
            return {
                "buckets": parts,
                "adds_to": sorted({name for names in parts.values() for name in names}),
            }

        self._folder.add(write_buckets, self.details() | details)

    def append(self, rows: DataFrame, **details) -> None:
        """Append ``rows`` as new files, compacting any bucket that has reached ``max_parts`` parts."""
        parts = _parts_by_bucket(self._folder.newest())
        buckets_to_compact = {
            bucket for bucket, names in parts.items() if len(names) >= self._max_parts
        }
        self.replace(
            rows.select(*self.schema.names).union(self.read(buckets_to_compact)),
            buckets_to_compact,
            **details,
        )


def list_bucket_folders(
    spark: SparkSession, root: str, buckets: Collection[int] | None = None
) -> list[str]:
    """List the current Parquet folders of the :class:`BucketedTable` at ``root``; empty if it does not exist."""
    parts = _parts_by_bucket(VersionedFolder(spark, root).newest())
    selected_buckets = parts if buckets is None else buckets
    return [
        f"{root}/{name}/rows/bucket={bucket}"
        for bucket in selected_buckets
        for name in parts.get(bucket, [])
    ]


def _scan(spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else spark.createDataFrame([], schema).limit(0)
    )


def _parts_by_bucket(version: Version | None) -> dict[int, list[str]]:
    return {
        int(bucket): names
        for bucket, names in (
            version.details.get("buckets", {}) if version else {}
        ).items()
    }

"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Nothing is overwritten. Every write goes to a new version directory and becomes visible only
once its commit marker exists, so readers see either the old or the new state. Concurrent
writes to the same table are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tasteloom.session import run_concurrently
from tasteloom.sources.storage import HadoopFileSystem

COMMIT_MARKER = "_COMMITTED"
MAX_CHANGE_VERSIONS = 250
VERSION_NAME_PATTERN = re.compile(r"(\d{10})-(snapshot|changes)-[0-9a-f]{8}")


class Version(NamedTuple):
    """A table version: either a full snapshot or the changes since the previous version."""

    number: int
    is_snapshot: bool
    path: str


class VersionLog:
    """Log of the committed versions in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.files = HadoopFileSystem(spark, folder)
        self._written: list[Version] = []

    def current(self) -> list[Version]:
        """Return the latest snapshot and all subsequent change versions, oldest first."""
        versions = []
        for name in reversed(self.files.names(self.folder)):
            match = VERSION_NAME_PATTERN.fullmatch(name)
            path = f"{self.folder}/{name}"
            if match and self.files.exists(f"{path}/{COMMIT_MARKER}"):
                versions.append(Version(int(match[1]), match[2] == "snapshot", path))
                if versions[-1].is_snapshot:
                    break
        return versions[::-1]

    def note(self) -> dict:
        """Return the commit metadata of the latest version."""
        versions = self.current()
        return (
            json.loads(self.files.read_text(f"{versions[-1].path}/{COMMIT_MARKER}"))
            if versions
            else {}
        )

    @contextmanager
    def commit(self, is_snapshot: bool, note: dict | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without error."""
        prior_versions = self.current()
        number = prior_versions[-1].number + 1 if prior_versions else 0
        name = f"{number:010d}-{'snapshot' if is_snapshot else 'changes'}-{uuid.uuid4().hex[:8]}"
        version = Version(number, is_snapshot, f"{self.folder}/{name}")
        yield version
        self.files.write_text(f"{version.path}/{COMMIT_MARKER}", json.dumps(note or {}))
        self._written.append(version)
        if is_snapshot and prior_versions:
            self._remove_own_versions_before(prior_versions[0].number)

    def _remove_own_versions_before(self, min_version: int) -> None:
        """Delete this writer's old versions to limit storage use. Other runs' versions are kept."""
        while self._written[0].number < min_version:
            self.files.remove(self._written.pop(0).path)


class StoredTable:
    """A versioned table that supports full replacement and, given non-null `keys`, upserts."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = ()):
        self.keys = list(keys)
        self.versions = VersionLog(spark, folder)
        self._spark = spark

    def exists(self) -> bool:
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        """Read the current rows by merging the snapshot with the latest change for each key."""
        versions = self.versions.current()
        if not versions:
            raise FileNotFoundError(
                f"no table has been stored in {self.versions.folder}"
            )
        snapshot = self._spark.read.parquet(versions[0].path)
        if len(versions) == 1:
            return snapshot
        keys = self.versions.note()["keys"]
        changes = self._spark.read.parquet(*(version.path for version in versions[1:]))
        latest_changes = changes.groupBy(*keys).agg(
            max_by(struct(*snapshot.columns), "_version").alias("latest")
        )
        unchanged_rows = snapshot.join(changes.select(*keys), keys, "left_anti")
        return latest_changes.select("latest.*").unionByName(unchanged_rows)

    def replace(
        self, rows: DataFrame, note: dict | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the new snapshot."""
        with self.versions.commit(is_snapshot=True, note=note) as version:
            rows.write.parquet(version.path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(version.path)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`, which must be unique by key.

        Only these rows are written. The table is compacted once the changes are larger than the
        snapshot, or there are too many change versions to list quickly.
        """
        if not self.keys:
            raise ValueError("a table needs keys to be upserted into")
        if not self.exists():
            self.replace(rows)
            return
        with self.versions.commit(
            is_snapshot=False, note={"keys": self.keys}
        ) as version:
            rows.withColumn("_version", lit(version.number)).write.parquet(version.path)
        snapshot_size, *change_sizes = (
            self.versions.files.size(v.path) for v in self.versions.current()
        )
        if sum(change_sizes) > snapshot_size or len(change_sizes) > MAX_CHANGE_VERSIONS:
            self.replace(self.read())


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the previous run's result with `rows` and return the new snapshot."""
    return StoredTable(rows.sparkSession, folder).replace(rows)


def publish_all(results: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish several results concurrently, each under its name in `folder`."""
    spark = next(iter(results.values())).sparkSession
    writes = (partial(publish, df, f"{folder}/{name}") for name, df in results.items())
    return dict(zip(results, run_concurrently(spark, *writes)))

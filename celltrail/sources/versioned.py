"""A versioned output folder with atomic commits, for recurring jobs that may be interrupted at any time.

A run writes its results to new Parquet folders and then publishes a small JSON manifest, which lists
the folders that make up each result and records the job's progress::

    published/7.json
    data/7-report-3fa9c1d2e07b/part-....parquet

Readers only use published manifests, so an interrupted run has no visible effect, results and progress
are committed together, and earlier versions stay readable. Concurrent writers are not supported. Nothing
is ever deleted; ``unused_folders`` lists what a retention policy may remove.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from celltrail.functions.columns import column
from celltrail.sources.files import Location, child, write_folder

_PART = "_part"


class VersionedFolder:
    """A set of named results, published atomically under increasing version numbers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._published = Location(spark, child(path, "published"))

    def versions(self) -> list[int]:
        """Return the published versions in ascending order."""
        file_names = self._published.names()
        return sorted(
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )

    def latest(self) -> int | None:
        """Return the latest published version, or ``None`` if there is none."""
        return max(self.versions(), default=None)

    def is_published(self, version: int) -> bool:
        """Return whether this exact version is published."""
        return self._published.child(f"{version}.json").exists()

    def details(self, version: int | None = None) -> dict[str, Any]:
        """Return the metadata of a version (default: latest), or an empty dict if nothing is published yet."""
        return self._record(version)["details"]

    def paths(self, name: str, version: int | None = None) -> list[str]:
        """Return a result's Parquet folders, or an empty list if it was never written."""
        result = self._record(version)["results"].get(name)
        return (
            [child(self.path, folder) for folder in result["folders"]] if result else []
        )

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a result as of a version (default: latest)."""
        results = self._record(version)["results"]
        if name not in results:
            raise LookupError(f"nothing is published as {name!r} in {self.path}")
        return _read_result(self, results[name])

    def draft(self, version: int | None = None) -> "Draft":
        """Start a draft of a version (default: next). Unmodified results carry over."""
        latest_version = self.latest()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif latest_version is not None and version <= latest_version:
            raise ValueError(
                f"{self.path} is already at version {latest_version}; cannot write {version}"
            )
        return Draft(self, version, dict(self._record(latest_version)["results"]))

    def draft_after(self, latest_version: int) -> "Draft":
        """Start the next draft from a known latest version, which avoids listing all versions."""
        return Draft(
            self, latest_version + 1, dict(self._record(latest_version)["results"])
        )

    def unused_folders(self) -> list[str]:
        """Return the data folders that the latest version does not reference: replaced or never published.

        Call this only while no run is writing. Deleting these folders breaks reads of earlier versions.
        """
        results = self._record(None)["results"].values()
        referenced_folders = {
            folder.split("/")[1] for result in results for folder in result["folders"]
        }
        data_dir = Location(self.spark, child(self.path, "data"))
        return [
            child(data_dir.path, name)
            for name in data_dir.names()
            if name not in referenced_folders
        ]

    def _record(self, version: int | None) -> dict[str, Any]:
        version = self.latest() if version is None else version
        if version is None:
            return {"results": {}, "details": {}}
        if not self.is_published(version):
            raise LookupError(f"{self.path} has no version {version}")
        return json.loads(self._published.child(f"{version}.json").read_text())


class Draft:
    """An uncommitted version. Its writes are invisible to readers until ``publish`` is called."""

    def __init__(self, folder: VersionedFolder, version: int, results: dict[str, Any]):
        self._folder = folder
        self.version = version
        self._results = results

    def has(self, name: str) -> bool:
        """Return whether a result exists in this draft."""
        return name in self._results

    def read(self, name: str) -> DataFrame:
        """Read a result, including this draft's unpublished changes."""
        return _read_result(self._folder, self._results[name])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a result and return only those rows, read back from storage."""
        return self._write(name, df, self._folders(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result and return its new rows, read back from storage."""
        return self._write(name, df, [])

    def clear(self, name: str, schema: StructType) -> None:
        """Reset a result to an empty table with the given schema."""
        self._results[name] = {"schema": schema.jsonValue(), "folders": []}

    def append_parts(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Append rows to a result partitioned by the date or integer column ``partition_col``."""
        self.replace_parts(name, df, partition_col, ())

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        partitions: Collection[object] | None,
    ) -> None:
        """Overwrite the given ``partitions`` of the date or integer column ``partition_col``, or all if ``None``.

        A listed partition with no rows in ``df`` becomes empty. The files of other partitions are untouched.
        """
        target = self._new_folder(name)
        location = Location(self._folder.spark, child(self._folder.path, target))
        df.withColumn(_PART, column(partition_col)).write.partitionBy(_PART).parquet(
            location.path
        )
        new_folders = [
            child(target, entry)
            for entry in location.names()
            if entry.startswith(f"{_PART}=")
        ]
        replaced_folders = set(
            self._folders(name)
            if partitions is None
            else self._folders_of(name, partitions)
        )
        retained_folders = [
            folder for folder in self._folders(name) if folder not in replaced_folders
        ]
        self._results[name] = {
            "schema": df.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }

    def read_parts(self, name: str, partitions: Collection[object]) -> DataFrame:
        """Read the given partitions of a result. Other partitions are pruned without listing their files."""
        return _read_result(
            self._folder,
            self._results[name] | {"folders": self._folders_of(name, partitions)},
        )

    def folders_per_part(self, name: str) -> Counter[str]:
        """Count the folders in each partition of a result."""
        return Counter(map(_parse_part_name, self._folders(name)))

    def publish(self, **details: Any) -> None:
        """Commit the version by writing its manifest. ``details`` must be JSON-serializable."""
        manifest = json.dumps({"results": self._results, "details": details})
        manifest_path = child(self._folder.path, "published", f"{self.version}.json")
        Location(self._folder.spark, manifest_path).create_text(manifest)

    def _folders(self, name: str) -> list[str]:
        return self._results[name]["folders"] if self.has(name) else []

    def _folders_of(self, name: str, partitions: Collection[object]) -> list[str]:
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self._folders(name)
            if _parse_part_name(folder) in partition_values
        ]

    def _new_folder(self, name: str) -> str:
        return f"data/{self.version}-{name}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, df: DataFrame, retained_folders: list[str]
    ) -> DataFrame:
        target = self._new_folder(name)
        stored_df = write_folder(df, child(self._folder.path, target))
        self._results[name] = {
            "schema": df.schema.jsonValue(),
            "folders": [*retained_folders, target],
        }
        return stored_df


def _parse_part_name(folder: str) -> str:
    return folder.rpartition(f"/{_PART}=")[2]


def _read_result(folder: VersionedFolder, result: dict[str, Any]) -> DataFrame:
    reader = folder.spark.read.schema(StructType.fromJson(result["schema"]))
    return reader.parquet(*[child(folder.path, name) for name in result["folders"]])

"""Parquet tables that jobs update incrementally across runs.

Each change is written to a staging folder and committed by an atomic rename. Committed files are never modified or
deleted, so a failed job leaves the table intact and a retry can detect whether the change was committed.
Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowtally.plans.reuse import cached
from flowtally.schemas import column_names
from flowtally.sources.folders import Folder
from flowtally.sources.tables import (
    LOAD_COLUMN,
    create_empty_df,
    read_parquet,
    write_parquet,
)

MANIFEST_FILE = "_manifest.json"
PARTITION_COLUMN = "part"


class AppendTable:
    """An append-only table partitioned by load (``<path>/load=<name>/``) and readable as plain Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        # Readers would silently skip any data stored outside the load partitions.
        if self.folder.is_file() or self.folder.names("{[^_.l]*,*.parquet}"):
            raise ValueError(
                f"{path} holds data that was not written in loads; append to another folder"
            )

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, self.schema)
        return read_parquet(self.folder.spark, self.folder.path, self.schema)

    def append(self, df: DataFrame, load: str) -> int:
        """Append ``df`` as partition ``load`` unless it already exists, and return the number of rows written.

        Empty loads are discarded, so empty micro-batches don't add folders for readers to list.
        """
        partition_name = f"{LOAD_COLUMN}={load}"
        if (self.folder / partition_name).exists():
            return 0
        observation = Observation()
        observed_df = df.select(*column_names(self.schema)).observe(
            observation, F.count("*").alias("rows")
        )
        with self.folder.publishing(partition_name) as staging:
            write_parquet(observed_df, staging.path, *self.partition_by)
            if not observation.get["rows"]:
                staging.discard()
        return observation.get["rows"]


class VersionedTable:
    """A versioned table with partition-level overwrites: ``<path>/version=<n>/part=<value>/``.

    ``part`` is the partition expression, usually a date. Each version contains only the changed partitions
    and a manifest that maps every current partition to the version storing it. The manifest also contains
    ``marks``: input progress markers that are committed atomically with the data.
    Only the path is required to read an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        part: Column | None = None,
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.part = F.lit("all") if part is None else part.cast("string")
        self.version = max(self._stored_versions(), default=0)
        self.parts: dict[str, int] = {}
        self.marks: dict[str, int | str | list] = {}
        if self.version:
            manifest = self._manifest(self.version)
            self.schema = schema or manifest["schema"]
            self.parts = manifest["parts"]
            self.marks = manifest["marks"]
        elif schema is None:
            raise FileNotFoundError(f"{path} holds no versions of a table")

    def refreshed(self) -> Self:
        """Advance to the latest committed version without listing earlier versions."""
        while (self.folder / f"version={self.version + 1}").exists():
            manifest = self._manifest(self.version + 1)
            self.version, self.parts, self.marks = (
                self.version + 1,
                manifest["parts"],
                manifest["marks"],
            )
        return self

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        selected = (
            self.parts
            if partitions is None
            else [part for part in partitions if part in self.parts]
        )
        paths = [
            f"{self.folder.path}/version={self.parts[part]}/{PARTITION_COLUMN}={part}"
            for part in selected
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self, partitions: Iterable[str], df: DataFrame, markers: Mapping | None = None
    ) -> None:
        """Commit a new version that drops ``partitions`` and overwrites every partition present in ``df``."""
        version = self.version + 1
        dropped = set(partitions)
        with self.folder.publishing(f"version={version}") as staging:
            output_df = df.select(
                *column_names(self.schema), self.part.alias(PARTITION_COLUMN)
            )
            write_parquet(output_df, staging.path, PARTITION_COLUMN)
            retained = {
                part: part_version
                for part, part_version in self.parts.items()
                if part not in dropped
            }
            written = {
                _parse_partition_value(name): version
                for name in staging.names(f"{PARTITION_COLUMN}=*")
            }
            manifest = {
                "schema": self.schema,
                "parts": retained | written,
                "marks": {**self.marks, **(markers or {})},
            }
            staging.write_text(
                MANIFEST_FILE, json.dumps(manifest, indent=1, sort_keys=True)
            )
        self.version, self.parts, self.marks = (
            version,
            manifest["parts"],
            manifest["marks"],
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        markers: Mapping,
    ) -> None:
        """Upsert ``updates_df``, which must have one row per key, rewriting only the affected partitions.

        ``merge_fn`` receives the union of the existing and new rows and reduces it to one row per key.
        """
        if not self.parts:
            self.replace([], updates_df, markers)
            return
        with cached(updates_df.select(*column_names(self.schema))) as cached_df:
            affected = [
                row[0] for row in cached_df.select(self.part).distinct().collect()
            ]
            self.replace(
                affected, merge_fn(self.read(affected).unionByName(cached_df)), markers
            )

    def superseded(self, keep: int) -> list[str]:
        """Return the version folders not referenced by the current version or the latest ``keep`` versions."""
        versions = sorted(self._stored_versions())
        recent = versions[-max(keep, 1) :]
        referenced = set(recent).union(
            *(self._manifest(version)["parts"].values() for version in recent)
        )
        return [
            f"{self.folder.path}/version={version}"
            for version in versions
            if version not in referenced
        ]

    def _stored_versions(self) -> list[int]:
        return [
            int(_parse_partition_value(name)) for name in self.folder.names("version=*")
        ]

    def _manifest(self, version: int) -> dict:
        return json.loads(self.folder.read_text(f"version={version}/{MANIFEST_FILE}"))


def _parse_partition_value(folder_name: str) -> str:
    return folder_name.partition("=")[2]

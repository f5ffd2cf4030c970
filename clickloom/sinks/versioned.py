"""A versioned Parquet table that supports partition overwrites with concurrent readers."""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.sinks import files
from clickloom.sinks.outputs import create_empty_df


class VersionedTable:
    """A Parquet table with a manifest that maps each partition to its current data directory.

    Each commit writes new data directories and then a new manifest, so a failed write leaves the table
    unchanged. The manifest also records the writer's ``progress``, keeping it consistent with the data.
    Concurrent writers are not supported.

    With ``keep_history=False``, versions written by this instance are deleted once they are two commits
    old. Versions from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        keep_history: bool = True,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._keep_history = keep_history
        self._own_paths: set[str] = set()
        manifests = files.list_names(spark, f"{path}/versions")
        latest_manifest = (
            json.loads(files.read_text(spark, f"{path}/versions/{manifests[-1]}"))
            if manifests
            else {}
        )
        self.version: int = latest_manifest.get("version", 0)
        self.progress: dict = latest_manifest.get("progress", {})
        self._folders: dict[str, str] = latest_manifest.get("folders", {})

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partition values."""
        partition_names = (
            self._folders.keys()
            if partitions is None
            else self._folders.keys() & self._names(partitions)
        )
        if not partition_names:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(
            *(self._data_path(self._folders[name]) for name in partition_names)
        ).select(*self.schema.names)

    def replace(
        self, df: DataFrame, partitions: Iterable | None = None, **progress
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df`` and record ``progress``."""
        new_folders = self._write(df.select(*self.schema.names).to(self.schema))
        target_partitions = (
            self._folders.keys() if partitions is None else self._names(partitions)
        )
        if partitions is not None and not new_folders.keys() <= target_partitions:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(new_folders.keys() - target_partitions)}"
            )
        folders = {
            name: folder
            for name, folder in self._folders.items()
            if name not in target_partitions
        } | new_folders
        manifest = {
            "version": self.version + 1,
            "progress": self.progress | progress,
            "folders": folders,
        }
        files.write_text(
            self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
        )

        previous_paths = self._paths()
        self.version, self.progress, self._folders = (
            manifest["version"],
            manifest["progress"],
            folders,
        )
        if not self._keep_history:
            for path in self._own_paths - previous_paths:
                files.delete_temp_path(self.spark, path)
            self._own_paths = (self._own_paths & previous_paths) | (
                self._paths() - previous_paths
            )

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"write={uuid.uuid4()}"
        if self.partition_by is None:
            df.write.parquet(self._data_path(folder))
            return {"": folder}
        rebalanced_df = df.hint("rebalance", self.partition_by)
        rebalanced_df.write.partitionBy(self.partition_by).parquet(
            self._data_path(folder)
        )
        return {
            name: f"{folder}/{name}"
            for name in files.list_names(self.spark, self._data_path(folder))
        }

    def _names(self, partitions: Iterable) -> set[str]:
        return {f"{self.partition_by}={value}" for value in partitions}

    def _paths(self) -> set[str]:
        return {
            self._manifest_path(self.version),
            *map(self._data_path, self._folders.values()),
        }

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

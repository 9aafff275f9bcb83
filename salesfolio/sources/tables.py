"""Output tables stored as plain folders of files, which any tool can read by path or through the catalog.

Spark's overwrite mode clears a folder before writing to it, so a failed job would leave a partial table. New data is
therefore written to a separate folder first. Each table supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesfolio.functions.text import identifier
from salesfolio.sources.files import FileSystem, TemporaryFolder
from salesfolio.sources.registry import register_table, get_table_location

# Write options for rows that hold whole documents, from kilobytes to many megabytes each. Spark reads up to 4,096 rows
# of a row group per batch, which at these sizes could exhaust executor memory.
DOCUMENT_OPTIONS = {
    "parquet.block.row.count.limit": "512",
    "parquet.page.size.row.check.min": "1",
    "ignoreNullFields": "true",
}

# Sidecar file that records the schema, even for an empty table, and the tag of the run that wrote the data.
_METADATA_FILE = "_table"


def _read_metadata(fs: FileSystem, folder: str) -> dict:
    return (
        json.loads(fs.read_text(f"{folder}/{_METADATA_FILE}"))
        if fs.exists(f"{folder}/{_METADATA_FILE}")
        else {}
    )


class PlainTable:
    """A path-based table whose folder holds only its current files, partitioned by the ``partition_by`` columns.

    To replace it, a draft is written to ``<path>.versions`` and swapped in with two renames. Between the renames,
    ``read`` falls back to the previous version. Use a ``NamedTable`` if other readers must never find it missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **write_options: str,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self._write_options = write_options
        self._versions = f"{self.path}.versions"
        self._files = FileSystem(spark, self.path)

    def exists(self) -> bool:
        return bool(_read_metadata(self._files, self._current()))

    def holds(self, tag: str) -> bool:
        return _read_metadata(self._files, self.path).get("tag") == tag

    def partitions(self, folder: str | None = None) -> list[str]:
        """Return the top-level partition folder names of the table, or of a draft ``folder``."""
        return [
            name for name in self._files.names_in(folder or self.path) if "=" in name
        ]

    def unused_folders(self) -> list[str]:
        """List superseded and incomplete versions, which a retention job may delete once the writer's run finishes."""
        folders = (
            f"{self._versions}/{name}" for name in self._files.names_in(self._versions)
        )
        return [folder for folder in folders if folder != self._current()]

    def read(self, folder: str | None = None) -> DataFrame:
        """Read the table, or a draft ``folder`` if given."""
        folder = folder or self._current()
        if not (metadata := _read_metadata(self._files, folder)):
            raise FileNotFoundError(f"there is no table at {folder}")
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(folder, self.file_format, schema).select(
            *map(identifier, schema.names)
        )

    def draft(self, df: DataFrame, tag: str | None = None) -> TemporaryFolder:
        """Write ``df`` to a new draft folder without modifying the table."""
        folder = TemporaryFolder(self.spark, self._versions, "draft")
        self._save(df, folder.path, "append")
        self._files.create_text(
            f"{folder.path}/{_METADATA_FILE}",
            json.dumps({"schema": df.schema.jsonValue(), "tag": tag}),
        )
        folder.keep()
        return folder

    def swap_in(self, draft_path: str) -> None:
        if self._files.exists(self.path):
            self._files.rename(
                self.path,
                f"{self._versions}/until-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}",
            )
        self._files.rename(draft_path, self.path)

    def replace(self, df: DataFrame, tag: str | None = None) -> "PlainTable":
        self.swap_in(self.draft(df, tag).path)
        return self

    def overwrite_partitions(
        self, df: DataFrame, partitions_to_drop: Iterable[str] = ()
    ) -> "PlainTable":
        """Overwrite the partitions present in ``df`` and archive the folders named in ``partitions_to_drop``.

        The write is not atomic across partitions, so it must be rerun if interrupted. A folder that this library
        did not write is never overwritten.
        """
        if not _read_metadata(self._files, self.path):
            return self.replace(df)
        self._save(df, self.path, "overwrite", partitionOverwriteMode="dynamic")
        for name in set(partitions_to_drop).intersection(self.partitions()):
            self._files.rename(
                f"{self.path}/{name}", f"{self._versions}/emptied-{uuid4().hex}"
            )
        return self

    def _current(self) -> str:
        if self._files.exists(self.path):
            return self.path
        superseded = [
            name
            for name in self._files.names_in(self._versions)
            if name.startswith("until-")
        ]
        return f"{self._versions}/{superseded[-1]}" if superseded else self.path

    def _save(self, df: DataFrame, folder: str, mode: str, **options: str) -> None:
        df.write.save(
            folder,
            self.file_format,
            mode,
            self.partition_by or None,
            **self._write_options,
            **options,
        )


class NamedTable:
    """A table in the session catalog that is replaced without downtime for readers.

    Each version has a fixed folder under ``<path>.editions``, and a single catalog update switches between versions.
    Readers therefore always see one complete version, wherever a job fails, and in-flight reads finish on the version
    they started with. Other sessions see the new version after ``REFRESH TABLE``.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        name: str,
        path: str,
        **write_options: str,
    ):
        self.spark = spark
        self.name = identifier(schema, name)
        self._name_parts = schema, name
        self._write_options = write_options
        self._files = FileSystem(spark, path)
        self._editions = self._files.absolute(f"{path}.editions")

    def _current(self) -> str | None:
        """Return the version folder that the catalog entry points to, or None if it is not one of this table's."""
        location = (
            get_table_location(self.spark, self.name)
            if self.spark.catalog.tableExists(self.name)
            else None
        )
        version_path = location and f"{self._editions}/{location.rpartition('/')[2]}"
        return (
            version_path if version_path and self._files.exists(version_path) else None
        )

    def holds(self, tag: str) -> bool:
        version_path = self._current()
        return (
            version_path is not None
            and _read_metadata(self._files, version_path).get("tag") == tag
        )

    def unused_folders(self) -> list[str]:
        """List inactive versions, which a retention job may delete once their last readers have finished."""
        version_paths = {
            f"{self._editions}/{name}" for name in self._files.names_in(self._editions)
        }
        return sorted(version_paths - {self._current()})

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def prepare(self, df: DataFrame, tag: str | None = None) -> str:
        """Write a new version without publishing it, and return its path."""
        version_path = f"{self._editions}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        df.write.options(**self._write_options).parquet(version_path)
        self._files.create_text(
            f"{version_path}/{_METADATA_FILE}", json.dumps({"tag": tag})
        )
        return version_path

    def prepared(self, tag: str) -> str | None:
        """Return the latest version if it was fully written under ``tag``, so a restarted job can just publish it."""
        latest_paths = [
            f"{self._editions}/{name}"
            for name in self._files.names_in(self._editions)[-1:]
        ]
        return next(
            (
                path
                for path in latest_paths
                if _read_metadata(self._files, path).get("tag") == tag
            ),
            None,
        )

    def switch_to(self, version_path: str) -> "NamedTable":
        """Publish the version at ``version_path``. Pass an earlier version to roll back."""
        register_table(self.spark, *self._name_parts, version_path)
        return self

    def replace(self, df: DataFrame, tag: str | None = None) -> "NamedTable":
        return self.switch_to(self.prepare(df, tag))

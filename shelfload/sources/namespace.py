"""Write-audit-publish for a folder of Parquet tables, so that readers never see partial writes.

Overwriting a Parquet table deletes its rows before the new ones are committed, and Spark's catalog
cannot swap multiple tables atomically. Instead, every write goes to a new folder, and a small
manifest file, renamed into place, lists the current folders::

    <namespace>/books/_version=v3f2a.../part-....parquet
    <namespace>/_published/7.json

Nothing is ever overwritten or deleted. A namespace supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfload.concurrency import map_concurrently
from shelfload.operators.frames import Tables, column, empty_table, quoted
from shelfload.sources.filesystem import (
    FileEntry,
    FileSystem,
    escape_file_name,
    literal_path,
)

# The name length limit on most file systems.
MAX_FOLDER_NAME = 255


class MissingTableError(LookupError):
    """Raised when a table has not been published."""


class LayoutError(ValueError):
    """Raised when folders cannot be read as one table because their partitioning or schemas differ."""


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of one table, made up of fully written folders.

    Rows are partitioned by ``partition_by``, hashed on ``bucket_key`` into ``n_buckets`` buckets, or
    unpartitioned. If the folders hold change records, ``query`` is the merge-on-read SQL that builds the
    table from ``{rows}``. Resumable loads record ``load_id`` and ``run_no``, and streams record ``batch_id``.
    ``declared_only`` marks a table that has been created but never loaded.
    """

    name: str
    schema: StructType
    folders: tuple[str, ...] = ()
    partition_by: str | None = None
    n_buckets: int = 1
    bucket_key: str | None = None
    run_no: int | None = None
    batch_id: int | None = None
    load_id: str | None = None
    query: str | None = None
    declared_only: bool = False

    @classmethod
    def fresh(cls, name: str, schema: StructType) -> TableVersion:
        """Create a version that points to a single new, unwritten folder."""
        return cls(name, schema, (f"_version=v{uuid4().hex}",))

    def split(self, values: Iterable[str | int]) -> tuple[TableVersion, TableVersion]:
        """Split into two versions: the partitions or buckets matching ``values``, and the rest."""
        partition_values = set(map(str, values))
        matching = tuple(
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        )
        remaining = tuple(
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partition_values
        )
        return replace(self, folders=matching), replace(self, folders=remaining)

    def without_partition_column(self) -> TableVersion:
        data_fields = [
            field for field in self.schema if field.name != self.partition_by
        ]
        return replace(self, schema=StructType(data_fields), partition_by=None)

    def added_to(self, base: TableVersion | None) -> TableVersion:
        """Return a version with these rows appended to ``base``. The new schema may add columns."""
        if base is None or not base.folders:
            return self
        new_cols, base_cols = (
            {field.simpleString() for field in version.schema}
            for version in (self, base)
        )
        if base.partition_by != self.partition_by or base.query not in (
            None,
            self.query,
        ):
            raise LayoutError(
                f"the stored rows of {self.name} are laid out differently from the new ones"
            )
        if not base_cols <= new_cols:
            raise LayoutError(
                f"the new rows of {self.name} lack the stored columns {sorted(base_cols - new_cols)}"
            )
        return replace(self, folders=base.folders + self.folders)

    def require_one_layout(self) -> None:
        partition_cols = {
            unquote(folder.partition("/")[2].partition("=")[0])
            for folder in self.folders
        }
        if self.partition_by is not None and partition_cols - {self.partition_by}:
            raise LayoutError(
                f"not all folders of {self.name} are divided by {self.partition_by}"
            )
        if self.partition_by is None and partition_cols & set(self.schema.names):
            raise LayoutError(
                f"some folders of {self.name} are divided by one of its columns"
            )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _to_json(versions: Iterable[TableVersion]) -> bytes:
    return json.dumps(
        [vars(version) | {"schema": version.schema.jsonValue()} for version in versions]
    ).encode()


def _from_json(content: bytes) -> list[TableVersion]:
    return [
        TableVersion(
            **entry
            | {
                "schema": StructType.fromJson(entry["schema"]),
                "folders": tuple(entry["folders"]),
            }
        )
        for entry in json.loads(content)
    ]


class Namespace:
    """Versioned tables under ``path``, also exposed as views (e.g. ``final.books``) if ``catalog_schema`` is set."""

    def __init__(
        self, spark: SparkSession, path: str, catalog_schema: str | None = None
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self._catalog_schema = catalog_schema
        self._n_published = 0
        self._current: dict[str, TableVersion] = {}

    def create(self) -> None:
        """Create the folder and the catalog schema if they do not exist."""
        self._files.make_folder(self.path)
        if self._catalog_schema:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(self._catalog_schema)}"
            )

    def versions(self) -> dict[str, TableVersion]:
        """Return the published version of each table."""
        if (latest := self._count_publications()) > self._n_published:
            versions = _from_json(self._files.read_bytes(self._pointer(latest)))
            self._current, self._n_published = {
                version.name: version for version in versions
            }, latest
        return dict(self._current)

    def loaded(self) -> dict[str, TableVersion]:
        """Return the published versions of tables that have been loaded, even if with zero rows."""
        return {
            name: version
            for name, version in self.versions().items()
            if not version.declared_only
        }

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Versions published later do not affect the returned DataFrame."""
        if (version := self.versions().get(name)) is None:
            raise MissingTableError(f"no table {name} is published in {self.path}")
        return self.scan(version)

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or all published tables by default. Reading an empty namespace is an error."""
        if names is None and not (names := self.versions()):
            raise MissingTableError(f"no table is published in {self.path}")
        return {name: self.read(name) for name in names}

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a table version, whether or not it is published."""
        if version.query is not None:
            return self.spark.sql(
                version.query, rows=self.scan(replace(version, query=None))
            )
        if not version.folders:
            return empty_table(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema)
        paths = map(literal_path, self.paths(version))
        if version.partition_by is None:
            return reader.parquet(*paths)
        rows = reader.option("basePath", self._table_folder(version.name)).parquet(
            *paths
        )
        return rows.select(*map(column, version.schema.names))

    def paths(self, version: TableVersion) -> list[str]:
        return [
            f"{self._table_folder(version.name)}/{folder}" for folder in version.folders
        ]

    def draft(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> TableVersion:
        """Write rows to a new, unpublished version. ``partition_by`` values must not be null or empty."""
        version = TableVersion.fresh(name, rows.schema)
        [folder], [path] = version.folders, self.paths(version)
        rows.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return version
        partitions = sorted(
            f"{folder}/{entry.name}"
            for entry in self._files.entries(path)
            if entry.is_folder
        )
        return replace(version, folders=tuple(partitions), partition_by=partition_by)

    def draft_all(self, tables: Tables) -> list[TableVersion]:
        return map_concurrently(
            self.spark, lambda name: self.draft(name, tables[name]), tables
        )

    def appended(self, draft: TableVersion) -> TableVersion:
        """Return a version that appends a draft to the published table, without rewriting any data."""
        return draft.added_to(self.versions().get(draft.name))

    def publish(self, *versions: TableVersion) -> None:
        """Publish the given versions atomically, leaving other tables unchanged."""
        for version in versions:
            version.require_one_layout()
        self.create()
        manifest = self.versions() | {version.name: version for version in versions}
        pending_path = f"{self.path}/_published/{uuid4().hex}.pending"
        self._files.create(pending_path, _to_json(manifest.values()))
        self._files.move(pending_path, self._pointer(self._n_published + 1))
        if self._catalog_schema:
            map_concurrently(
                self.spark,
                self._point_view_at,
                [version for version in versions if version.schema.names],
            )

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's data and schema with ``rows`` and read it back."""
        self.publish(self.draft(name, rows, partition_by))
        return self.read(name)

    def replace_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Replace multiple tables atomically and read them back."""
        self.publish(*self.draft_all(tables))
        return self.read_all(tables)

    def publish_missing(self, tables: Tables) -> None:
        """Publish initial data for any of the given tables that have never been loaded."""
        loaded_versions = self.loaded()
        if missing_tables := {
            name: rows for name, rows in tables.items() if name not in loaded_versions
        }:
            self.publish(*self.draft_all(missing_tables))

    def draft_compacted(self, version: TableVersion) -> TableVersion:
        """Write a compacted draft of a version. If it holds change records, only its query result is kept."""
        rows = empty_table(self.spark, version.schema).unionByName(
            self.scan(version), allowMissingColumns=True
        )
        rows = rows.select(*map(column, version.schema.names)).hint(
            "rebalance", *filter(None, [version.partition_by])
        )
        compacted = self.draft(version.name, rows, version.partition_by)
        return replace(version, folders=compacted.folders, n_buckets=1, bucket_key=None)

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends and publish the result."""
        self.publish(self.draft_compacted(self.versions()[name]))

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned versions, partitions and buckets for a retention job to remove."""
        referenced_paths = {
            path for version in self.versions().values() for path in self.paths(version)
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}

        def list_subfolders(path: str) -> list[FileEntry]:
            return [entry for entry in self._files.entries(path) if entry.is_folder]

        existing_paths = [
            folder.path
            for table in list_subfolders(self.path)
            for version in list_subfolders(table.path)
            if version.name.startswith("_version=")
            for folder in (
                list_subfolders(version.path)
                if version.path in referenced_parents
                else [version]
            )
        ]
        return sorted(set(existing_paths) - referenced_paths)

    def _count_publications(self) -> int:
        """Count manifests by exponential search, to avoid listing a long-running stream's full history."""
        count, step = self._n_published, 1
        while step:
            if self._files.exists(self._pointer(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def _pointer(self, manifest_no: int) -> str:
        return f"{self.path}/_published/{manifest_no}.json"

    def _table_folder(self, name: str) -> str:
        folder = escape_file_name(name)
        if len(folder) > MAX_FOLDER_NAME:
            folder = sha256(name.encode()).hexdigest()
        return f"{self.path}/{folder}"

    def _point_view_at(self, version: TableVersion) -> None:
        def build_select(folder: str, path: str) -> str:
            value = (
                _parse_partition_value(folder).replace("\\", "\\\\").replace("'", "\\'")
            )
            exprs = [
                f"'{value}'" if name == version.partition_by else quoted(name)
                for name in version.schema.names
            ]
            return (
                f"SELECT {', '.join(exprs)} FROM parquet.{quoted(literal_path(path))}"
            )

        casts = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in version.schema
        )
        query = " UNION ALL ".join(
            [
                f"SELECT {casts} WHERE false",
                *map(build_select, version.folders, self.paths(version)),
            ]
        )
        if version.query is not None:
            query = version.query.format(rows=f"({query})")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(self._catalog_schema)}.{quoted(version.name)} AS {query}"
        )

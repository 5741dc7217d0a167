"""Versioned Parquet tables with atomic commits.

A failed overwrite destroys a plain Parquet folder, and a retried append duplicates rows. To avoid
both, each write goes to a new folder, and a small version file lists the active folders::

    history/write=<id>/p_year=2024/part-00000.parquet
    history/_versions/0000000001.json

Committed files are immutable, so readers get snapshot isolation. Writers use optimistic
concurrency: if two try to commit the same version, one succeeds and the other retries or fails.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from threading import Lock
from typing import Any, Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    expr,
    from_json,
    lit,
    split,
    when,
)
from pyspark.sql.types import StructType

from pricelake.errors import MissingTableError, TableConflictError, required
from pricelake.session import batched_listing, concurrent_output_writers
from pricelake.sources.folders import Folder, escape_glob, read_file_stream
from pricelake.sources.views import CatalogView, build_folder_name_sql

WRITE_COLUMN = "write"
REJECTED_MARKER = "_REFUSED"
# Key in a version's notes that lists the uncommitted writes that cleanup has marked as abandoned.
ABANDONED_WRITES = "abandoned_writes"

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MAX_CONCURRENT_WRITERS = 8
_catalog_lock = Lock()

# A commit's operation. "tidy" is compaction: it adds no new rows and keeps the latest row per key.
ChangeType = Literal["append", "tidy", "rewrite"]


class LoadId(NamedTuple):
    """Idempotency key for a write. Numbers must increase monotonically within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 is the empty table before its first commit."""

    number: int
    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    change: ChangeType = "rewrite"
    added: list[str] = field(default_factory=list)

    def has(self, load: LoadId | None) -> bool:
        """Return whether ``load`` has already been committed."""
        return load is not None and self.loads.get(load.source, -1) >= load.number

    def folders_of(self, partitions: Iterable[object]) -> list[str]:
        """Return the folders for the given partition values."""
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]


class StagedWrite(NamedTuple):
    """The folders and schema of data that has been written but not yet committed."""

    folders: list[str]
    columns: dict[str, str]


class Table:
    """A versioned Parquet table. If ``view`` is set, that SQL view is refreshed on every commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        view: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, required(path, "the table path"))
        self.partition_by = partition_by
        self.view = view
        self.partition_columns = [partition_by] if partition_by else []
        self._columns = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
        }
        self._seen = TableVersion(0, self._columns)

    def version(self) -> TableVersion:
        """Return the current version. Numbers are contiguous, so exponential search avoids a listing."""
        cached_version = self._seen
        number, step = cached_version.number, 1
        while step:
            exists = self.root.exists(_version_file_path(number + step))
            number, step = (number + step, 2 * step) if exists else (number, step // 2)
        if not number:
            number = self._last_listed()
        if number > cached_version.number:
            self._seen = cached_version = self._version_at(number)
        return cached_version

    def versions(
        self, after_number: int, end_version: TableVersion
    ) -> Iterator[TableVersion]:
        """Yield versions after ``after_number``, up to and including ``end_version``, oldest first."""
        yield from map(self._version_at, range(after_number + 1, end_version.number))
        yield from [end_version] if after_number < end_version.number else []

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the current version or the given folders. A table with no commits is empty."""
        return self.read_with_folder(folders).drop("folder")

    def read_with_folder(self, folders: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but add a ``folder`` column so that jobs can rewrite only affected folders."""
        version = self.version()
        folders = version.folders if folders is None else folders
        if not folders:
            return self.spark.sql(
                _empty_table_sql(version.columns | {"folder": "string"})
            )
        reader = self.spark.read.schema(_to_ddl(version.columns)).option(
            "basePath", self.root.uri
        )
        with batched_listing(self.spark):
            df = reader.parquet(
                *(escape_glob(self.root / folder) for folder in sorted(folders))
            )
        folder = expr(build_folder_name_sql([WRITE_COLUMN, *self.partition_columns]))
        return df.select(*version.columns, folder.alias("folder"))

    def added_since(self, base_version: TableVersion) -> DataFrame:
        """Read the active folders that were added after ``base_version``."""
        return self.read(set(self.version().folders) - set(base_version.folders))

    def follow(self) -> DataFrame:
        """Stream each committed ``folder`` for `read_followed`, starting with the current snapshot.

        The stream reads the version log, so it never sees rejected or abandoned writes. Rewritten
        rows are emitted again, as are rows that were compacted while the stream was stopped.
        """
        current_version = self.version()
        added = col("added")
        log = read_file_stream(
            self.spark, f"{escape_glob(self.root.uri)}/_versions/*.json", "text", None
        )
        entry = from_json("value", "number bigint, change string, added array<string>")
        versions = log.select(entry.alias("entry")).select("entry.*")
        active_folders = array_intersect(
            added, split(lit("\n".join(current_version.folders)), "\n")
        )
        folders_to_emit = when(
            col("number") <= current_version.number, active_folders
        ).when(col("change") != "tidy", added)
        return versions.select(explode(folders_to_emit).alias("folder"))

    def read_followed(self, batch: DataFrame) -> DataFrame:
        """Read the folders listed in a micro-batch from `follow`."""
        return self.read(
            {folder for (folder,) in batch.select("folder").dropna().collect()}
        )

    def probe(self) -> TableVersion:
        """Return the current version, raising an error if its newest folder cannot be listed."""
        version = self.version()
        self.read(version.folders[-1:])
        return version

    def require(self) -> None:
        """Raise an error unless the table exists and is readable. Does not scan any rows."""
        if not self.probe().number:
            raise MissingTableError(f"there is no table at {self.root.uri}")

    def import_rows(self, df: DataFrame) -> "Table":
        """Create the table from existing data, without transforming or shuffling it."""
        version = self.version()
        if version.number:
            raise TableConflictError(f"there is a table at {self.root.uri} already")
        self.publish(self.stage(df), version)
        return self

    def append(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        checked_against: TableVersion | None = None,
    ) -> list[str]:
        """Append rows and return the new folders. Skip empty input and already committed loads.

        Concurrent appends are allowed. If ``checked_against`` gives the version that the rows were
        validated against, the commit fails unless that version is still current.
        """
        version = checked_against or self.version()
        if version.has(load):
            return []
        staged = self.stage(self.balanced(df))
        # For empty input, Spark creates no partition folders but still writes a file if unpartitioned.
        if not staged.folders or (
            not self.partition_by and self.read(staged.folders).isEmpty()
        ):
            return []
        committed = self.publish(
            staged, version, load=load, may_race=not checked_against
        )
        return staged.folders if committed else []

    def replace(
        self,
        df: DataFrame,
        folders: Collection[str] | None = None,
        load: LoadId | None = None,
        notes: Mapping[str, Any] | None = None,
        may_race: bool = False,
    ) -> None:
        """Overwrite the whole table or the given folders. ``df`` may read from this table."""
        version = self.version()
        replaced_folders = version.folders if folders is None else folders
        self.publish(self.stage(df), version, replaced_folders, load, notes, may_race)

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns to produce a few well-sized files.

        Small partitions are coalesced and skewed ones are split, so a year that contains most of
        the rows is still written in parallel.
        """
        return df.hint("rebalance", *map(col, self.partition_columns))

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write rows to a new, uncommitted folder without repartitioning them."""
        folder = f"{WRITE_COLUMN}=w{uuid4().hex}"
        writer = df.write.option(_SUCCESS_MARKER_KEY, False).partitionBy(
            *self.partition_columns
        )
        with concurrent_output_writers(df.sparkSession, _MAX_CONCURRENT_WRITERS):
            writer.parquet(self.root / folder)
        staged_folders = (
            self.root.matching(f"{folder}/*=*") if self.partition_by else [folder]
        )
        return StagedWrite(staged_folders, dict(df.dtypes))

    def publish(
        self,
        staged: StagedWrite,
        base_version: TableVersion,
        replaced_folders: Collection[str] = (),
        load: LoadId | None = None,
        notes: Mapping[str, Any] | None = None,
        may_race: bool = False,
        tidy: bool = False,
    ) -> bool:
        """Commit ``staged`` on top of ``base_version``, removing ``replaced_folders`` from the table.

        New columns are merged into the schema and are null in existing rows. ``notes`` holds small
        JSON metadata values to commit with the data.

        A commit conflict raises `TableConflictError` unless ``may_race`` is set. In that case, the
        commit is retried on the latest version, provided that the folders to replace are still
        active. Return False if a concurrent writer has already committed the same ``load``.
        """
        change_type = "tidy" if tidy else "rewrite" if replaced_folders else "append"
        while True:
            version = self._next(
                base_version,
                staged,
                set(replaced_folders),
                load,
                notes or {},
                change_type,
            )
            if self.root.create_text(
                _version_file_path(version.number), json.dumps(vars(version))
            ):
                break
            if not may_race:
                self.refuse(staged)
                raise TableConflictError(
                    f"another job wrote to {self.root.uri} at the same time"
                )
            if (base_version := self.version()).has(load):
                self.refuse(staged)
                return False
        self._seen = version
        if self.view:
            self.register()
        return True

    def refuse(self, staged: StagedWrite) -> None:
        """Mark a staged write as rejected so that cleanup need not wait for it to commit."""
        for write_folder in set(map(write_of, staged.folders)):
            self.root.create_text(f"{write_folder}/{REJECTED_MARKER}", "")

    def register(self) -> None:
        """Point the table's view at the current version.

        A database-qualified name creates a persistent catalog view that is updated incrementally.
        An unqualified name creates a temporary view, which lists the whole table on each refresh.
        """
        name = required(self.view, "the view name")
        if "." not in name:
            self.read().createOrReplaceTempView(name)
            return
        partition_columns = [WRITE_COLUMN, *self.partition_columns]
        view = CatalogView(
            self.spark, name, self.root.uri, self._columns, partition_columns
        )
        with _catalog_lock:
            registered_number = view.version_shown()
            while (current := self.version()).number != registered_number:
                previous_folders = (
                    self._version_at(registered_number).folders
                    if registered_number and registered_number < current.number
                    else None
                )
                view.show(current.number, current.folders, previous_folders)
                registered_number = current.number

    def _next(
        self,
        base_version: TableVersion,
        staged: StagedWrite,
        replaced_folders: set[str],
        load: LoadId | None,
        notes: Mapping[str, Any],
        change_type: ChangeType,
    ) -> TableVersion:
        merged_columns = base_version.columns | staged.columns
        if not replaced_folders <= set(base_version.folders):
            raise TableConflictError(
                f"{self.root.uri} was rewritten since the job read it"
            )
        if not base_version.columns.items() <= merged_columns.items():
            raise TableConflictError(
                f"{staged.columns} don't fit the table's {base_version.columns}"
            )
        for write_folder in set(map(write_of, staged.folders)):
            if write_folder in base_version.notes.get(
                ABANDONED_WRITES, ()
            ) or not self.root.exists(write_folder):
                raise TableConflictError(
                    f"{self.root / write_folder} was retired before it was published"
                )
        return TableVersion(
            number=base_version.number + 1,
            columns=merged_columns,
            folders=[
                folder
                for folder in base_version.folders
                if folder not in replaced_folders
            ]
            + staged.folders,
            loads=base_version.loads | ({load.source: load.number} if load else {}),
            notes=base_version.notes | dict(notes),
            change=change_type,
            added=staged.folders,
        )

    def _last_listed(self) -> int:
        """List the version files and return the latest number, or 0 if there are none.

        This avoids treating a table that lacks its first version file as empty. Raises
        `TableConflictError` if the folder contains Parquet data without a version log.
        """
        if version_files := self.root.matching("_versions/*.json"):
            return int(PurePosixPath(version_files[-1]).stem)
        if self.root.matching(f"{{*.parquet,{self.partition_by}=*}}"):
            raise TableConflictError(
                f"{self.root.uri} holds Parquet files from elsewhere; import them into a new table"
            )
        return 0

    def _version_at(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self.root.read_text(_version_file_path(number)))
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of an existing table, using the schema from its version log."""
    table = Table(spark, path, "struct<>")
    table.require()
    return table.read()


def get_partition_values(folders: Iterable[str]) -> list[str]:
    """Return the folders' sorted, distinct partition values. Unpartitioned folders map to ``""``."""
    return sorted({_parse_partition_value(folder) for folder in folders})


def write_of(folder: str) -> str:
    """Return the top-level ``write=<id>`` component of a data folder's path."""
    return folder.partition("/")[0]


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _empty_table_sql(columns: Mapping[str, str]) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return f"SELECT {null_columns} WHERE false"

"""Expose the current version of a table to SQL through a catalog view.

The active folders are registered as partitions of an external table, ``<view>_folders``, which
backs the view. Each load adds only its own partitions, and partition pruning limits the folders
that a query lists. Dropping a partition of an external table does not delete its files.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

_ROOT = "pricelake.root"
_VERSION = "pricelake.version"


def build_folder_name_sql(partition_columns: Sequence[str]) -> str:
    """Return a SQL expression that builds a row's folder path from its partition columns."""
    return " || '/' || ".join(f"'{name}=' || {name}" for name in partition_columns)


@dataclass(frozen=True)
class CatalogView:
    """A catalog view of ``columns`` over the folders under ``root``, partitioned by ``levels``."""

    spark: SparkSession
    name: str
    root: str
    columns: Mapping[str, str]
    levels: Sequence[str]

    @property
    def _table(self) -> str:
        return f"{self.name}_folders"

    def version_shown(self) -> int | None:
        """Return the version number recorded by the last completed `show` for this root, if any."""
        if not all(map(self.spark.catalog.tableExists, (self.name, self._table))):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._table}").collect())
        has_valid_version = properties.get(_ROOT) == self.root and properties.get(
            _VERSION
        )
        return int(properties[_VERSION]) if has_valid_version else None

    def show(
        self,
        version_number: int,
        folders: Collection[str],
        previous_folders: Collection[str] | None,
    ) -> None:
        """Update the view to ``folders``, rebuilding it if ``previous_folders`` is None.

        Partitions cannot be added and dropped in one atomic operation. The view therefore filters
        out the new ones while they are added, then atomically switches to filtering out the old ones.
        """
        if previous_folders is None:
            self._create()
        added = set(folders).difference(previous_folders or ())
        dropped = set(previous_folders or ()) - set(folders)
        if dropped:
            self._record("")
            self._define(hidden=added)
        self._alter("ADD IF NOT EXISTS", " ", added)
        if dropped:
            self._define(hidden=dropped)
            self._alter("DROP IF EXISTS", ", ", dropped)
        if dropped or previous_folders is None:
            self._define()
        self._record(str(version_number))

    def _create(self) -> None:
        column_types = dict.fromkeys(self.levels, "string") | dict(self.columns)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        if self._is_own_table():
            self.spark.sql(f"DROP TABLE {self._table}")
        self.spark.sql(
            f"CREATE TABLE {self._table} ({', '.join(f'`{name}` {data_type}' for name, data_type in column_types.items())}) "
            f"USING parquet PARTITIONED BY ({', '.join(self.levels)}) "
            f"LOCATION {_quote_sql_string(self.root)} TBLPROPERTIES ('{_ROOT}' = {_quote_sql_string(self.root)})"
        )

    def _is_own_table(self) -> bool:
        """Return whether a `CatalogView` created the backing table. Other tables are never dropped."""
        if not self.spark.catalog.tableExists(self._table):
            return False
        return _ROOT in dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._table}").collect()
        )

    def _define(self, hidden: Collection[str] = ()) -> None:
        query = f"SELECT {', '.join(self.columns)} FROM {self._table}"
        if hidden:
            query += f" WHERE {build_folder_name_sql(self.levels)} NOT IN ({', '.join(map(_quote_sql_string, hidden))})"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _alter(self, action: str, separator: str, folders: Collection[str]) -> None:
        def build_partition_spec(folder: str) -> str:
            key_value_pairs = (segment.split("=", 1) for segment in folder.split("/"))
            return f"PARTITION ({', '.join(f'{key} = {_quote_sql_string(value)}' for key, value in key_value_pairs)})"

        if folders:
            partition_specs = separator.join(map(build_partition_spec, folders))
            self.spark.sql(f"ALTER TABLE {self._table} {action} {partition_specs}")

    def _record(self, version: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._table} SET TBLPROPERTIES ('{_VERSION}' = '{version}')"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Table definitions and SQL access for the daily, history and snapshot tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.errors import required
from pricelake.sources.table import Table

DAILY_TABLE_NAME = "price_by_date"
HISTORY_TABLE_NAME = "stream_prices_history"
SNAPSHOT_TABLE_NAME = "latest_prices"


def daily_table(spark: SparkSession, path: str, view: str | None = None) -> Table:
    """Return the table of daily closing prices at ``path``, partitioned by year."""
    return Table(spark, path, schemas.DAILY_SCHEMA, "p_year", view)


def history_table(spark: SparkSession, path: str, view: str | None = None) -> Table:
    """Return the tick history table at ``path``, partitioned by year."""
    return Table(spark, path, schemas.HISTORY_SCHEMA, "p_year", view)


def snapshot_table(spark: SparkSession, path: str, view: str | None = None) -> Table:
    """Return the unpartitioned table of each symbol's latest price at ``path``."""
    return Table(spark, path, schemas.SNAPSHOT_SCHEMA, view=view)


@dataclass(frozen=True)
class PriceLake:
    """The daily closing price, tick history and latest price tables."""

    daily: Table
    history: Table
    snapshot: Table

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, view_prefix: str | None = None
    ) -> "PriceLake":
        """Open the tables under ``root``.

        If ``view_prefix`` is set, every write also updates a view named after its table. A prefix
        like ``"stock_market."`` creates the views in that database; a prefix without a dot creates
        session-scoped temporary views.
        """
        required(root, "the lake path")

        def resolve_path_and_view(name: str) -> tuple[str, str | None]:
            return f"{root}/{name}", None if view_prefix is None else view_prefix + name

        return cls(
            daily=daily_table(spark, *resolve_path_and_view(DAILY_TABLE_NAME)),
            history=history_table(spark, *resolve_path_and_view(HISTORY_TABLE_NAME)),
            snapshot=snapshot_table(spark, *resolve_path_and_view(SNAPSHOT_TABLE_NAME)),
        )

    @property
    def tables(self) -> dict[str, Table]:
        """The tables, keyed by SQL name."""
        return {
            DAILY_TABLE_NAME: self.daily,
            HISTORY_TABLE_NAME: self.history,
            SNAPSHOT_TABLE_NAME: self.snapshot,
        }

    def register(self) -> None:
        """Check that all three tables exist and register them for SQL queries. Idempotent."""
        for table in self.tables.values():
            table.require()
            table.register()

    def sql(self, statement: str) -> DataFrame:
        """Run SQL with unprefixed table names against the current version of each table."""
        for name, table in self.tables.items():
            table.require()
            table.read().createOrReplaceTempView(name)
        return self.daily.spark.sql(statement)

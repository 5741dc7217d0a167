"""Commands for querying and exporting data."""

from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame

from pricelake.cli.command import LAKE_OPTIONS, command, open_lake, option
from pricelake.functions.times import utc_now
from pricelake.queries.catalog import QUERIES
from pricelake.session import build_session
from pricelake.sources import daily_files, tick_files
from pricelake.sources.table import read_table

_OUTPUT_OPTION = option(
    "--output", "new folder for the result as Parquet; without it, show 20 rows"
)


@command(
    "export-daily",
    option("folder", "folder in which to create the export"),
    option("--cr", "end lines with CR instead of LF", action="store_true"),
    *LAKE_OPTIONS,
)
def _export_daily(args: Namespace) -> Any:
    """Export the daily table as CSV, with a name based on the current timestamp."""
    daily_df = open_lake(args).daily.read()
    line_separator = "\r" if args.cr else "\n"
    return daily_files.export_daily_csv(
        daily_df, args.folder, utc_now(), line_separator
    )._asdict()


@command("export-ticks", option("folder", "new folder for the export"), *LAKE_OPTIONS)
def _export_ticks(args: Namespace) -> None:
    """Export the history as JSON lines."""
    tick_files.export_ticks_json(open_lake(args).history.read(), args.folder)


@command("show", option("table", "folder of the table"), _OUTPUT_OPTION)
def _show_table(args: Namespace) -> None:
    """Read any table maintained by a job, such as an archive, live bars or alerts."""
    _write_or_show(read_table(build_session(), args.table), args.output)


@command(
    "sql",
    option("statement", "SQL that names the tables"),
    *LAKE_OPTIONS,
    _OUTPUT_OPTION,
)
def _run_sql(args: Namespace) -> None:
    """Run SQL over price_by_date, stream_prices_history and latest_prices."""
    _write_or_show(open_lake(args).sql(args.statement), args.output)


@command(
    "query",
    option(
        "name", "one of the names that 'queries' lists", choices=QUERIES, metavar="name"
    ),
    option("data_dir", "folder of Parquet tables, or a lake"),
    _OUTPUT_OPTION,
)
def _query(args: Namespace) -> None:
    """Run a report, or dry-run a job on a copy of the data."""
    _write_or_show(QUERIES[args.name](build_session(), args.data_dir), args.output)


@command("queries")
def _list_queries(_: Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()

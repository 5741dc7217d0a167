"""Helpers for declaring CLI subcommands, and their shared options."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pricelake.lake import PriceLake
from pricelake.session import build_session
from pricelake.sources import tick_files

Option = tuple[str, dict[str, Any]]
Action = Callable[[Namespace], Any]


class Command(NamedTuple):
    """A CLI subcommand. ``run`` returns the report, and its docstring is used as the help text."""

    name: str
    options: Sequence[Option]
    run: Action


def command(name: str, *options: Option) -> Callable[[Action], Command]:
    """Declare the decorated function as a subcommand."""
    return lambda handler: Command(name, options, handler)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a CLI argument. ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return flag, {"help": help_text, **kwargs}


def open_lake(args: Namespace) -> PriceLake:
    """Return the lake specified by the `LAKE_OPTIONS` arguments."""
    return PriceLake.at(
        build_session(), args.lake, f"{args.database}." if args.database else None
    )


LAKE_OPTIONS = (
    option("--lake", "folder that holds the three tables", required=True),
    option(
        "--database", "database in which to keep a view of each table that is written"
    ),
)
PARSERS = {
    "lines": tick_files.parse_ticks,
    "unframed": tick_files.parse_unframed_ticks,
    "extra-fields": tick_files.parse_ticks_with_extras,
}
LAYOUT_OPTION = option(
    "--layout", "how to read a line", choices=PARSERS, default="lines"
)
DATE_FORMAT_OPTION = option(
    "--date-format",
    "accepted besides ISO, such as MM/dd/yyyy or 'dd-MM-yyyy HH:mm:ss'; may be repeated",
    action="append",
    dest="formats",
    default=[],
)
PREFIX_OPTION = option(
    "--prefix", "what stands before a bucket's name", default="s3://"
)

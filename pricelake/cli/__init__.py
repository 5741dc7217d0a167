"""Load, maintain and query a lake of market prices."""

import dataclasses
import json
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from pricelake.cli import loads, reports, streams, tables
from pricelake.cli.command import Command
from pricelake.errors import LakeError
from pricelake.operators.reports import FAILED


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    try:
        report = args.run(args)
    except (LakeError, AnalysisException) as error:
        print(f"pricelake: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(report, default=dataclasses.asdict))
    return int(isinstance(report, dict) and report.get("status") == FAILED)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pricelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    members = (
        m for module in (loads, streams, tables, reports) for m in vars(module).values()
    )
    for name, options, handler in (
        member for member in members if isinstance(member, Command)
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser

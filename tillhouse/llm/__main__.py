"""Run a corpus report on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__.splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument(
                "--data",
                required=True,
                metavar="FOLDER",
                help="where the Parquet tables lie",
            )
            subparser.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="a new folder for the report",
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()

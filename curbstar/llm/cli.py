"""Command-line interface for running one corpus operator on a corpus directory."""

import argparse
import inspect
from collections.abc import Sequence

from curbstar.llm import queries
from curbstar.session import build_session


def build_job_parser(description: str) -> argparse.ArgumentParser:
    """Build an argument parser with the options common to all corpus jobs."""
    parser = argparse.ArgumentParser(
        description=description, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "--data-dir", default=".", help="the folder of the Parquet input tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write Parquet files to"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Write one ready-made query's result to a new folder."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = build_job_parser(main.__doc__)
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of those below"
    )
    parser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
    )
    options = parser.parse_args(arguments)
    result = queries_by_name[options.query](
        build_session(options.master), options.data_dir
    )
    result.write.parquet(options.output)

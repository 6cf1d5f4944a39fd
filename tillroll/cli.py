"""Command-line interface for listing queries and running them on a data directory."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date
from difflib import get_close_matches

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillroll.plans.validation import ReportTotalsDiffer
from tillroll.queries import cleaning, jobs, models, reports, streams
from tillroll.reports.suite import UnknownReport
from tillroll.session import build_session
from tillroll.sources import tables
from tillroll.sources.catalog import BadTableName
from tillroll.sources.csv_exports import HiddenExports
from tillroll.sources.schemas import SchemaMismatch

# CLI options forwarded as keyword arguments to queries that accept them.
_QUERY_OPTIONS = "output stored as_of interval max_batch_bytes table_name sql report parameters".split()

# Data and path errors, where a short message is more useful than a stack trace.
_DATA_ERRORS = (
    AnalysisException,
    BadTableName,
    FileExistsError,
    FileNotFoundError,
    HiddenExports,
    ReportTotalsDiffer,
    SchemaMismatch,
    UnknownReport,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `tillroll.queries`, keyed by name."""
    return {
        name: function
        for module in (jobs, cleaning, reports, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _query(name: str) -> Callable[..., DataFrame]:
    queries = available_queries()
    if name not in queries:
        suggestions = (
            " or ".join(get_close_matches(name, queries)) or "the list command"
        )
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; try {suggestions}"
        )
    return queries[name]


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parameter(text: str) -> tuple[str, object]:
    name, value = _setting(text)
    parsers = {
        r"\d{4}-\d\d-\d\d": date.fromisoformat,
        r"-?\d+": int,
        r"-?\d*\.\d+": float,
    }
    return name, next(
        (
            parse(value)
            for pattern, parse in parsers.items()
            if re.fullmatch(pattern, value)
        ),
        value,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every query and what it does")
    run_parser = subparsers.add_parser(
        "run", help="run a query and show the first rows of its result"
    )
    run_parser.add_argument("query", type=_query, help="the name of the query")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data",
        help="the folder that holds the input tables, or a table that a job has stored",
    )
    source_group.add_argument(
        "--stored",
        help="what report_from_stored_table or query_named_table should read",
    )
    run_parser.add_argument("--output", help="the folder in which to store the results")
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day on which churn and recency are measured",
    )
    run_parser.add_argument(
        "--interval",
        help="keep a stream running, with a micro-batch this often, such as '1 minute'",
    )
    run_parser.add_argument("--table-name", help="the named table to create or query")
    run_parser.add_argument("--sql", help="the query for query_named_table")
    run_parser.add_argument("--report", help="the report for report_from_stored_table")
    run_parser.add_argument(
        "--param",
        type=_parameter,
        action="append",
        dest="parameters",
        help="its parameter, NAME=VALUE",
    )
    run_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        help="how much of the feed a micro-batch may read",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows to print (default: 50)",
    )
    return parser


def _run(args: argparse.Namespace) -> None:
    parameters = inspect.signature(args.query).parameters
    options = {
        name: getattr(args, name)
        for name in _QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    # Jobs write their own output; results of all other queries are written here.
    output_path = None if "output" in parameters else options.pop("output", None)
    if unsupported := [name for name in options if name not in parameters]:
        raise argparse.ArgumentTypeError(
            f"{args.query.__name__} takes no --{unsupported[0].replace('_', '-')}"
        )

    result = args.query(
        build_session(args.master, dict(args.conf)), args.data, **options
    )
    if output_path:
        version = tables.publish_version(result, output_path)
        print(f"stored in {version.path()}")
        result = version.read()
    result.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in available_queries().items():
            print(f"{name:31} {inspect.getdoc(function).splitlines()[0]}")
        return
    try:
        _run(args)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except _DATA_ERRORS as error:
        parser.exit(1, f"tillroll: {type(error).__name__}: {error}\n")

"""Parse command-line arguments and dispatch to one of the `COMMANDS`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql.streaming import StreamingQuery

from tillsight.cli.commands import COMMANDS
from tillsight.errors import TillsightError
from tillsight.queries.index import QUERIES
from tillsight.session import build_session
from tillsight.sources.published import PublishedTables

log = logging.getLogger("tillsight")


def _parse_size_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


# argparse settings by parameter name. A command's options are derived from its function signature.
OPTIONS: dict[str, dict] = {
    "exports": {
        "help": "a CSV file or folder of them, or a *.parquet table of deliveries"
    },
    "lines": {"help": "a Parquet table of raw invoice lines"},
    "purchases": {
        "help": "raw invoice lines, or the output of clean-exports or upsert-exports"
    },
    "model": {
        "help": "the output of a training job, or a folder with deployed_*.parquet tables"
    },
    "lists": {"help": "the output of a job that publishes recommendations"},
    "trained": {"help": "the output of train or analyze"},
    "tracked": {"help": "the output of stream-segments"},
    "advice": {"help": "a Parquet table of marketing advice per segment"},
    "requests": {"help": "a Parquet table of requests"},
    "segment_requests": {"help": "a Parquet table of segment requests"},
    "product_requests": {"help": "a Parquet table of product requests"},
    "data": {"help": "a folder that holds the input tables as <table>.parquet"},
    "output": {"help": "where the results are published"},
    "table": {"help": "the name of a published table"},
    "name": {
        "help": "one of %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "NAME",
    },
    "product": {"help": "the exact description of a product"},
    "list_length": {"help": "how many similar products to list for each", "type": int},
    "catalog_size": {
        "help": "how many products get a list, or 'all'",
        "type": _parse_size_or_all,
    },
    "by_file": {
        "help": "equal lines in different files all count",
        "action": "store_true",
    },
    "strict": {
        "help": "fail if a purchase has an unreadable date",
        "action": "store_true",
    },
    "time_format": {
        "help": "a Spark datetime pattern, if dates are in neither usual format"
    },
    "base_before": {
        "help": "the first day after the base load",
        "type": date.fromisoformat,
    },
    "months": {
        "help": "replace only these month ends",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping"
    },
    "versions_kept": {
        "help": "how many of the newest versions must stay readable",
        "type": int,
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each of the `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "tillsight", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On a `TillsightError`, log it and return 1."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.pop("command")(build_session(), **options)
    except TillsightError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, PublishedTables):
        table_names = ", ".join(result.names())
        log.info(
            "%s is at version %d with %s", result.location, result.version, table_names
        )
    return 0

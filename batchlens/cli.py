"""Command-line interface. Exit codes: 0 for success, 1 for a failed job, 2 for a usage error."""

from __future__ import annotations

import argparse
import inspect
import sys
import traceback
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException

from batchlens import __doc__ as summary
from batchlens.analytics.dwell import slot_labels
from batchlens.jobs import JOBS
from batchlens.jobs.registry import Job
from batchlens.jobs.stores import STORES
from batchlens.plans import all_queries
from batchlens.session import build_session
from batchlens.sources.tables import SCHEMAS


def positive_integer(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def hour_cuts(text: str) -> list[int]:
    boundaries = [int(hour) for hour in text.split("-")]
    slot_labels(boundaries)
    return boundaries


_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings per job parameter. Keyword-only parameters are options; the rest are positional.
_ARGUMENTS: dict[str, dict] = {
    "inputs": {
        "nargs": "+",
        "metavar": "INPUT",
        "help": "files, folders or patterns to read",
    },
    "input_path": {"metavar": "INPUT", "help": "the file or folder to read"},
    "output": {"help": "the folder to write"},
    "data_dir": {"help": "a folder of <table>.parquet tables"},
    "counts": {"help": "the output of item-cooccurrence"},
    "ratings": {"help": "the output of item-ratings"},
    "partials": {"help": "the output of partial-scores"},
    "model": {"help": "the output of train-rating-model"},
    "name": {"choices": sorted(all_queries()), "help": "one of %(choices)s"},
    "store": {"choices": list(STORES), "help": "one of %(choices)s"},
    "table": {"choices": list(SCHEMAS), "help": "one of %(choices)s"},
    "batch_id": {"help": "a name that this batch and no other has, such as its date"},
    "buckets": {
        "type": positive_integer,
        "help": "the hash buckets of a new store without days",
    },
    "cuts": {
        "type": hour_cuts,
        "help": "the hours at which time slots end, such as 9-17",
    },
    "day": {**_DAY, "help": "the day to report on"},
    "every": {"help": 'keep watching, at an interval such as "5 minutes"'},
    "first_day": {**_DAY, "help": "the first day of the range"},
    "from_vectors": {
        "action": "store_true",
        "help": "the input is the output of user-vectors",
    },
    "last_day": {**_DAY, "help": "the last day of the range"},
    "marker": {"help": "what marks a reply in a subject"},
    "max_files": {
        "type": positive_integer,
        "help": "the most files to take into one batch",
    },
    "max_gap_minutes": {
        "type": positive_integer,
        "help": "the longest silence within a stay",
    },
    "max_gap_days": {"type": int, "help": "the longest run of missing days to fill in"},
    "missing": {"type": int, "help": "the value that stands for no measurement"},
    "own_domain": {"help": "the site's own domain, which is no outside source"},
    "pages": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "the tracked pages, or @FILE of them",
    },
    "resume": {
        "action": "store_true",
        "help": "keep the stages that a stopped run finished",
    },
    "segments": {
        "action": "store_true",
        "help": "leave very long lists in ordered segments",
    },
    "sep": {"help": "what separates key and value"},
    "shape": {
        "nargs": 2,
        "type": positive_integer,
        "metavar": ("ROWS", "COLUMNS"),
        "help": "the size of the product, to write its zero cells too",
    },
    "strict": {
        "action": "store_true",
        "help": "fail, before writing, if any row is rejected",
    },
    "top_n": {"type": positive_integer, "help": "the length of each list"},
    "year": {"type": positive_integer, "help": "the year of dates that have none"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "batchlens", description=summary, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in sorted(JOBS.items()):
        doc = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print each rejection reason and its row count, separated by a tab."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    try:
        reject_counts = JOBS[command](
            build_session(f"batchlens {command}"), **arguments
        )
    except Exception as error:
        if not isinstance(error, (AnalysisException, OSError, ValueError)):
            traceback.print_exc()
        print(f"batchlens {command} failed: {error}", file=sys.stderr)
        return 1
    for reason, count in sorted((reject_counts or {}).items()):
        print(f"{reason}\t{count}")
    return 0


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name = parameter.name
        arg_spec = dict(_ARGUMENTS[parameter.name])
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name, **{"metavar": name.upper(), **arg_spec})
            continue
        if parameter.default is parameter.empty:
            arg_spec["required"] = True
        else:
            arg_spec["default"] = parameter.default
            arg_spec["help"] += " (default: %(default)r)" if parameter.default else ""
        parser.add_argument(f"--{name.replace('_', '-')}", **arg_spec)

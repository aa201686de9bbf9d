"""The command line: refresh the layers from CSV files, list the queries, or run one."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Sequence

from panelmend.catalog import get_all_queries
from panelmend.plans.cleaning.repair import Profile
from panelmend.plans.refresh.daily import RefreshStopped, full_refresh
from panelmend.plans.refresh.origins import CsvFolder
from panelmend.session import build_session

log = logging.getLogger(__name__)

# EX_TEMPFAIL, the conventional exit status for a retryable failure.
EXIT_STOPPED = 75


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelmend", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh = subparsers.add_parser(
        "refresh", help="rebuild every layer from a folder of CSV files, and publish"
    )
    refresh.add_argument(
        "folder", help="holds the raw files, such as test.csv and train.csv"
    )
    refresh.add_argument(
        "--base", required=True, help="where the raw, bronze and silver layers are kept"
    )
    refresh.add_argument(
        "--publish",
        required=True,
        help="path or URI that gets the CSV tables under silver/",
    )
    refresh.add_argument(
        "--profile", type=Profile, choices=list(Profile), default=Profile.CALENDAR
    )
    refresh.add_argument(
        "--unsorted",
        action="store_true",
        help="do not order the rows by customer and month",
    )
    refresh.add_argument(
        "--run-id",
        help="for example the date; the same id resumes a run that did not finish",
    )
    refresh.set_defaults(command=_handle_refresh)

    run = subparsers.add_parser(
        "run", help="run one query on a folder of Parquet tables"
    )
    run.add_argument("query", choices=get_all_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run.set_defaults(command=_handle_run)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_handle_list
    )
    return parser


def _handle_refresh(options: argparse.Namespace) -> int:
    """Run a full refresh. On SIGTERM, stop after the current step so that the run can be resumed."""
    stop_requested = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_requested.set())
    try:
        full_refresh(
            build_session(),
            CsvFolder(options.folder),
            options.base,
            options.publish,
            options.profile,
            in_order=not options.unsorted,
            run_id=options.run_id,
            stop_before=lambda step: stop_requested.is_set(),
        )
    except RefreshStopped as exc:
        log.warning("%s", exc)
        return EXIT_STOPPED
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    return 0


def _handle_run(options: argparse.Namespace) -> int:
    result_df = get_all_queries()[options.query](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _handle_list(options: argparse.Namespace) -> int:
    for name, query in get_all_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")
    return 0

"""The options of each subcommand, and what becomes of its result."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from darkhours.cli import commands
from darkhours.errors import DarkhoursError
from darkhours.functions.periods import parse_period
from darkhours.operators.reports.queue import QueueRequest
from darkhours.operators.reports.ranking import RANKING_ORDERS
from darkhours.plans.profile import PROFILES
from darkhours.rules import SEVERITIES, STATUSES
from darkhours.session import session_builder
from darkhours.sources.exports import write_documents

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 200
_MAX_TABLE_COLUMNS = 12


def _store(options: ArgumentParser) -> None:
    options.add_argument("--store", required=True, help="folder of the stored tables")


def _archive(options: ArgumentParser) -> None:
    options.add_argument(
        "--archive", required=True, help="folder of one year's publications"
    )


def _period(options: ArgumentParser) -> None:
    options.add_argument("--period", type=parse_period, metavar="YYYY-MM")


def _releases(options: ArgumentParser) -> None:
    options.add_argument(
        "releases", nargs="+", help="Parquet files or folders, oldest first"
    )


def _states(options: ArgumentParser) -> None:
    options.add_argument(
        "--states", help="Parquet table of state prefixes; default: Brazil's"
    )


def _job_state(options: ArgumentParser) -> None:
    options.add_argument(
        "--state", required=True, help="folder of the job's tables and progress"
    )


def _stream(options: ArgumentParser) -> None:
    options.add_argument("source", help="folder where the files arrive")
    _job_state(options)
    _states(options)
    options.add_argument(
        "--interval", help="such as '10 minutes'; default: catch up and stop"
    )


def _queue_request(options: ArgumentParser) -> None:
    options.add_argument("--severity", nargs="+", choices=SEVERITIES, default=())
    options.add_argument("--status", nargs="+", choices=STATUSES, default=())
    options.add_argument("--utility", type=int, help="tax id")
    options.add_argument("--page", type=int, default=QueueRequest.page)
    options.add_argument("--size", type=int, default=QueueRequest.size)
    options.add_argument(
        "--view",
        choices=("items", "utilities", "blocks", "absences"),
        default="items",
        help="a page, plain or by utility; all alerts with storms collapsed; or all missing units",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="darkhours", description="Power-outage analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        options = subcommands.add_parser(name, help=text, description=text)
        options.set_defaults(command=command)
        options.add_argument(
            "--output", help="new folder for the whole result, as JSON lines"
        )
        options.add_argument(
            "--rows",
            type=int,
            default=_MAX_DISPLAY_ROWS,
            help="the most rows to print without --output; default: %(default)s",
        )
        for add_group in option_groups:
            add_group(options)
        return options

    ingest = add(commands.ingest, _store, _releases, _states)
    ingest.add_argument(
        "--cutoff", type=parse_period, metavar="YYYY-MM", help="last month to load"
    )
    ingest.add_argument(
        "--year",
        type=int,
        action="append",
        dest="years",
        help="the year to detect, once for each release; default: the one in its name",
    )
    ingest.add_argument(
        "--dry-run", action="store_true", help="count, and store nothing"
    )
    add(commands.backfill, _store, _releases, _states)
    add(commands.archive, _archive, _releases)
    add(commands.recall, _archive).add_argument("publication", type=int, nargs="?")
    add(commands.aggregate, _store)
    add(commands.detect, _store, _period)
    add(commands.notify, _store).add_argument(
        "--run", type=int, help="default: the last success"
    )

    add(commands.queue, _store, _period, _queue_request)
    add(commands.bulletin, _store, _period)
    ranking = add(commands.ranking, _store, _period)
    ranking.add_argument("--order", choices=list(RANKING_ORDERS), default="dec")
    ranking.add_argument("--limit", type=int, default=20)
    add(commands.unit, _store, _period).add_argument("unit_id", type=int, nargs="?")
    outages = add(commands.outages, _store)
    outages.add_argument(
        "--period", type=parse_period, required=True, metavar="YYYY-MM"
    )
    outages.add_argument("unit_ids", type=int, nargs="+")
    add(commands.events, _store)
    add(commands.stages, _store)

    for command in (
        commands.periods,
        commands.runs,
        commands.audit,
        commands.superseded,
    ):
        add(command, _store)
    add(commands.export, _store).add_argument("folder")
    profile = add(commands.profile, _releases)
    profile.add_argument("--show", choices=list(PROFILES), default="overview")

    add(commands.follow_facts, _stream)
    add(commands.follow_totals, _stream)
    warnings = add(commands.follow_warnings, _stream, _store)
    warnings.add_argument(
        "--since", type=parse_period, required=True, metavar="YYYY-MM"
    )
    add(commands.rejected, _job_state)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit code is 1 if a release is rejected or a request is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("darkhours").setLevel(logging.INFO)
    try:
        result = args.command(session_builder().getOrCreate(), args)
    except DarkhoursError as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        write_documents(result, args.output)
    elif result is not None:
        result.show(
            args.rows, truncate=False, vertical=len(result.columns) > _MAX_TABLE_COLUMNS
        )
    return 0

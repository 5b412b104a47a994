"""Command-line interface: ``python -m lingomart <command>``.

Paths may be on any Hadoop file system. The exit status is 1 when a command has run but found
something that needs attention, so that a scheduler can alert on it.
"""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from lingomart.crawl.forms import FULL_FORM_PARAMETERS
from lingomart.matching.recent import (
    DEFAULT_PARTNERS,
    match_partners,
    match_partners_as_of,
)
from lingomart.operators.audits import audit_facts, audit_intervals, find_key_violations
from lingomart.operators.volume import Band
from lingomart.plans import crawl, maintenance
from lingomart.plans.daily_load import DailyLoad, StaleDayError
from lingomart.schemas import (
    DIMENSION_SCHEMA,
    FACT_SCHEMA,
    FORM_SCHEMA,
    PAGE_SCHEMA,
    STAGING_SCHEMA,
)
from lingomart.session import build_session
from lingomart.sources.folders import Folder
from lingomart.sources.landing import RUN_FOLDER, Landing
from lingomart.sources.load_log import SKIPPED, Outcome
from lingomart.sources.tables import read_table
from lingomart.sources.warehouse import Warehouse
from lingomart.streaming.feeds import drain
from lingomart.streaming.ingest import watch_landing

Command = Callable[[argparse.Namespace], bool | None]

_PATH_ARGUMENTS = {
    "forms": "Parquet table of fetched search forms",
    "frontier": "folder for the fetcher's URL lists",
    "pages": "Parquet table of fetched result pages",
    "landing": "landing folder",
    "listings": "Parquet table of typed staging rows",
    "dimension": "Parquet table of member versions",
    "facts": "Parquet table of login facts",
    "warehouse": "warehouse folder",
    "tables": "folder of input tables",
    "output": "new folder for the result",
}
_OPTIONS = {
    "day": {"type": date.fromisoformat, "help": "business day"},
    "stamp": {"type": date.fromisoformat, "help": "the run's date stamp"},
    "name": {"help": "module and function, such as reports.active_members"},
    "--day": {"type": date.fromisoformat, "help": "only this business day"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "use the profiles and logins of a past day",
    },
    "--stamp": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "only this run",
    },
    "--gzip": {"action": "store_true", "help": "the landed files are compressed"},
    "--run-name": {
        "default": RUN_FOLDER,
        "help": "a run's folder or file, with {} for the stamp",
    },
    "--band": {
        "type": int,
        "default": 10,
        "help": "accepted change in volume, in percent",
    },
    "--no-check": {"action": "store_true", "help": "load whatever the volume"},
    "--strict": {"action": "store_true", "help": "refuse a day that has no baseline"},
    "--once": {"action": "store_true", "help": "stop when all files so far are loaded"},
    "--partners": {
        "type": int,
        "default": DEFAULT_PARTNERS,
        "help": "partners per member",
    },
}
_CHECK_OPTIONS = ("--band", "--no-check", "--strict")


def plan_searches(args: argparse.Namespace) -> bool:
    """Write the seed URLs for each run's crawl."""
    frontier = crawl.plan_searches(read_table(args.forms, FORM_SCHEMA), args.frontier)
    return bool(frontier.unusable_stamps)


def plan_recrawl(args: argparse.Namespace) -> bool:
    """Write the URLs needed to complete each run's crawl."""
    pages = read_table(args.pages, PAGE_SCHEMA)
    forms = read_table(args.forms, FORM_SCHEMA)
    return bool(
        crawl.plan_recrawl(
            pages, forms, args.frontier, FULL_FORM_PARAMETERS
        ).unusable_stamps
    )


def load_pages(args: argparse.Namespace) -> bool:
    """Land fetched pages as CSV and load them."""
    pages = read_table(args.pages, PAGE_SCHEMA)
    warehouse = Warehouse(args.warehouse)
    landing = Landing(args.landing, args.gzip, args.run_name)
    return _any_rejected(
        crawl.crawl_to_warehouse(pages, landing, warehouse, args.stamp)
    )


def load(args: argparse.Namespace) -> bool:
    """Load all pending runs from a landing folder, or a single day."""
    job = _build_daily_load(args)
    landing = Landing(args.landing, args.gzip, args.run_name)
    return _any_rejected(
        [job.load_day(landing, args.day)] if args.day else job.catch_up(landing)
    )


def watch(args: argparse.Namespace) -> None:
    """Load runs as they are marked complete."""
    job = watch_landing(
        Landing(args.landing, args.gzip, args.run_name), _build_daily_load(args)
    )
    if args.once:
        drain(job)
    else:
        job.trigger(processingTime="1 minute").start().awaitTermination()


def mark_complete(args: argparse.Namespace) -> None:
    """Signal to the streaming job that all files of a run have landed."""
    args.landing.require()
    Landing(args.landing).mark_complete([args.stamp])


def reload(args: argparse.Namespace) -> bool:
    """Reload a day from corrected staging rows, rolling back all later days."""
    listings = read_table(args.listings, STAGING_SCHEMA)
    return _any_rejected([_build_daily_load(args).reload_day(listings, args.day)])


def roll_back(args: argparse.Namespace) -> None:
    """Roll back a day and all later days."""
    maintenance.roll_back(Warehouse(args.warehouse), args.day)


def import_tables(args: argparse.Namespace) -> None:
    """Bootstrap a warehouse from existing tables."""
    dim = read_table(args.dimension, DIMENSION_SCHEMA)
    facts = read_table(args.facts, FACT_SCHEMA)
    Warehouse(args.warehouse).import_tables(dim, facts)


def rebuild(args: argparse.Namespace) -> None:
    """Rebuild the dimension and fact tables from all retained staging runs."""
    maintenance.rebuild(
        read_table(args.listings, STAGING_SCHEMA), Warehouse(args.warehouse)
    )


def audit(args: argparse.Namespace) -> bool:
    """Count key violations, invalid member histories and invalid facts."""
    warehouse = Warehouse(args.warehouse)
    dim = warehouse.dimension()
    facts = warehouse.facts()
    violation_counts = {
        "broken dimension keys": find_key_violations(dim, ["id"]).count(),
        "broken fact keys": find_key_violations(facts, FACT_SCHEMA.names).count(),
        "members with a faulty history": audit_intervals(dim).count(),
        "faulty facts": audit_facts(facts, dim).count(),
    }
    for check_name, count in violation_counts.items():
        print(f"{check_name}: {count}")
    return any(violation_counts.values())


def repair(args: argparse.Namespace) -> None:
    """Repair invalid member histories and remap their facts."""
    warehouse = Warehouse(args.warehouse)
    maintenance.repair_history(warehouse.dimension(), warehouse.facts(), warehouse)


def match(args: argparse.Namespace) -> None:
    """Write each member's best partners."""
    warehouse = Warehouse(args.warehouse)
    dim = warehouse.dimension()
    facts = warehouse.facts()
    if args.as_of:
        partners = match_partners_as_of(dim, facts, args.as_of, args.partners)
    else:
        partners = match_partners(dim, facts, args.partners)
    partners.write.parquet(args.output.path)


def query(args: argparse.Namespace) -> None:
    """Run a query from lingomart.queries and write its result."""
    module_name, _, function_name = f"lingomart.queries.{args.name}".rpartition(".")
    query_fn = getattr(importlib.import_module(module_name), function_name)
    query_fn(args.tables.spark, args.tables.path).write.parquet(args.output.path)


COMMANDS: dict[Command, Sequence[str]] = {
    plan_searches: ("forms", "frontier"),
    plan_recrawl: ("pages", "forms", "frontier"),
    load_pages: ("pages", "landing", "warehouse", "--stamp", "--gzip", "--run-name"),
    load: ("landing", "warehouse", "--day", "--gzip", "--run-name", *_CHECK_OPTIONS),
    watch: ("landing", "warehouse", "--once", "--gzip", "--run-name", *_CHECK_OPTIONS),
    mark_complete: ("landing", "stamp"),
    reload: ("listings", "warehouse", "day", *_CHECK_OPTIONS),
    roll_back: ("warehouse", "day"),
    import_tables: ("dimension", "facts", "warehouse"),
    rebuild: ("listings", "warehouse"),
    audit: ("warehouse",),
    repair: ("warehouse",),
    match: ("warehouse", "output", "--as-of", "--partners"),
    query: ("name", "tables", "output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lingomart").setLevel(logging.INFO)
    _resolve_paths(args, build_session(args.master))
    try:
        return 1 if args.command(args) else 0
    except (FileNotFoundError, StaleDayError, maintenance.KeyViolationError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lingomart")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            settings = _OPTIONS.get(argument) or {"help": _PATH_ARGUMENTS[argument]}
            subparser.add_argument(argument, **settings)
    return parser


def _resolve_paths(args: argparse.Namespace, spark: SparkSession) -> None:
    for name in _PATH_ARGUMENTS.keys() & vars(args).keys():
        setattr(args, name, Folder(spark, getattr(args, name)))


def _build_daily_load(args: argparse.Namespace) -> DailyLoad:
    band = None if args.no_check else Band.of_percent(args.band)
    return DailyLoad(Warehouse(args.warehouse), band, args.strict)


def _any_rejected(outcomes: Sequence[Outcome]) -> bool:
    return any(not outcome.loaded and outcome.status != SKIPPED for outcome in outcomes)

"""Command-line interface with one subcommand per job and one argument per job parameter."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import UTC, date, datetime

from salesflow import jobs
from salesflow.plans.extraction import DATABASE_TABLES
from salesflow.plans.warehouse import Warehouse
from salesflow.session import build_session

JOBS = (
    jobs.nightly,
    jobs.load_orders,
    jobs.load_orders_by,
    jobs.load_order_changes,
    jobs.load_reconciled_orders,
    jobs.load_products,
    jobs.load_feedback,
    jobs.land,
    jobs.build_fact,
    jobs.build_item_fact,
    jobs.refresh_fact,
    jobs.merge_products,
    jobs.backfill_feedback,
    jobs.merge_feedback,
    jobs.compact_orders,
    jobs.publish,
    jobs.mirror_sources,
    jobs.quarantine,
    jobs.check_volumes,
    jobs.query,
    jobs.stream,
)


def day(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` date, or ``today`` for the current UTC date."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


POSITIONALS = {
    "table": {"choices": list(DATABASE_TABLES)},
    "column": {"help": "a date or time of the orders or their items"},
    "query_name": {
        "choices": sorted(jobs.QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "stream_name": {
        "choices": list(jobs.STREAMS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "inputs": {
        "nargs": "+",
        "metavar": "FOLDER",
        "help": "where the files of each of the stream's sources arrive",
    },
}

OPTIONS = {
    "warehouse": {
        "help": "the warehouse's folder, on any file system that Spark can write"
    },
    "load_date": {
        "type": day,
        "default": "today",
        "help": "the day that the load counts for (default: today in UTC)",
    },
    "as_of": {
        "type": day,
        "help": "an audit's load date (default: today) or a model's cutoff (default: by the data)",
    },
    "extract": {
        "help": "a folder of Parquet copies of the source tables, to read instead"
    },
    "feedback_folder": {
        "help": "the folder of the daily feedback_YYYY_MM_DD.csv files"
    },
    "url": {
        "help": "the product service's address, with {page} in place of a page number"
    },
    "attempts": {
        "type": int,
        "help": "how often to try a page at most (default: %(default)s)",
    },
    "empty_page_ends": {
        "action": "store_true",
        "help": "an empty array ends the catalogue, as status 404 does",
    },
    "by_last_change": {
        "action": "store_true",
        "help": "load orders by last_updated instead of by their date",
    },
    "overlap_days": {
        "type": int,
        "help": "read this many loaded days again, to catch late orders",
    },
    "lookback_days": {
        "type": int,
        "help": "read files at most this many days old (default: %(default)s)",
    },
    "allow_empty": {
        "action": "store_true",
        "help": "succeed even if none of the due files is there",
    },
    "only_ordered": {
        "action": "store_true",
        "help": "quarantine products that occur in no order item",
    },
    "source_zone": {
        "help": "standardize the fact, converting order times from this zone to UTC"
    },
    "database": {
        "help": "the metastore's database for the tables (default: %(default)s)"
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of ending when caught up"
    },
    "max_bytes_per_batch": {
        "type": int,
        "help": "work through a backlog in micro-batches of about this size",
    },
    "show": {"type": int, "metavar": "ROWS", "help": "also print this many rows"},
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = ArgumentParser(
        prog="salesflow", description="Load, check and analyse a sales data warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name in POSITIONALS:
                subparser.add_argument(name, **POSITIONALS[name])
            else:
                default = (
                    {}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                option = OPTIONS[name] | default
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}",
                    required="default" not in option,
                    **option,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``. Exceptions propagate, so a failed job exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesflow").setLevel(logging.INFO)
    job = options.pop("job")
    warehouse_root = options.pop("warehouse")
    job(Warehouse(build_session(), warehouse_root), **options)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

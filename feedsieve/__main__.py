"""Run the daily job from a shell or a scheduler: ``python -m feedsieve --help``."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.operators.days import select_days
from feedsieve.plans.daily import run_days
from feedsieve.plans.status import build_day_overview
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.session import build_session
from feedsieve.sources.landing import UnreadableDay

_RUN_FLAGS = {
    "resume": "leave out the days that an earlier run finished",
    "skip_unreadable": "report days with absent or damaged files instead of stopping at the first",
    "one_line_records": "take a line break in a quoted cell for damage",
}
_POLICY_FLAGS = {
    "check_claimed_date": "quarantine rows that claim another date than their folder's",
    "keep_keyless_rows": "quarantine every row without a record id, not one per day",
    "freeform_times": "also read times outside the declared formats",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Process the requested days and print an output summary. Return 1 if a day is unreadable."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        days = select_days(args.date, args.start, args.end)
    except ValueError as error:
        parser.error(str(error))
    policy = Policy(**{name: getattr(args, name) for name in _POLICY_FLAGS})
    run_options = {name: getattr(args, name) for name in _RUN_FLAGS}

    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = run_days(
            spark, args.input, args.output, days, policy=policy, **run_options
        )
    except UnreadableDay as error:
        print(error, file=sys.stderr)
        return 1
    build_day_overview(Store(spark, args.output), result.written).orderBy(
        INGEST_DATE_COL
    ).show(len(days))
    return 1 if result.failed else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedsieve", description="Clean and check daily CSV feeds."
    )
    parser.add_argument(
        "input", help="the folder that holds the ingest_date=YYYY-MM-DD folders"
    )
    parser.add_argument("output", help="the folder for rows, metrics and reports")
    parser.add_argument(
        "--date", type=date.fromisoformat, help="one day; wins over a range"
    )
    parser.add_argument(
        "--start", type=date.fromisoformat, help="the first day of a range"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="the last day of a range"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has decided"
    )
    for name, help_text in (_RUN_FLAGS | _POLICY_FLAGS).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    return parser


if __name__ == "__main__":
    sys.exit(main())

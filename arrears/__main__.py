"""Command line for the batch jobs, for use with spark-submit or python -m.

    python -m arrears load     --feeds DIR --warehouse DIR
    python -m arrears mart     --feeds DIR --warehouse DIR [--date 2024-12-31]
    python -m arrears backfill --feeds DIR --warehouse DIR --start 2024-12-01 --end 2024-12-31
    python -m arrears quality  --feeds DIR --warehouse DIR

The warehouse folder must be shared storage on a cluster; so must the
session's ``spark.checkpoint.dir``. Each command prints a short summary.
"""

from __future__ import annotations

import argparse
import datetime as dt

from arrears import settings as S
from arrears.operators.quality import validate_feeds
from arrears.plans.mart_jobs import backfill, build_daily_tasks
from arrears.plans.warehouse_jobs import build_warehouse
from arrears.session import build_session
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import Warehouse


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="arrears", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["load", "mart", "backfill", "quality"])
    parser.add_argument("--feeds", required=True, help="folder of raw feeds")
    parser.add_argument("--warehouse", required=True, help="folder of the stored tables")
    parser.add_argument("--date", type=_date, default=S.AS_OF, help="snapshot (as-of) date")
    parser.add_argument("--start", type=_date, help="first day of a backfill")
    parser.add_argument("--end", type=_date, help="last day of a backfill")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_from_submit()
    feeds = Feeds(spark, args.feeds)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "load":
        build_warehouse(feeds, wh).show(truncate=False)
    elif args.command == "mart":
        tasks = build_daily_tasks(wh, args.date)
        print(f"{args.date}: {tasks.count()} tasks")
    elif args.command == "backfill":
        if not (args.start and args.end):
            parser.error("backfill needs --start and --end")
        show_all(backfill(wh, args.start, args.end))
    elif args.command == "quality":
        wh.overwrite("feed_quality_report", validate_feeds(feeds))
        show_all(wh.table("feed_quality_report").where("n_rows > 0"))


def show_all(report) -> None:
    report.show(max(1, report.count()), truncate=False)


def build_session_from_submit():
    """The session spark-submit configured, with the engine's SQL settings."""
    from pyspark.sql import SparkSession

    from arrears.session import apply_sql_settings
    spark = SparkSession.builder.appName("arrears").getOrCreate()
    apply_sql_settings(spark)
    return spark


if __name__ == "__main__":
    main()

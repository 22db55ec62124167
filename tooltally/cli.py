"""Command line for the scheduled and manual jobs.

    spark-submit -m tooltally.cli refresh  --source DIR --table db.tool_daily [--weekly db.tool_weekly] \
        [--as-of 2018-07-01]
    spark-submit -m tooltally.cli rebuild  --source DIR --table db.tool_daily --weekly db.tool_weekly \
        --start 2018-01-01 --end 2018-06-29 [--click-start 2017-01-01] [--mode replace_range] \
        [--engagement-start 2018-06-21] [--attributed-only] [--devices 3]
    spark-submit -m tooltally.cli weekly   --source DIR --table db.tool_daily --weekly db.tool_weekly
    spark-submit -m tooltally.cli repair   --source DIR --table db.tool_daily --since 2018-04-01 \
        --published-before 2018-06-21 --loaded-from 2018-06-22
    spark-submit -m tooltally.cli report   --source DIR --name weekly_tool_shares --out PATH

``--source catalog:<database>`` reads the ten tables from a catalog database instead.

The run date is read once (``--as-of``, default today) and every window of the run
is derived from it.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import date

from tooltally.config import daily_preset, window
from tooltally.plans import reports
from tooltally.plans.daily import WRITE_MODES, rebuild, rebuild_weekly, refresh_daily, repair_late_dates
from tooltally.session import build_session
from tooltally.sources.tables import load_catalog_sources, load_sources


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tooltally")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "rebuild", "weekly", "repair", "report"):
        c = sub.add_parser(name)
        c.add_argument("--source", required=True,
                       help="folder holding the source tables, or catalog:<database>")
        if name != "report":
            c.add_argument("--table", required=True, help="daily table name")
        if name in ("refresh", "rebuild", "weekly"):
            c.add_argument("--weekly", required=name == "weekly", help="weekly table name")
        if name == "refresh":
            c.add_argument("--as-of", type=date.fromisoformat, default=None)
        if name == "rebuild":
            c.add_argument("--start", type=date.fromisoformat, required=True)
            c.add_argument("--end", type=date.fromisoformat, required=True)
            c.add_argument("--click-start", type=date.fromisoformat, default=None)
            c.add_argument("--mode", choices=WRITE_MODES, default="replace_range")
            c.add_argument("--engagement-start", type=date.fromisoformat, default=None,
                           help="first day of impressions and clicks, if later than that of sales and spend")
            c.add_argument("--attributed-only", action="store_true", help="leave out sales credited to no tool")
            c.add_argument("--devices", type=int, choices=(2, 3), default=None,
                           help="create the table in the published layout for so many devices")
        if name == "repair":
            c.add_argument("--since", type=date.fromisoformat, required=True,
                           help="first date the daily table publishes")
            c.add_argument("--published-before", type=date.fromisoformat, required=True,
                           help="dates before this one were published earlier")
            c.add_argument("--loaded-from", type=date.fromisoformat, required=True,
                           help="rows loaded on or after this day were not yet published")
        if name == "report":
            c.add_argument("--name", required=True)
            c.add_argument("--out", required=True, help="Parquet folder for the result")
    args = p.parse_args(argv)
    spark = build_session()
    if args.source.startswith("catalog:"):
        src = load_catalog_sources(spark, args.source[len("catalog:"):])
    else:
        src = load_sources(spark, args.source)
    if args.command == "refresh":
        refresh_daily(src, args.table, daily_preset(args.as_of or date.today()), args.weekly)
    elif args.command == "rebuild":
        win = replace(window(args.start, args.end, click_start=args.click_start), engagement_start=args.engagement_start)
        rebuild(src, args.table, win, args.mode, args.weekly, args.attributed_only, args.devices)
    elif args.command == "weekly":
        rebuild_weekly(src, args.table, args.weekly)
    elif args.command == "repair":
        repair_late_dates(src, args.table, args.published_before, args.loaded_from, args.since)
    else:
        getattr(reports, args.name)(spark, args.source).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()

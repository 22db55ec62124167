"""The daily tool table as one lazy plan, and the jobs that write it.

``build_daily`` composes impressions, clicks, click lookup, conversions and spend
into the labelled daily table for a window. Nothing is materialised on the way:
the write (or the caller's action) triggers one Spark job plan that adaptive
execution re-plans at each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.config import DEFAULT_LOOKBACK_DAYS, ReportWindow, window
from tooltally.operators.consolidate import (
    MERGED, consolidate, layout_devices, plain_names, report_layout, tool_daily,
)
from tooltally.operators.facts import (
    click_daily, click_lookup, conversion_daily, engagement_daily, impression_daily, spend_daily,
)
from tooltally.operators.checks import dates_needing_repair, stale_dates
from tooltally.operators.weekly import tool_weekly
from tooltally.schemas import DAILY_COLUMNS, GRAIN, WEEKLY_MEASURES
from tooltally.sources import sinks
from tooltally.sources.tables import Sources


def daily_fact(src: Sources, win: ReportWindow, mode: str = MERGED,
               attributed_only: bool = False, local_client_only: bool = False) -> DataFrame:
    """Engagement, sales and spend of the window combined at the grain (unlabelled)."""
    engagement = engagement_daily(impression_daily(src.impressions, win), click_daily(src.ad_clicks, win))
    conversions = conversion_daily(src.txn_lines, click_lookup(src.ad_clicks, win), win,
                                   attributed_only=attributed_only, local_client_only=local_client_only)
    spend = spend_daily(src.publisher_earnings, win)
    fact = consolidate(engagement, conversions, spend, mode)
    return fact.select(*GRAIN, *[c for c in fact.columns if c not in GRAIN])


def build_daily(src: Sources, win: ReportWindow, mode: str = MERGED,
                attributed_only: bool = False) -> DataFrame:
    """The labelled daily tool table (29 columns) for a window."""
    return tool_daily(daily_fact(src, win, mode, attributed_only), src.programs, src.publishers,
                      src.business_models, src.ad_tools, src.tool_categories)


def build_report(src: Sources, win: ReportWindow, mode: str = MERGED, devices: int = 3) -> DataFrame:
    """The daily table in the published column layout (37 or 33 columns)."""
    return report_layout(build_daily(src, win, mode), devices)


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """A written daily table under its own column names, whichever layout it is stored in."""
    stored = spark.table(table)
    return plain_names(stored) if layout_devices(stored.columns) else stored.select(*DAILY_COLUMNS)


def _as_stored(batch: DataFrame, table: str) -> DataFrame:
    """Daily rows in the layout that ``table`` is stored in."""
    devices = layout_devices(batch.sparkSession.table(table).columns)
    return report_layout(batch, devices) if devices else batch


#: Buckets of a newly created click history: about the tasks that should read it at once.
CLICK_BUCKETS = 64


@dataclass(frozen=True)
class RunResult:
    daily_table: str
    weekly_table: str | None
    emptied_dates: tuple[date, ...] = ()


def refresh_daily(src: Sources, daily_table: str, win: ReportWindow, weekly_table: str | None = None,
                  mode: str = MERGED) -> RunResult:
    """Scheduled refresh: recompute the window and restate exactly its dates.

    New rows are written first (each window date with rows is replaced whole),
    then window dates that received no rows are removed; dates outside the
    window are untouched. Rerunning with the same window converges to the same
    table, also after a run that stopped part way. The rows take the layout that the
    table has; ``mode`` says whether spend may stand on rows of its own, as in the published
    table. With ``weekly_table``, the retail weeks of the window follow.
    """
    batch = _as_stored(build_daily(src, win, mode), daily_table)
    emptied = sinks.replace_range(batch, daily_table, win.start, win.end)
    if weekly_table:
        update_weekly(src, daily_table, weekly_table, win.dates())
    return RunResult(daily_table, weekly_table, tuple(emptied))


def refresh_from_click_store(src: Sources, click_table: str, daily_table: str, win: ReportWindow,
                             buckets: int = CLICK_BUCKETS) -> RunResult:
    """``refresh_daily`` with clicks read from a stored history instead of the source.

    The history is a table bucketed by click id to which each run appends the clicks it lacks,
    so crediting a window's sales reads a year of clicks without shuffling them. ``buckets``
    counts when the table is created. A rerun changes neither table.
    """
    sinks.append_missing(src.ad_clicks, click_table, ["click_id"], buckets)
    stored = src.ad_clicks.sparkSession.table(click_table)
    return refresh_daily(src.replace(ad_clicks=stored), daily_table, win)


WRITE_MODES = ("replace_range", "replace_from_min", "replace_table", "create_table")


def rebuild(src: Sources, daily_table: str, win: ReportWindow, write_mode: str = "replace_range",
            weekly_table: str | None = None, attributed_only: bool = False, devices: int | None = None) -> RunResult:
    """Backfill or rebuild the daily table for a window, then (optionally) rebuild the
    weekly table in full from the whole daily table read back after the write.

    ``write_mode``: ``replace_range`` restates the window's dates,
    ``replace_from_min`` deletes from the batch's first date on and appends,
    ``replace_table`` drops and recreates, ``create_table`` creates and fails if
    the table exists. The last two store the published layout for two or three ``devices``,
    or the plain table without it; the first two keep the layout that the table has.
    """
    batch = build_daily(src, win, attributed_only=attributed_only)
    if write_mode in ("replace_range", "replace_from_min"):
        batch = _as_stored(batch, daily_table)
    elif devices:
        batch = report_layout(batch, devices)
    emptied: Sequence[date] = ()
    if write_mode == "replace_range":
        emptied = sinks.replace_range(batch, daily_table, win.start, win.end)
    elif write_mode == "replace_from_min":
        emptied = sinks.replace_from_min(batch, daily_table)
    elif write_mode == "replace_table":
        sinks.replace_table(batch, daily_table)
    elif write_mode == "create_table":
        sinks.create_table(batch, daily_table)
    else:
        raise ValueError(f"write_mode must be one of {WRITE_MODES}")
    if weekly_table:
        rebuild_weekly(src, daily_table, weekly_table)
    return RunResult(daily_table, weekly_table, tuple(emptied))


def repair_late_dates(src: Sources, daily_table: str, published_before: date, loaded_from: date,
                      since: date, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> RunResult:
    """Restate exactly the published dates that received fact rows after they were last
    published: event dates from ``since`` up to the day before ``published_before``
    with rows loaded at or after ``loaded_from`` 00:00 (a late click counts on its own
    click date). The dates are recomputed from all rows in one plan over their span,
    with clicks looked up ``lookback_days`` before its start; the date filter reaches
    the scans, and every other date of the table is left as it is.
    """
    late = dates_needing_repair(src.facts(), published_before, loaded_from)
    # One value per late date: bounded by the number of days in the range.
    dates = sorted({r[0] for r in late.where(F.col("event_dt") >= F.lit(since))
                    .select("event_dt").distinct().collect()})
    if not dates:
        return RunResult(daily_table, None, ())
    win = window(dates[0], dates[-1], lookback_days)
    batch = _as_stored(build_daily(src, win), daily_table).where(F.col("cal_dt").isin(dates))
    emptied = sinks.replace_dates(batch, daily_table, dates)
    return RunResult(daily_table, None, tuple(emptied))


def repair_stale_dates(src: Sources, daily_table: str, published: ReportWindow, loaded_from: date) -> DataFrame:
    """Restate exactly the dates of ``published`` that rows loaded from ``loaded_from`` 00:00 on made stale.

    Late clicks also change dates on which sales were made earlier: those are found from the
    clicks' side (``stale_dates``). The restated dates keep the published window's range of clicks,
    so the table then equals a rebuild; every other date is left as it is. Returns the restated
    dates with what made them stale, one row each.
    """
    spark = src.ad_clicks.sparkSession
    found = stale_dates(src.facts(), published, loaded_from)
    rows = sorted(found.collect())  # one row per date of the window at most
    dates = [r.cal_dt for r in rows]
    if dates:
        win = replace(published, start=dates[0], end=dates[-1])
        batch = _as_stored(build_daily(src, win), daily_table).where(F.col("cal_dt").isin(dates))
        sinks.replace_dates(batch, daily_table, dates)
    return spark.createDataFrame(rows, found.schema)


def _weekly(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly rows with the measures that the daily table stores."""
    return tool_weekly(daily, calendar, [m for m in WEEKLY_MEASURES if m in daily.columns])


def rebuild_weekly(src: Sources, daily_table: str, weekly_table: str) -> None:
    """Overwrite the weekly table in full from the whole daily table as stored."""
    spark = src.retail_calendar.sparkSession
    weekly = _weekly(read_daily(spark, daily_table), src.retail_calendar)
    sinks.replace_table(weekly, weekly_table, partition_by=("week_end_dt",))


def update_weekly(src: Sources, daily_table: str, weekly_table: str, touched: Sequence[date]) -> None:
    """Recompute only the retail weeks holding ``touched`` dates and keep other weeks.

    The weekly table is stored by week end, so the recomputed weeks replace their
    partitions and weeks left without rows are dropped; the result equals a full
    rebuild from the same daily table.
    """
    spark = src.retail_calendar.sparkSession
    cal = src.retail_calendar
    touched_weeks = (cal.where(F.col("cal_dt").isin(list(touched)))
                     .select("week_end_dt").distinct())
    week_dates = cal.join(touched_weeks, "week_end_dt", "left_semi").select("cal_dt")
    daily = read_daily(spark, daily_table).join(week_dates, "cal_dt", "left_semi")
    weekly = _weekly(daily, cal)
    weeks = [r[0] for r in touched_weeks.collect()]
    batch = weekly.persist()
    try:
        present = {r[0] for r in batch.select("week_end_dt").distinct().collect()}
        if present:
            sinks.overwrite_dates(batch, weekly_table)
        sinks.drop_dates(spark, weekly_table, [w for w in weeks if w not in present], "week_end_dt")
    finally:
        batch.unpersist()

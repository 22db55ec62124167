"""A daily table that newly loaded rows bring up to date without a recompute.

The table is stored as counters: sums that a new row only adds to or takes from, with the
number of rows behind each key. A late click moves an earlier sale to another tool, so sales are
counted again for whole transactions, before and after: no other transaction shares their distinct
transaction-items. All else follows from the new rows alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.config import ReportWindow
from tooltally.operators.consolidate import measure_type
from tooltally.operators.facts import (
    affiliate_lines, attribute, click_daily, click_lookup, conversion_measures_from_lines, spend_daily, traffic_daily,
)
from tooltally.schemas import DAILY_MEASURES, GRAIN
from tooltally.sources import sinks
from tooltally.sources.tables import Sources

#: The measures, and how many sales lines and earnings a key has: it stays while any is left.
COUNTERS = (*DAILY_MEASURES, "n_rows")


def loaded(src: Sources, since: date | None, before: date) -> Sources:
    """The fact rows loaded from 00:00 of ``since`` until 00:00 of ``before``."""
    when = F.col("load_ts") < F.lit(before).cast("timestamp_ntz")
    if since:
        when = when & (F.col("load_ts") >= F.lit(since).cast("timestamp_ntz"))
    return src.replace(**{n: df.where(when) for n, df in src.facts().items()})


def _total(parts: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Signed sum of counters per key; counters that a part lacks are 0."""
    rows = None
    for sign, part in parts:
        part = part.select(*GRAIN, *[((F.col(c) * sign) if c in part.columns else F.lit(0)).cast(measure_type(c)).alias(c) for c in COUNTERS])
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*GRAIN).agg(*[F.sum(c).cast(measure_type(c)).alias(c) for c in COUNTERS])


def _additive(src: Sources, win: ReportWindow) -> list[tuple[int, DataFrame]]:
    """Impressions, clicks and spend: each row counts by itself."""
    return [(1, traffic_daily(src.impressions, "impression_dt", win.engagement_from, win.end, "impr_mobile", "impr_all", F.count("impression_id"))),
            (1, click_daily(src.ad_clicks, win)),
            (1, spend_daily(src.publisher_earnings, win, rows_as="n_rows"))]


def _sales(lines: DataFrame, clicks: DataFrame, win: ReportWindow) -> DataFrame:
    lines = lines.select("txn_id", "item_id", "txn_dt", "program_id", "publisher_id", "click_id", "device_type",
                         "dup_flag", "buyer_type", "gmb", "igmb")
    return conversion_measures_from_lines(attribute(lines, click_lookup(clicks, win)), rows_as="n_rows")


def daily_counters(src: Sources, win: ReportWindow) -> DataFrame:
    """The counters of every key of the window."""
    return _total([*_additive(src, win), (1, _sales(affiliate_lines(src.txn_lines, win.start, win.end), src.ad_clicks, win))])


def counter_changes(src: Sources, win: ReportWindow, since: date, before: date) -> DataFrame:
    """What the rows loaded from ``since`` until ``before`` add to the counters, per key that they touch."""
    new, old, now = loaded(src, since, before), loaded(src, None, since), loaded(src, None, before)
    lines = affiliate_lines(now.txn_lines, win.start, win.end)
    clicked = click_lookup(new.ad_clicks, win).select("click_id")
    touched = affiliate_lines(new.txn_lines, win.start, win.end).select("txn_id").union(
        lines.join(clicked, "click_id", "left_semi").select("txn_id")).distinct()
    lines = lines.join(touched, "txn_id", "left_semi")
    earlier = affiliate_lines(old.txn_lines, win.start, win.end).join(touched, "txn_id", "left_semi")
    return _total([*_additive(new, win), (1, _sales(lines, now.ad_clicks, win)), (-1, _sales(earlier, old.ad_clicks, win))])


def _shown(counters: str = "") -> tuple[Column, dict[str, Column]]:
    """Whether the daily table shows a key, and its measures (0 if not)."""
    c = {m: F.coalesce(F.col(f"{counters}{m}"), F.lit(0)) for m in COUNTERS}
    # impressions without an id are counted only beside one that has it
    c["impr_mobile"] = F.when(c["impr_all"] > 0, c["impr_mobile"]).otherwise(F.lit(0))
    return (c["impr_all"] > 0) | (c["click_all"] > 0) | (c["n_rows"] > 0), {m: c[m] for m in DAILY_MEASURES}


def read_counted(spark: SparkSession, table: str) -> DataFrame:
    """The merged daily fact that a table of counters stands for."""
    there, measures = _shown()
    return spark.table(table).where(there).select(*GRAIN, *[v.cast(measure_type(m)).alias(m) for m, v in measures.items()])


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _set(spark: SparkSession, table: str, **values: object) -> None:
    pairs = ", ".join(f"'tally.{k}' = '{v}'" for k, v in values.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")


def create_counted(src: Sources, table: str, win: ReportWindow, before: date) -> None:
    """Store the counters of the window from all rows loaded before 00:00 of ``before``."""
    sinks.create_table(daily_counters(loaded(src, None, before), win), table)
    _set(src.ad_clicks.sparkSession, table, window=win, loaded_before=before, pending="")


def _apply(spark: SparkSession, table: str, before: str) -> None:
    """Put the new counters of the changed keys in place; doing so again changes nothing."""
    changes = spark.table(changes_table(table, before))
    dates = [r[0] for r in changes.select("cal_dt").distinct().collect()]  # at most the window's days
    stored = spark.table(table).where(F.col("cal_dt").isin(dates))
    rows = stored.select(*GRAIN, F.lit(0).alias("new"), F.struct(*COUNTERS).alias("now")).union(
        changes.select(*GRAIN, F.lit(1), "now"))
    merged = rows.groupBy(*GRAIN).agg(F.max_by("now", "new").alias("now")).select(*GRAIN, "now.*")
    if dates:
        sinks.replace_dates(merged.where(" or ".join(f"{c} <> 0" for c in COUNTERS)), table, dates)
    _set(spark, table, loaded_before=before, pending="")


def changes_table(table: str, before: date | str) -> str:
    """Where an update keeps the counters that it changed, for copies of the daily table to follow."""
    return f"{table}_changes_{str(before).replace('-', '')}"


def update_counted(src: Sources, table: str, win: ReportWindow, before: date) -> DataFrame:
    """Take in the rows loaded since the last update until 00:00 of ``before``; returns the changes.

    The changed keys are stored first, with their old and new counters, then put in place. A run
    that stopped part way is completed by the next one, and a repeated run changes nothing.
    ``win`` must be the window that the table was created for.
    """
    spark = src.ad_clicks.sparkSession
    state = _properties(spark, table)
    if state["tally.window"] != str(win):
        raise ValueError(f"{table} holds {state['tally.window']}")
    if state["tally.pending"]:
        _apply(spark, table, state["tally.pending"])
        state = _properties(spark, table)
    since = date.fromisoformat(state["tally.loaded_before"])
    if since > before:
        raise ValueError(f"{table} already holds the rows loaded before {since}")
    if since < before:
        stored = spark.table(table).select(*GRAIN, F.struct(*COUNTERS).alias("old"), F.lit(None).alias("more"))
        more = counter_changes(src, win, since, before).select(*GRAIN, F.lit(None).alias("old"), F.struct(*COUNTERS).alias("more"))
        both = stored.union(more).groupBy(*GRAIN).agg(F.max("old").alias("old"), F.max("more").alias("more")).where("more is not null")
        now = F.struct(*[(F.coalesce(f"old.{c}", F.lit(0)) + F.col(f"more.{c}")).cast(measure_type(c)).alias(c) for c in COUNTERS])
        sinks.replace_table(both.select(*GRAIN, "old", now.alias("now")), changes_table(table, before), partition_by=())
        _set(spark, table, pending=before)
        _apply(spark, table, str(before))
    return daily_changes(spark.table(changes_table(table, before)))


def daily_changes(changed: DataFrame) -> DataFrame:
    """Keys that the daily table gained, lost or shows with other measures, and by how much they differ."""
    (was, old), (there, now) = _shown("old."), _shown("now.")
    change = F.when(there & ~was, "insert").when(was & ~there, "delete").when(was & there, "update")
    differences = [(now[m] - old[m]).cast("decimal(38,2)" if measure_type(m).simpleString() != "bigint" else "bigint").alias(f"d_{m}")
                   for m in DAILY_MEASURES]
    rows = changed.select(*GRAIN, change.alias("change"), *differences)
    return rows.where("change <> 'update' or " + " or ".join(f"d_{m} <> 0" for m in DAILY_MEASURES))

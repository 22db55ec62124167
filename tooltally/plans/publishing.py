"""Publishing the daily and the weekly table together, or not at all.

A run writes its rows beside those that readers see, then adds one small file that says which
rows are valid from now on. A run that stops earlier changes nothing for readers, and started
again it replaces what it left. Only the dates and weeks that a run restates are written.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.config import ReportWindow
from tooltally.operators.weekly import tool_weekly
from tooltally.plans.daily import build_daily
from tooltally.schemas import WEEKLY_MEASURES
from tooltally.sources import sinks
from tooltally.sources.tables import Sources

#: The published tables and the date that each is stored by.
PERIOD = {"daily": "cal_dt", "weekly": "week_end_dt"}

#: (table, period) -> the run that wrote its valid rows. One entry per date and week.
Contents = dict[tuple[str, date], int]


class PublishedTables:
    """The daily and weekly table of a catalog database, switched to a new state at once."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}_rows"

    def _state(self) -> tuple[int, Contents]:
        """The last published run and what it made valid."""
        table = f"{self.database}.published"
        if not self.spark.catalog.tableExists(table):
            return 0, {}
        states = self.spark.table(table)
        last = states.agg(F.max("run")).first()[0] or 0
        return last, {(r.table_name, r.period): r.written for r in states.where(F.col("run") == last).collect()}

    def _rows(self, name: str, contents: Contents) -> DataFrame:
        period = PERIOD[name]
        valid = self.spark.createDataFrame([(d, run) for (t, d), run in contents.items() if t == name], f"{period} date, written int")
        stored = self.spark.table(self._table(name))
        return stored.join(F.broadcast(valid), [period, "written"], "left_semi").drop("written")

    def read(self) -> dict[str, DataFrame]:
        """Both tables in the same state, by name."""
        _, contents = self._state()
        return {name: self._rows(name, contents) for name in PERIOD}

    def _write(self, name: str, rows: DataFrame, run: int) -> Contents:
        """Store rows as those of ``run``, in place of what a stopped attempt left."""
        table, period = self._table(name), PERIOD[name]
        rows = rows.withColumn("written", F.lit(run))
        if self.spark.catalog.tableExists(table):
            left = [dict(p.split("=") for p in r[0].split("/"))[period]
                    for r in self.spark.sql(f"SHOW PARTITIONS {table} PARTITION (written = {run})").collect()]
            if left:
                specs = ", ".join(f"PARTITION (written = {run}, {period} = '{d}')" for d in left)
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
            sinks.append_rows(rows, table)
        else:
            sinks.create_table(rows, table, ("written", period))
        found = self.spark.table(table).where(F.col("written") == run).select(period).distinct().collect()
        return {(name, r[0]): run for r in found}

    def _switch(self, run: int, contents: Contents) -> None:
        rows = self.spark.createDataFrame([(run, t, d, w) for (t, d), w in contents.items()],
                                          "run int, table_name string, period date, written int")
        rows.coalesce(1).write.format("parquet").mode("append").saveAsTable(f"{self.database}.published")

    def create(self, daily: DataFrame, calendar: DataFrame) -> None:
        """Publish a first daily table with the weekly table that follows from it."""
        run = self._state()[0] + 1
        contents = self._write("daily", daily, run)
        contents |= self._write("weekly", tool_weekly(self._rows("daily", contents), calendar, WEEKLY_MEASURES), run)
        self._switch(run, contents)

    def refresh(self, src: Sources, win: ReportWindow, on_step: Callable[[str], None] = lambda step: None) -> None:
        """Restate the window's dates and their weeks, and publish both tables together.

        Window dates and weeks without new rows end empty. ``on_step`` is told ``start``,
        ``daily_written`` and ``weekly_written``; if it raises, nothing is published.
        """
        on_step("start")
        last, contents = self._state()
        run = last + 1
        contents = {k: w for k, w in contents.items() if k[0] != "daily" or not win.start <= k[1] <= win.end}
        contents |= self._write("daily", build_daily(src, win), run)
        on_step("daily_written")
        calendar = src.retail_calendar
        weeks = calendar.where(F.col("cal_dt").between(F.lit(win.start), F.lit(win.end))).select("week_end_dt").distinct()
        touched = {r[0] for r in weeks.collect()}
        days = calendar.where(F.col("week_end_dt").isin(list(touched)))
        contents = {k: w for k, w in contents.items() if k[0] != "weekly" or k[1] not in touched}
        contents |= self._write("weekly", tool_weekly(self._rows("daily", contents), days, WEEKLY_MEASURES), run)
        on_step("weekly_written")
        self._switch(run, contents)

"""Every version of the daily rows that a series of scheduled refreshes published.

The runs are not repeated one after another. A run on date T restates a few dates before it from
the rows loaded by then, so each source row is read by the runs from its arrival until its date
leaves the window: a short range of run dates. Traffic and spend only ever add to a key, so their
rows are summed by the first run that reads them. Sales can move to another tool when a click arrives
or leaves the lookup; their lines are spread over their ranges, and only the runs that change a key's
sales are kept. The running sums of all changes of a key, in order, give its versions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.config import DEFAULT_LOOKBACK_DAYS, window
from tooltally.operators.consolidate import measure_type
from tooltally.operators.facts import affiliate_lines, conversion_measures_from_lines, spend_daily, traffic_daily
from tooltally.schemas import CONVERSION_MEASURES, DAILY_MEASURES, GRAIN
from tooltally.session import fixed_deal
from tooltally.sources.tables import Sources


def daily_versions(src: Sources, first_run: date, last_run: date, back_days: int = 10, lag_days: int = 2,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One row per version of a merged daily row, over runs on every date from ``first_run`` to ``last_run``.

    Run T replaces the dates T - ``back_days`` to T - ``lag_days`` of a table that starts empty, computed
    from the fact rows loaded before 00:00 of T, with clicks from ``lookback_days`` before the first
    of them. ``valid_from`` is the run that brought the version, ``valid_to`` the run that changed or
    removed it (NULL: it still stands). The table after run T is the rows with ``valid_from`` <= T and
    ``valid_to`` NULL or later than T. A key that vanishes and comes back starts a new version.
    """
    win = window(first_run - timedelta(days=back_days), last_run - timedelta(days=lag_days))

    def first_read(d: Column) -> Column:
        """The first run that reads a row of event date ``d``."""
        return F.greatest(F.date_add(F.to_date("load_ts"), 1), F.date_add(d, lag_days), F.lit(first_run))

    def final_run(d: Column) -> Column:
        """The last run that restates event date ``d``."""
        return F.least(F.date_add(d, back_days), F.lit(last_run))

    def read_by(df: DataFrame, event_date: str) -> DataFrame:
        d = F.col(event_date)
        return df.withColumn("run", first_read(d)).where(F.col("run") <= final_run(d))

    impressions = traffic_daily(read_by(src.impressions, "impression_dt"), "impression_dt", win.start, win.end,
                                "impr_mobile", "impr_all", F.count("impression_id"), ["run"])
    clicks = traffic_daily(read_by(src.ad_clicks, "click_dt"), "click_dt", win.start, win.end,
                           "click_mobile", "click_all", F.count("*"), ["run"])
    spend = spend_daily(read_by(src.publisher_earnings, "earning_dt"), win, ["run"]).withColumn("_parts", F.lit(1))

    # A click can arrive after the sale, and leave the lookup range before the sale's last run.
    clicked = F.col("click_dt")
    lookup = src.ad_clicks.where(clicked.between(F.lit(first_run - timedelta(days=back_days + lookback_days)), F.lit(win.end))).select(
        F.col("click_id").alias("_click"), "tool_id",
        F.greatest(F.date_add(F.to_date("load_ts"), 1), F.date_add(clicked, lag_days)).alias("_from"),
        F.date_add(clicked, back_days + lookback_days).alias("_to"))
    lines = read_by(affiliate_lines(src.txn_lines, win.start, win.end), "txn_dt").select(
        "txn_id", "item_id", "txn_dt", "program_id", "publisher_id", "click_id", "device_type", "dup_flag",
        "buyer_type", "gmb", "igmb", F.explode(F.sequence("run", final_run(F.col("txn_dt")))).alias("run"))
    known = F.col("click_id").isNotNull()
    credited = lines.where(known).join(
        lookup, (F.col("click_id") == F.col("_click")) & F.col("run").between(F.col("_from"), F.col("_to")), "left") \
        .drop("_click", "_from", "_to").unionByName(lines.where(~known).withColumn("tool_id", F.lit(None).cast("string")))
    sales = _changes(conversion_measures_from_lines(credited, ["run"]), final_run(F.col("cal_dt")))

    parts = impressions
    for part in (clicks, spend, sales):
        parts = parts.unionByName(part, allowMissingColumns=True)
    # dealt by key once: the sums, the order of a key's runs and its versions all follow from it
    changes = fixed_deal(parts, *GRAIN).groupBy(*GRAIN, "run").agg(
        *[F.sum(F.coalesce(m, F.lit(0))).cast(measure_type(m)).alias(m) for m in DAILY_MEASURES],
        F.sum(F.coalesce("_parts", F.lit(0))).alias("_parts"))
    runs = Window.partitionBy(*GRAIN).orderBy("run")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changes.select(*GRAIN, "run", *[F.sum(m).over(so_far).cast(measure_type(m)).alias(m) for m in DAILY_MEASURES],
                          F.sum("_parts").over(so_far).alias("_parts"))
    # impressions without an id make no row and count for none
    state = F.struct(*[F.when(F.col("impr_all") > 0, F.col(m)).otherwise(0).alias(m) if m == "impr_mobile" else F.col(m)
                       for m in DAILY_MEASURES])
    stands = (F.col("impr_all") > 0) | (F.col("click_all") > 0) | (F.col("_parts") > 0)
    states = sums.select(*GRAIN, "run", F.when(stands, state).alias("state"))
    versions = states.withColumn("_before", F.lag("state").over(runs)).where(~F.col("state").eqNullSafe(F.col("_before"))) \
        .withColumn("valid_to", F.lead("run").over(runs)).where(F.col("state").isNotNull())
    return versions.select(*GRAIN, F.col("run").alias("valid_from"), "valid_to", "state.*")


def _changes(sales: DataFrame, final_run: Column) -> DataFrame:
    """What each run changes in a key's sales, from its sales in every run; ``_parts`` is 1 where they begin, -1 where they end."""
    runs = Window.partitionBy(*GRAIN).orderBy("run")
    measures = F.struct(*CONVERSION_MEASURES)
    follows = F.coalesce(F.lag("run").over(runs) == F.date_sub("run", 1), F.lit(False))
    followed = F.coalesce(F.lead("run").over(runs) == F.date_add("run", 1), F.lit(False))
    steps = fixed_deal(sales, *GRAIN).select(
        *GRAIN, "run", measures.alias("now"), F.when(follows, F.lag(measures).over(runs)).alias("before"),
        (~followed & (F.col("run") < final_run)).alias("ends"))
    steps = steps.where(F.col("ends") | ~F.col("now").eqNullSafe(F.col("before")))

    def change(run: Column, parts: Column, value: Callable[[str], Column]) -> Column:
        return F.struct(run.alias("run"), parts.alias("_parts"),
                        *[value(m).cast(measure_type(m)).alias(m) for m in CONVERSION_MEASURES])

    def now(m: str) -> Column:
        return F.coalesce(F.col("now")[m], F.lit(0))

    begins = change(F.col("run"), F.when(F.col("before").isNull(), 1).otherwise(0),
                    lambda m: now(m) - F.coalesce(F.col("before")[m], F.lit(0)))
    ends = change(F.date_add("run", 1), F.lit(-1), lambda m: -now(m))
    return steps.select(*GRAIN, F.inline(F.when(F.col("ends"), F.array(begins, ends)).otherwise(F.array(begins))))

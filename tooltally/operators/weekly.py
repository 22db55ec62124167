"""Retail-week rollups of the daily tool table and the shares built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tooltally.functions.columns import safe_ratio
from tooltally.schemas import SALES_FAMILIES, WEEKLY_KEYS, WEEKLY_MEASURES, is_money


def _weekly_sum(m: str):
    t = "decimal(38,2)" if is_money(m) else "bigint"
    return F.sum(m).cast(t).alias(m)


def with_week(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each daily row with its retail week end; dates missing from the calendar drop out.

    The calendar holds one row per day, so its size is bounded by the span of
    dates it covers, not by the facts.
    """
    return daily.join(calendar.select("cal_dt", "week_end_dt"), "cal_dt", "inner")


def weekly_by_tool(daily: DataFrame, calendar: DataFrame,
                   measures: Sequence[str] = WEEKLY_MEASURES) -> DataFrame:
    """The daily measures (all but spend_all) summed per retail week, programme and tool.

    NULL keys group together. Weekly trx is the sum of the daily distinct counts.
    """
    return (with_week(daily, calendar).groupBy(*WEEKLY_KEYS)
            .agg(*[_weekly_sum(m) for m in measures]))


def weekly_by_program(daily: DataFrame, calendar: DataFrame,
                      measures: Sequence[str] = WEEKLY_MEASURES) -> DataFrame:
    """The same sums per retail week and programme (id and name)."""
    return (with_week(daily, calendar).groupBy("week_end_dt", "program_id", "program_name")
            .agg(*[_weekly_sum(m) for m in measures]))


def tool_weekly(daily: DataFrame, calendar: DataFrame,
                measures: Sequence[str] = WEEKLY_MEASURES) -> DataFrame:
    """Each tool-week (NULL programme dropped, the sentinel kept) beside its ``tot_*``
    programme-week totals, summed by programme id whatever the names.

    The totals are a window over (week, programme) on the already weekly rows,
    whose partitions hold one row per tool and so stay small, instead of a second
    scan of the daily table joined back.
    """
    by_tool = weekly_by_tool(daily, calendar, measures).where(F.col("program_id").isNotNull())
    w = Window.partitionBy("week_end_dt", "program_id")
    return by_tool.select(*WEEKLY_KEYS, *measures,
                          *[F.sum(m).over(w).cast("decimal(38,2)" if is_money(m) else "bigint")
                            .alias(f"tot_{m}") for m in measures])


def weekly_shares(weekly: DataFrame) -> DataFrame:
    """Each tool's share of its programme-week: clicks (mobile, all) and, per family,
    desktop, mobile and desktop-plus-mobile ("all", other devices left out).

    Ratios are doubles, NULL when the denominator is 0.
    """
    cols = [F.col(k) for k in WEEKLY_KEYS]
    cols.append(safe_ratio("click_mobile", "tot_click_mobile").alias("share_click_mobile"))
    cols.append(safe_ratio("click_all", "tot_click_all").alias("share_click_all"))
    for f in SALES_FAMILIES:
        cols.append(safe_ratio(f"{f}_desktop", f"tot_{f}_desktop").alias(f"share_{f}_desktop"))
        cols.append(safe_ratio(f"{f}_mobile", f"tot_{f}_mobile").alias(f"share_{f}_mobile"))
        cols.append(safe_ratio(F.col(f"{f}_desktop") + F.col(f"{f}_mobile"),
                               F.col(f"tot_{f}_desktop") + F.col(f"tot_{f}_mobile"))
                    .alias(f"share_{f}_all"))
    return weekly.select(*cols)


def gmb_total(prefix: str = "") -> F.Column:
    return (F.col(f"{prefix}gmb_desktop") + F.col(f"{prefix}gmb_mobile")
            + F.col(f"{prefix}gmb_other"))


def weekly_top_tools(weekly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` tools with the highest weekly sales value per programme and week.

    Only rows with positive value compete; ties go to the smaller tool id, NULL last.
    """
    w = Window.partitionBy("week_end_dt", "program_id").orderBy(
        F.col("gmb_total").desc(), F.col("tool_id").asc_nulls_last())
    return (weekly.select("week_end_dt", "program_id", "tool_id", "tool_name",
                          gmb_total().cast("decimal(38,2)").alias("gmb_total"))
            .where(F.col("gmb_total") > 0)
            .withColumn("tool_rank", F.row_number().over(w))
            .where(F.col("tool_rank") <= n)
            .select("week_end_dt", "program_id", "tool_rank", "tool_id", "tool_name", "gmb_total"))


def weekly_share_change(shares: DataFrame) -> DataFrame:
    """Week-over-week change of each tool's share of programme sales value.

    The previous value is that of the same programme and tool (NULL matching
    NULL) exactly seven days earlier; a gap in the weeks gives NULL.
    """
    w = Window.partitionBy("program_id", "tool_id").orderBy("week_end_dt")
    prev_week = F.lag("week_end_dt").over(w)
    prev_share = F.lag("share_gmb_all").over(w)
    out = shares.select("week_end_dt", "program_id", "tool_id", "share_gmb_all",
                        F.when(prev_week == F.date_sub("week_end_dt", 7), prev_share)
                        .alias("prev_share"))
    return out.withColumn("share_change", F.col("share_gmb_all") - F.col("prev_share"))


def tool_weekly_yoy(weekly: DataFrame, calendar: DataFrame, year: int) -> DataFrame:
    """Weekly clicks and sales value per programme and tool against the same retail
    week of the year before; a side without the week counts 0.

    Both years are aligned by a union and one aggregation on (retail week,
    programme, tool), which matches NULL ids to each other.
    """
    weeks = calendar.select(F.col("cal_dt").alias("week_end_dt"), "retail_year", "retail_week")
    tagged = (weekly.join(weeks, "week_end_dt", "inner")
              .where(F.col("retail_year").isin(year, year - 1))
              .select("retail_year", "retail_week", "program_id", "tool_id", "click_all",
                      gmb_total().alias("gmb_total")))
    this = F.col("retail_year") == year
    zero_money = F.lit(0).cast("decimal(38,2)")
    rolled = tagged.groupBy("retail_week", "program_id", "tool_id").agg(
        F.sum(F.when(this, F.col("click_all")).otherwise(0)).cast("bigint").alias("click_all"),
        F.sum(F.when(~this, F.col("click_all")).otherwise(0)).cast("bigint").alias("click_all_prev"),
        F.coalesce(F.sum(F.when(this, F.col("gmb_total"))), zero_money).cast("decimal(38,2)")
        .alias("gmb_total"),
        F.coalesce(F.sum(F.when(~this, F.col("gmb_total"))), zero_money).cast("decimal(38,2)")
        .alias("gmb_total_prev"))
    year_weeks = calendar.where(F.col("retail_year") == year).select("retail_week").distinct()
    return rolled.join(year_weeks, "retail_week", "left_semi")


def tool_efficiency_weekly(weekly: DataFrame) -> DataFrame:
    """Click-through rate, spend per click and cost of sale per tool-week."""
    spend = F.col("spend_mobile") + F.col("spend_desktop")
    return weekly.select("week_end_dt", "program_id", "tool_id",
                         safe_ratio("click_all", "impr_all").alias("ctr"),
                         safe_ratio(spend, "click_all").alias("spend_per_click"),
                         safe_ratio(spend, gmb_total()).alias("cost_of_sale"))


def tool_cost_per_new_buyer_weekly(weekly: DataFrame) -> DataFrame:
    """Spend per new or reactivated buyer per tool-week, to rank tools by acquisition
    cost: (spend_mobile + spend_desktop) over the new-buyer lines of all devices,
    NULL when the tool-week has none."""
    spend = F.col("spend_mobile") + F.col("spend_desktop")
    norb = F.col("norb_desktop") + F.col("norb_mobile") + F.col("norb_other")
    return weekly.select("week_end_dt", "program_id", "tool_id", norb.cast("bigint").alias("new_buyers"),
                         spend.cast("decimal(38,2)").alias("spend"),
                         safe_ratio(spend, norb).alias("cost_per_new_buyer"))


def tool_category_weekly(weekly: DataFrame) -> DataFrame:
    """Weekly clicks, sales value and spend per programme and tool category."""
    return (weekly.groupBy("week_end_dt", "program_id", "category_name")
            .agg(F.sum("click_all").cast("bigint").alias("click_all"),
                 F.sum(gmb_total()).cast("decimal(38,2)").alias("gmb_total"),
                 F.sum(F.col("spend_mobile") + F.col("spend_desktop")).cast("decimal(38,2)")
                 .alias("spend")))


def monthly_program_bm_rollup(daily: DataFrame) -> DataFrame:
    """Monthly clicks, sales value, transactions and spend per programme and business
    model, the model trimmed and upper-cased so spellings fall together."""
    trx = F.col("trx_desktop") + F.col("trx_mobile") + F.col("trx_other")
    return (daily.groupBy(F.trunc("cal_dt", "month").alias("month"), "program_id",
                          F.upper(F.trim("bm")).alias("bm"))
            .agg(F.sum("click_all").cast("bigint").alias("click_all"),
                 F.sum(gmb_total()).cast("decimal(38,2)").alias("gmb_total"),
                 F.sum(trx).cast("bigint").alias("trx_total"),
                 F.sum("spend_all").cast("decimal(38,2)").alias("spend_all")))


def publisher_daily_rollup(daily: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Daily measures per programme and publisher, summed over tools."""
    return (daily.groupBy("cal_dt", "program_id", "publisher_id", "publisher_name")
            .agg(*[_weekly_sum(m) for m in measures]))


def publisher_weekly_rollup(daily: DataFrame, calendar: DataFrame,
                            measures: Sequence[str] = WEEKLY_MEASURES) -> DataFrame:
    """The weekly measures per retail week, programme and publisher, summed over tools
    (dates missing from the calendar drop out, NULL keys group together)."""
    return (with_week(daily, calendar)
            .groupBy("week_end_dt", "program_id", "publisher_id", "publisher_name")
            .agg(*[_weekly_sum(m) for m in measures]))

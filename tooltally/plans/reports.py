"""Named reports: each reads a folder of source tables and returns its result.

Every function takes ``(spark, base)`` where ``base`` holds the ten source tables
(``impressions.parquet`` and so on, or a catalog database written ``catalog:<name>``), runs one report with the standard windows of
``tooltally.plans.runs`` over the whole tables, and returns a DataFrame.
Reports that write tables write them to a fresh database under the session's
checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tooltally.operators import analytics, checks, facts, inflation, periods, weekly
from tooltally.operators.consolidate import MERGED, SPLIT, report_layout, tool_daily
from tooltally.plans import runs
from tooltally.plans.daily import build_daily, daily_fact, read_daily, rebuild
from tooltally.plans.versions import daily_versions
from tooltally.schemas import DAILY_MEASURES, WEEKLY_KEYS, WEEKLY_MEASURES
from tooltally.session import scratch_database
from tooltally.sources import sinks
from tooltally.sources.tables import Sources, load_catalog_sources, load_sources


def sources(spark: SparkSession, base: str) -> Sources:
    """The source tables of a folder, or of a catalog database given as ``catalog:<name>``."""
    if base.startswith("catalog:"):
        return load_catalog_sources(spark, base[len("catalog:"):])
    return load_sources(spark, base)


# --- daily facts -----------------------------------------------------------

def impression_daily(spark: SparkSession, base: str) -> DataFrame:
    """Valid impressions per day, programme, publisher and tool (daily window)."""
    return facts.impression_daily(sources(spark, base).impressions, runs.DAILY)


def click_daily(spark: SparkSession, base: str) -> DataFrame:
    """Valid clicks per day, programme, publisher and tool (daily window)."""
    return facts.click_daily(sources(spark, base).ad_clicks, runs.DAILY)


def engagement_daily(spark: SparkSession, base: str) -> DataFrame:
    """Impressions and clicks side by side per grain (daily window)."""
    s = sources(spark, base)
    return facts.engagement_daily(facts.impression_daily(s.impressions, runs.DAILY),
                                  facts.click_daily(s.ad_clicks, runs.DAILY))


def click_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every click of the year before the daily window through its end."""
    return facts.click_lookup(sources(spark, base).ad_clicks, runs.DAILY)


def conversion_daily(spark: SparkSession, base: str) -> DataFrame:
    """Affiliate sales measures per grain, credited to the click's tool (daily window)."""
    s = sources(spark, base)
    return facts.conversion_daily(s.txn_lines, facts.click_lookup(s.ad_clicks, runs.DAILY), runs.DAILY)


def local_client_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Sales measures restricted to lines booked on their global client (daily window)."""
    s = sources(spark, base)
    return facts.conversion_daily(s.txn_lines, facts.click_lookup(s.ad_clicks, runs.DAILY), runs.DAILY,
                                  local_client_only=True)


def incremental_norb(spark: SparkSession, base: str) -> DataFrame:
    """Incrementality factor summed over new and reactivated buyers per grain."""
    s = sources(spark, base)
    return facts.incremental_norb(s.txn_lines, facts.click_lookup(s.ad_clicks, runs.DAILY), runs.DAILY)


def sale_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each affiliate sales line of the daily window beside its credited clicks."""
    s = sources(spark, base)
    return facts.sale_attribution(s.txn_lines, s.ad_clicks, runs.DAILY)


def spend_daily(spark: SparkSession, base: str) -> DataFrame:
    """Publisher earnings per grain, mobile, desktop and all (daily window)."""
    return facts.spend_daily(sources(spark, base).publisher_earnings, runs.DAILY)


def spend_by_device_label(spark: SparkSession, base: str) -> DataFrame:
    """Spend per grain and device label (daily window)."""
    return facts.spend_by_device_label(sources(spark, base).publisher_earnings, runs.DAILY)


def consolidated_daily_merged(spark: SparkSession, base: str) -> DataFrame:
    """One wide fact row per grain key (daily window)."""
    return daily_fact(sources(spark, base), runs.DAILY, MERGED)


def consolidated_daily_split(spark: SparkSession, base: str) -> DataFrame:
    """The wide fact with the published report's row splitting (daily window)."""
    return daily_fact(sources(spark, base), runs.DAILY, SPLIT)


def tool_daily_labels(spark: SparkSession, base: str) -> DataFrame:
    """The labelled daily tool table (daily window)."""
    return build_daily(sources(spark, base), runs.DAILY)


def daily_report_layout(spark: SparkSession, base: str) -> DataFrame:
    """The labelled daily rows in the published 37-column layout."""
    return report_layout(build_daily(sources(spark, base), runs.DAILY), 3)


def daily_tool_reference_rows(spark: SparkSession, base: str) -> DataFrame:
    """The 37-column daily table with the published report's split rows."""
    s = sources(spark, base)
    split = daily_fact(s, runs.DAILY, SPLIT)
    labelled = tool_daily(split, s.programs, s.publishers, s.business_models, s.ad_tools, s.tool_categories)
    return report_layout(labelled, 3)


def daily_tool_two_device(spark: SparkSession, base: str) -> DataFrame:
    """The monthly daily table in the older 33-column two-device layout."""
    return report_layout(build_daily(sources(spark, base), runs.MONTHLY), 2)


def daily_preview(spark: SparkSession, base: str) -> DataFrame:
    """Any ten rows of the daily tool table."""
    return build_daily(sources(spark, base), runs.DAILY).limit(10)


def publisher_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily measures per programme and publisher, summed over tools."""
    return weekly.publisher_daily_rollup(build_daily(sources(spark, base), runs.DAILY), DAILY_MEASURES)


def tool_daily_from_bucketed_clicks(spark: SparkSession, base: str) -> DataFrame:
    """The labelled daily tool table with clicks read from a table bucketed by click id.

    The clicks are first stored bucketed and sorted by click id, the layout that
    lets the sales-to-click join read the click history without shuffling it; the
    rows equal those of ``tool_daily_labels``.
    """
    s = sources(spark, base)
    db = scratch_database(spark, "bucketed_clicks")
    sinks.bucketed_write(s.ad_clicks, f"{db}.ad_clicks", ["click_id"], CLICK_BUCKETS)
    return build_daily(s.replace(ad_clicks=spark.table(f"{db}.ad_clicks")), runs.DAILY)


# Bucket count of the stored click table; joins against it shuffle only the other side.
CLICK_BUCKETS = 8


# --- weekly ------------------------------------------------------------------

def _ytd_daily(s: Sources) -> DataFrame:
    return build_daily(s, runs.YEAR_TO_DATE)


def weekly_by_tool(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date daily measures summed per retail week, programme and tool."""
    s = sources(spark, base)
    return weekly.weekly_by_tool(_ytd_daily(s), s.retail_calendar)


def publisher_weekly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date daily measures summed per retail week, programme and publisher."""
    s = sources(spark, base)
    return weekly.publisher_weekly_rollup(_ytd_daily(s), s.retail_calendar)


def weekly_by_program(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date daily measures summed per retail week and programme."""
    s = sources(spark, base)
    return weekly.weekly_by_program(_ytd_daily(s), s.retail_calendar)


def _tool_weekly(s: Sources) -> DataFrame:
    return weekly.tool_weekly(_ytd_daily(s), s.retail_calendar)


def weekly_tool_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Write the year-to-date daily table, rebuild the weekly table from it in full,
    and return the weekly table read back."""
    s = sources(spark, base)
    db = scratch_database(spark, "weekly_rebuild")
    rebuild(s, f"{db}.tool_daily", runs.YEAR_TO_DATE, "create_table", weekly_table=f"{db}.tool_weekly")
    return spark.table(f"{db}.tool_weekly").select(*WEEKLY_KEYS, *WEEKLY_MEASURES,
                                                   *[f"tot_{m}" for m in WEEKLY_MEASURES])


def weekly_tool_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each tool's share of its programme-week."""
    return weekly.weekly_shares(_tool_weekly(sources(spark, base)))


def weekly_top_tools(spark: SparkSession, base: str) -> DataFrame:
    """The five tools with the highest weekly sales value per programme and week."""
    return weekly.weekly_top_tools(_tool_weekly(sources(spark, base)), 5)


def weekly_share_change(spark: SparkSession, base: str) -> DataFrame:
    """Week-over-week change in each tool's share of programme sales value."""
    return weekly.weekly_share_change(weekly.weekly_shares(_tool_weekly(sources(spark, base))))


def tool_efficiency_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Click-through rate, spend per click and cost of sale per tool-week."""
    return weekly.tool_efficiency_weekly(_tool_weekly(sources(spark, base)))


def tool_cost_per_new_buyer_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Spend per new or reactivated buyer per tool-week (year-to-date daily input)."""
    return weekly.tool_cost_per_new_buyer_weekly(_tool_weekly(sources(spark, base)))


def tool_category_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly clicks, sales value and spend per programme and tool category."""
    return weekly.tool_category_weekly(_tool_weekly(sources(spark, base)))


def tool_weekly_yoy(spark: SparkSession, base: str) -> DataFrame:
    """2018 retail weeks per programme and tool against the same week of 2017."""
    s = sources(spark, base)
    by_tool = weekly.weekly_by_tool(build_daily(s, runs.HISTORY), s.retail_calendar)
    return weekly.tool_weekly_yoy(by_tool, s.retail_calendar, runs.HISTORY_RUN_DATE.year)


def monthly_program_bm_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Monthly clicks, sales, transactions and spend per programme and business model."""
    return weekly.monthly_program_bm_rollup(_ytd_daily(sources(spark, base)))


TWO_DEVICE_MEASURES = tuple(m for m in WEEKLY_MEASURES if not m.endswith("_other"))


def weekly_tool_two_device(spark: SparkSession, base: str) -> DataFrame:
    """The older weekly table (14 measures and 14 totals) from the monthly two-device daily values."""
    s = sources(spark, base)
    return weekly.tool_weekly(build_daily(s, runs.MONTHLY), s.retail_calendar, TWO_DEVICE_MEASURES)


# --- checks -----------------------------------------------------------------

def conversion_audit(spark: SparkSession, base: str) -> DataFrame:
    """Independent recount of one tool's sales per day and programme."""
    s = sources(spark, base)
    return checks.conversion_audit(s.txn_lines, s.ad_clicks, runs.AUDIT, runs.AUDIT_TOOL)


def tool_audit_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Where the tool's recount and its published daily rows disagree."""
    s = sources(spark, base)
    audit = checks.conversion_audit(s.txn_lines, s.ad_clicks, runs.AUDIT, runs.AUDIT_TOOL)
    return checks.reconcile(audit, build_daily(s, runs.AUDIT), runs.AUDIT_TOOL)


def tool_slice(spark: SparkSession, base: str) -> DataFrame:
    """Published daily rows of one tool."""
    return checks.tool_slice(build_daily(sources(spark, base), runs.SLICE), runs.AUDIT_TOOL)


def period_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Days and retail weeks the year-to-date daily table holds."""
    s = sources(spark, base)
    return checks.period_coverage(_ytd_daily(s), s.retail_calendar)


def recent_rows(spark: SparkSession, base: str) -> DataFrame:
    """Earnings rows of the last three days before the run date."""
    return checks.recent_rows(sources(spark, base).publisher_earnings, "earning_dt", runs.RUN_DATE, 3)


def null_key_rows(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date daily rows without a tool or a publisher."""
    return checks.null_key_rows(_ytd_daily(sources(spark, base)))


def code_probe(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero traffic source codes on earnings rows of a window."""
    return checks.code_probe(sources(spark, base).publisher_earnings, runs.CODE_PROBE_START,
                             runs.CODE_PROBE_END)


# Key sets the daily joins rely on, per table.
KEY_SETS = (
    ("impressions", ("impression_dt", "program_id", "publisher_id", "tool_id")),
    ("ad_clicks", ("click_dt", "program_id", "publisher_id", "tool_id")),
    ("ad_clicks", ("click_id",)),
    ("txn_lines", ("txn_id", "item_id")),
    ("publisher_earnings", ("earning_dt", "program_id", "publisher_id", "tool_id")),
    ("publishers", ("publisher_id",)),
    ("business_models", ("publisher_id",)),
    ("ad_tools", ("tool_id",)),
)


def key_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Row, distinct-key, NULL and repeated-key counts per join key set."""
    s = sources(spark, base)
    parts = [checks.key_statistics(getattr(s, t), t, keys) for t, keys in KEY_SETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def skew_profile(spark: SparkSession, base: str) -> DataFrame:
    """Impressions per 64 publisher buckets and the skew factor."""
    return checks.skew_profile(sources(spark, base).impressions, "publisher_id", 64)


def table_file_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows and bytes of each stored file of the four fact tables, with a skew factor per table."""
    return checks.table_file_sizes(sources(spark, base).facts())


def published_sales_inflation(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date sales value per day and programme before and after each kind of repeated row."""
    s = sources(spark, base)
    return inflation.published_sales_inflation(s.txn_lines, s.ad_clicks, s.business_models, runs.YEAR_TO_DATE)


def click_id_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Click ids stored more than once and the sales lines each would multiply."""
    s = sources(spark, base)
    return checks.click_id_fanout(s.ad_clicks, s.txn_lines)


def business_model_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Publishers listed more than once in the business-model table."""
    return checks.business_model_conflicts(sources(spark, base).business_models)


def orphan_dimension_keys(spark: SparkSession, base: str) -> DataFrame:
    """Fact keys missing from their dimension."""
    s = sources(spark, base)
    return checks.orphan_dimension_keys(s.facts(), s.publishers, s.programs, s.ad_tools, s.tool_categories)


def repeated_row_report(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeated rows per fact table and event date."""
    return checks.repeated_row_report(sources(spark, base).facts())


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Days from event date to load date per fact table."""
    return checks.late_arrival_profile(sources(spark, base).facts())


def dates_needing_repair(spark: SparkSession, base: str) -> DataFrame:
    """Published dates before the next window that received late rows."""
    return checks.dates_needing_repair(sources(spark, base).facts(), runs.REPAIR_PUBLISHED_BEFORE,
                                       runs.REPAIR_LOADED_FROM)


def source_to_daily_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Source counts against the published daily table, per day and measure."""
    s = sources(spark, base)
    return checks.source_to_daily_reconciliation(s.impressions, s.ad_clicks, s.publisher_earnings,
                                                 build_daily(s, runs.DAILY), runs.DAILY.start, runs.DAILY.end)


def refresh_vs_rebuild_diff(spark: SparkSession, base: str) -> DataFrame:
    """Daily keys where the trailing-window refresh and a long-lookback rebuild disagree."""
    s = sources(spark, base)
    refresh = daily_fact(s, runs.DAILY, MERGED)
    rebuilt = daily_fact(s, runs.DAILY_LONG_LOOKBACK, MERGED)
    return checks.refresh_rebuild_diff(refresh, rebuilt)


# --- analytics ----------------------------------------------------------------

def attribution_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of affiliate lines and value credited to a known tool, per day and programme."""
    s = sources(spark, base)
    return analytics.attribution_coverage(s.txn_lines, s.ad_clicks, runs.YEAR_TO_DATE)


def click_to_sale_lag(spark: SparkSession, base: str) -> DataFrame:
    """Click-to-sale lag distribution per programme."""
    s = sources(spark, base)
    return analytics.click_to_sale_lag(s.txn_lines, s.ad_clicks, runs.YEAR_TO_DATE)


def approx_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of the lag per programme."""
    s = sources(spark, base)
    return analytics.approx_lag_quantiles(s.txn_lines, s.ad_clicks, runs.YEAR_TO_DATE)


def invalid_traffic_rate(spark: SparkSession, base: str) -> DataFrame:
    """Weekly invalid-click share per publisher over the calendar year."""
    s = sources(spark, base)
    return analytics.invalid_traffic_rate(s.ad_clicks, s.retail_calendar, runs.YEAR_START, runs.YEAR_END)


def approx_top_publishers(spark: SparkSession, base: str) -> DataFrame:
    """Publishers with at least one percent of a week's valid clicks."""
    s = sources(spark, base)
    return analytics.top_publishers(s.ad_clicks, s.retail_calendar, runs.YEAR_START, runs.YEAR_END)


def approx_weekly_trx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate weekly distinct transaction-items per programme and tool."""
    s = sources(spark, base)
    return analytics.approx_weekly_trx(s.txn_lines, s.ad_clicks, s.retail_calendar, runs.YEAR_TO_DATE)


def spend_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    """Days whose spend departs by over three deviations from the previous four weeks."""
    return analytics.spend_anomaly_flags(sources(spark, base).publisher_earnings,
                                         runs.SPAN_START, runs.SPAN_END)


def publisher_tool_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of publishers sharing tools (valid clicks of the year)."""
    return analytics.publisher_tool_components(sources(spark, base).ad_clicks,
                                               runs.YEAR_START, runs.YEAR_END)


def tool_publisher_retention(spark: SparkSession, base: str) -> DataFrame:
    """Publishers that each tool gains, keeps, wins back and loses per month of the whole span."""
    return analytics.tool_publisher_retention(sources(spark, base).ad_clicks, runs.SPAN_START, runs.SPAN_END)


def distinct_counts_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct transactions and publishers of every span of months this year, from daily summaries."""
    s = sources(spark, base)
    table = f"{scratch_database(spark, 'sketches')}.daily_sketches"
    periods.store_sketches(periods.daily_sketches(s.txn_lines, s.ad_clicks, runs.YEAR_TO_DATE), table)
    return periods.span_counts(spark, table)


def daily_table_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each daily row that half a year of daily refreshes published."""
    return daily_versions(sources(spark, base), runs.YEAR_START, runs.RUN_DATE)


# --- jobs that write -------------------------------------------------------------

def daily_tool_full_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Drop and recreate the daily table over the whole span, then rebuild the weekly table."""
    s = sources(spark, base)
    db = scratch_database(spark, "full_rebuild")
    rebuild(s, f"{db}.tool_daily", runs.HISTORY, "replace_table", weekly_table=f"{db}.tool_weekly")
    return read_daily(spark, f"{db}.tool_daily")


def daily_tool_month_create(spark: SparkSession, base: str) -> DataFrame:
    """Create the daily table for the last month, then rebuild the weekly table."""
    s = sources(spark, base)
    db = scratch_database(spark, "month_create")
    rebuild(s, f"{db}.tool_daily", runs.MONTHLY, "create_table", weekly_table=f"{db}.tool_weekly")
    return read_daily(spark, f"{db}.tool_daily")


def daily_tool_attributed_only(spark: SparkSession, base: str) -> DataFrame:
    """Create the year-to-date daily table keeping only sales credited to a known tool."""
    s = sources(spark, base)
    db = scratch_database(spark, "attributed_only")
    rebuild(s, f"{db}.tool_daily", runs.YEAR_TO_DATE, "create_table", attributed_only=True)
    return read_daily(spark, f"{db}.tool_daily")


def daily_tool_split_windows(spark: SparkSession, base: str) -> DataFrame:
    """Drop and recreate the daily table with nine days of engagement and a longer
    window of sales and spend."""
    s = sources(spark, base)
    db = scratch_database(spark, "split_windows")
    rebuild(s, f"{db}.tool_daily", runs.SPLIT, "replace_table")
    return read_daily(spark, f"{db}.tool_daily")


def daily_clustered_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the year-to-date daily table by date, clustered by publisher and programme."""
    s = sources(spark, base)
    db = scratch_database(spark, "clustered")
    sinks.clustered_write(_ytd_daily(s), f"{db}.tool_daily", "cal_dt", ("publisher_id", "program_id"))
    return read_daily(spark, f"{db}.tool_daily")


def daily_two_key_layout(spark: SparkSession, base: str) -> DataFrame:
    """Write the year-to-date daily table so that a filter on publisher or programme alone reads few files."""
    table = f"{scratch_database(spark, 'two_keys')}.tool_daily"
    sinks.interleaved_write(_ytd_daily(sources(spark, base)), table, ("publisher_id", "program_id"))
    return read_daily(spark, table)


def source_row_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validate the four fact tables into clean tables and a quarantine; return rule counts."""
    from tooltally.plans.validation import validate_sources
    s = sources(spark, base)
    db = scratch_database(spark, "validation")
    return validate_sources(s.facts(), db)

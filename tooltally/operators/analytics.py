"""Analyses of attribution, traffic quality, spend and the publisher-tool graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tooltally import config as C
from tooltally.config import ReportWindow
from tooltally.functions.columns import count_when, safe_ratio, sum_when
from tooltally.operators.facts import affiliate_lines, attribute
from tooltally.operators.graph import connected_components
from tooltally.session import checkpoint_root, fixed_deal


def _lookup_range(clicks: DataFrame, win: ReportWindow) -> DataFrame:
    return clicks.where(F.col("click_dt").between(F.lit(win.click_start), F.lit(win.click_end)))


def attribution_coverage(txns: DataFrame, clicks: DataFrame, win: ReportWindow) -> DataFrame:
    """Share of affiliate lines and sales value credited to a known tool, per day and programme.

    A line is credited when any lookup click with its id has a tool. The clicks
    are first reduced to one flag per click id, so repeated clicks do not
    multiply lines here.
    """
    credited_ids = (_lookup_range(clicks, win).where(F.col("tool_id").isNotNull())
                    .select("click_id").distinct().withColumn("_credited", F.lit(True)))
    lines = affiliate_lines(txns, win.start, win.end).select(
        "txn_dt", "program_id", "click_id", "dup_flag", "gmb")
    flagged = attribute(lines, credited_ids, {"_credited": "_credited"})
    ok = F.coalesce(F.col("_credited"), F.lit(False))
    dup0 = F.col("dup_flag") == 0
    return (flagged.groupBy("txn_dt", "program_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), count_when(ok).alias("n_attributed"),
                 sum_when(dup0, "gmb").cast("decimal(28,2)").alias("gmb_total"),
                 sum_when(dup0 & ok, "gmb").cast("decimal(28,2)").alias("gmb_attributed"))
            .select("txn_dt", "program_id", "n_lines", "n_attributed",
                    safe_ratio("n_attributed", "n_lines").alias("share_attributed"),
                    "gmb_total", "gmb_attributed"))


def click_sale_pairs(txns: DataFrame, clicks: DataFrame, win: ReportWindow) -> DataFrame:
    """Every (affiliate line, lookup click with its id) pair with the lag in days from
    the click's time to the sale (negative when the click is later)."""
    lines = affiliate_lines(txns, win.start, win.end).select("txn_dt", "program_id", "click_id")
    lookup = _lookup_range(clicks, win).select("click_id", F.to_date("click_ts").alias("click_date"))
    return (lines.join(lookup, "click_id", "inner")
            .select("program_id", F.datediff("txn_dt", "click_date").cast("int").alias("lag_days")))


def click_to_sale_lag(txns: DataFrame, clicks: DataFrame, win: ReportWindow) -> DataFrame:
    """Distribution of click-to-sale lag: pairs per programme and lag."""
    return (click_sale_pairs(txns, clicks, win).groupBy("program_id", "lag_days")
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def approx_lag_quantiles(txns: DataFrame, clicks: DataFrame, win: ReportWindow,
                         accuracy: int = 10_000) -> DataFrame:
    """Exact pair count and approximate median and 90th percentile of the lag per programme.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy) and returns values present in the data.
    """
    return (click_sale_pairs(txns, clicks, win).groupBy("program_id")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.percentile_approx("lag_days", 0.5, accuracy).cast("int").alias("p50_lag"),
                 F.percentile_approx("lag_days", 0.9, accuracy).cast("int").alias("p90_lag")))


def invalid_traffic_rate(clicks: DataFrame, calendar: DataFrame, start: date, end: date) -> DataFrame:
    """Weekly share of each publisher's clicks flagged invalid (non-NULL, non-zero code)."""
    code = F.col("reason_code")
    return (clicks.where(F.col("click_dt").between(F.lit(start), F.lit(end)))
            .join(calendar.select(F.col("cal_dt").alias("click_dt"), "week_end_dt"), "click_dt", "inner")
            .groupBy("week_end_dt", "publisher_id")
            .agg(F.count(F.lit(1)).alias("n_clicks"),
                 count_when(code.isNotNull() & (code != C.VALID_REASON_CODE)).alias("n_invalid"))
            .withColumn("invalid_rate", safe_ratio("n_invalid", "n_clicks")))


def top_publishers(clicks: DataFrame, calendar: DataFrame, start: date, end: date,
                   min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Publishers holding at least ``min_share`` of a retail week's valid clicks, in one pass.

    Each week keeps a sketch of its ``tracked`` most frequent publishers, which overstates a
    count by at most 3.5 / ``tracked`` of the week's clicks and never understates it: no publisher
    above ``min_share`` is missed. A NULL publisher counts in the total only.
    """
    most = int(2 / min_share)
    weekly = (clicks.where(F.col("click_dt").between(F.lit(start), F.lit(end))
                           & (F.col("reason_code") == C.VALID_REASON_CODE))
              .join(calendar.select(F.col("cal_dt").alias("click_dt"), "week_end_dt"), "click_dt", "inner")
              .groupBy("week_end_dt")
              .agg(F.count(F.lit(1)).alias("week_n"), F.expr(f"approx_top_k(publisher_id, {most}, {tracked})").alias("top")))
    return (weekly.select("week_end_dt", "week_n", F.inline("top"))
            .select("week_end_dt", F.col("item").alias("publisher_id"), (F.col("count") / F.col("week_n")).cast("double").alias("est_share"))
            .where(F.col("publisher_id").isNotNull() & (F.col("est_share") >= min_share)))


def approx_weekly_trx(txns: DataFrame, clicks: DataFrame, calendar: DataFrame, win: ReportWindow,
                      log_size: int = 14) -> DataFrame:
    """Approximate weekly distinct (txn_id, item_id) pairs per programme and tool.

    Lines are credited as in the daily conversions; a HyperLogLog sketch per group replaces
    the exact distinct count, so the weekly figure counts a pair once even when it spans
    several days. A sketch of few pairs is small; it grows to 2**``log_size`` registers, whose
    standard error is under 1 %.
    """
    lines = affiliate_lines(txns, win.start, win.end).select(
        "txn_dt", "program_id", "click_id", "txn_id", "item_id")
    credited = attribute(lines, _lookup_range(clicks, win).select("click_id", "tool_id"))
    pair = F.when(F.col("txn_id").isNotNull() & F.col("item_id").isNotNull(),
                  F.xxhash64("txn_id", "item_id"))
    return (credited.join(calendar.select(F.col("cal_dt").alias("txn_dt"), "week_end_dt"), "txn_dt", "inner")
            .groupBy("week_end_dt", "program_id", "tool_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair, log_size)).cast("double").alias("est_trx")))


def spend_anomaly_flags(earnings: DataFrame, start: date, end: date, days: int = 28,
                        sigmas: int = 3) -> DataFrame:
    """Days where a programme-tool's spend is more than ``sigmas`` population standard
    deviations from the mean of its previous ``days`` days (days without rows
    count 0), for every day from ``start + days`` to ``end``.

    The series is densified only where a window can be non-zero: each day with
    spend is followed by zero rows up to the next one, ``days`` at most, so no day
    is made twice. Sums of spend and squared spend over a range window are exact
    decimals, so the test ``(n*x - S)^2 > sigmas^2 * (n*Q - S^2)`` has no rounding.
    """
    in_span = F.col("earning_dt").between(F.lit(start), F.lit(end))
    daily = (earnings.where(in_span)
             .groupBy(F.col("earning_dt").alias("cal_dt"), "program_id", "tool_id")
             .agg(sum_when(None, "amount").cast("decimal(20,2)").alias("spend")))
    daily = fixed_deal(daily, "program_id", "tool_id")
    following = F.lead("cal_dt").over(Window.partitionBy("program_id", "tool_id").orderBy("cal_dt"))
    last = F.least(F.date_add("cal_dt", days), F.date_sub(following, 1), F.lit(end))
    series = (daily.withColumn("last", last)
              .select("program_id", "tool_id", F.col("cal_dt").alias("paid"), F.col("spend").alias("paid_spend"),
                      F.explode(F.sequence("cal_dt", "last")).alias("cal_dt"))
              .select("cal_dt", "program_id", "tool_id",
                      F.when(F.col("cal_dt") == F.col("paid"), F.col("paid_spend"))
                      .otherwise(F.lit(0)).cast("decimal(20,2)").alias("spend")))
    day_no = F.datediff("cal_dt", F.lit(start))
    w = Window.partitionBy("program_id", "tool_id").orderBy(day_no).rangeBetween(-days, -1)
    x = F.col("spend")
    s = F.coalesce(F.sum(x).over(w), F.lit(0))
    q = F.coalesce(F.sum(x * x).over(w), F.lit(0))
    stats = series.select("cal_dt", "program_id", "tool_id", "spend", s.alias("s"), q.alias("q"))
    n = F.lit(days)
    var_n2 = n * F.col("q") - F.col("s") * F.col("s")
    dev = n * F.col("spend") - F.col("s")
    first_day = F.date_add(F.lit(start), days)
    return (stats.where((F.col("cal_dt") >= first_day) & (var_n2 > 0)
                        & (dev * dev > F.lit(sigmas * sigmas) * var_n2))
            .select("cal_dt", "program_id", "tool_id", F.col("spend").cast("decimal(38,2)"),
                    (F.col("s").cast("double") / days).alias("mean_28"),
                    (F.sqrt(var_n2.cast("double")) / days).alias("sd_28")))


def publisher_tool_components(clicks: DataFrame, start: date, end: date) -> DataFrame:
    """Connected components of the publisher-tool click graph, each labelled by its
    smallest publisher id, with the numbers of publisher and tool nodes.

    A tool ties its publishers to the smallest of them, so the graph is one of
    publishers only; chains of any length are followed in about log(length) steps.
    """
    checkpoint_root(clicks.sparkSession)
    edges = (clicks.where(F.col("click_dt").between(F.lit(start), F.lit(end))
                          & (F.col("reason_code") == C.VALID_REASON_CODE)
                          & F.col("publisher_id").isNotNull() & F.col("tool_id").isNotNull())
             .select("publisher_id", "tool_id").distinct()
             .checkpoint())
    first = edges.groupBy("tool_id").agg(F.min("publisher_id").alias("first"))
    roots = connected_components(edges.join(first, "tool_id").select("publisher_id", "first"))
    labels = (edges.select("publisher_id").distinct()
              .join(roots.withColumnRenamed("node", "publisher_id"), "publisher_id", "left")
              .select("publisher_id", F.coalesce("root", "publisher_id").alias("label")))
    tool_nodes = (edges.join(labels, "publisher_id").select("tool_id", "label").distinct()
                  .groupBy("label").agg(F.count(F.lit(1)).alias("n_tools")))
    pub_nodes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_publishers"))
    return (labels.join(pub_nodes, "label").join(tool_nodes, "label")
            .select("publisher_id", F.col("label").alias("component_id"),
                    F.col("n_publishers").cast("bigint"), F.col("n_tools").cast("bigint")))


def tool_publisher_retention(clicks: DataFrame, start: date, end: date) -> DataFrame:
    """Publishers that each tool gains, keeps, wins back and loses, per calendar month.

    A publisher uses a tool in a month with a valid click. The months of each pair are the bits of one
    number, from which all five counts follow, so the clicks are read and shuffled once. ``n_active``
    splits into ``n_new`` (never before), ``n_retained`` (also the month before) and ``n_returning``;
    ``n_lost`` used it the month before but not now. At most 63 months can be asked for.
    """
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    if months > 63:
        raise ValueError("at most 63 months")
    one = F.lit(1).cast("bigint")
    month = (F.year("click_dt") - start.year) * 12 + F.month("click_dt") - start.month
    pairs = clicks.where(F.col("click_dt").between(F.lit(start), F.lit(end)) & (F.col("reason_code") == C.VALID_REASON_CODE)
                         & F.col("publisher_id").isNotNull() & F.col("tool_id").isNotNull()) \
        .groupBy("tool_id", "publisher_id").agg(F.bit_or(F.call_function("shiftleft", one, month)).alias("used"))
    m = F.col("m")
    now = F.getbit("used", m) == 1
    last = (m > 0) & (F.getbit("used", F.greatest(m - 1, F.lit(0))) == 1)
    earlier = F.col("used").bitwiseAND(F.call_function("shiftleft", one, m) - 1) != 0
    return pairs.withColumn("m", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).where(now | last) \
        .groupBy(F.add_months(F.lit(start.replace(day=1)), m).alias("month"), "tool_id").agg(
            F.count_if(now).alias("n_active"), F.count_if(now & ~earlier).alias("n_new"),
            F.count_if(now & last).alias("n_retained"), F.count_if(now & earlier & ~last).alias("n_returning"),
            F.count_if(last & ~now).alias("n_lost"))

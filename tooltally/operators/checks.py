"""Data checks over the sources and the published tables, each returning a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally import config as C
from tooltally.config import ReportWindow
from tooltally.functions.columns import count_when, in_codes, safe_ratio, sum_when
from tooltally.operators.facts import affiliate_lines
from tooltally.schemas import DAILY_MEASURES, EVENT_DATE, GRAIN, is_money


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def conversion_audit(txns: DataFrame, clicks: DataFrame, win: ReportWindow, tool_id: str) -> DataFrame:
    """Independent recount of one tool's sales per day and programme, publishers pooled.

    Lines meet every click row of the tool with their click id (an inner match,
    repeats multiply). Desktop is device 1, mobile 2 or 3, and ``_all`` takes every
    line, a NULL device included. Each (txn_id, item_id) first becomes one row, so the
    distinct pairs are a plain count and no line is copied per measure.
    """
    lines = affiliate_lines(txns, win.start, win.end).select(
        "txn_id", "item_id", "txn_dt", "program_id", "click_id", "device_type", "dup_flag",
        "buyer_type", "gmb", "igmb")
    tool_clicks = (clicks.where(F.col("click_dt").between(F.lit(win.click_start), F.lit(win.click_end))
                                & (F.col("tool_id") == tool_id))
                   .select("click_id", "tool_id"))
    credited = lines.join(tool_clicks, "click_id", "inner")
    dev = F.col("device_type")
    buckets = {"desktop": in_codes(dev, C.SALES_DESKTOP_DEVICES),
               "mobile": in_codes(dev, C.SALES_MOBILE_DEVICES), "all": F.lit(True)}
    dup0 = F.col("dup_flag") == 0
    norb = in_codes("buyer_type", C.NEW_BUYER_TYPES)
    keys = ("cal_dt", "program_id", "tool_id")
    partial: list[Column] = []
    for name, pred in buckets.items():
        partial += [sum_when(pred & dup0, "gmb").alias(f"gmb_{name}"), sum_when(pred, "igmb").alias(f"igmb_{name}"),
                    count_when(pred).alias(f"trx_{name}"), count_when(pred & norb).alias(f"norb_{name}")]
    per_pair = credited.withColumnRenamed("txn_dt", "cal_dt").groupBy(*keys, "txn_id", "item_id").agg(*partial)
    is_pair = F.col("txn_id").isNotNull() & F.col("item_id").isNotNull()

    def total(fam: str, name: str) -> Column:
        c = F.col(f"{fam}_{name}")
        if fam == "trx":
            return count_when(is_pair & (c > 0))
        return F.sum(c).cast("bigint" if fam == "norb" else "decimal(28,2)")

    return per_pair.groupBy(*keys).agg(*[total(fam, name).alias(f"{fam}_{name}") for fam in AUDIT_FAMILIES for name in buckets])


AUDIT_FAMILIES = ("gmb", "igmb", "trx", "norb")


def reconcile(audit: DataFrame, daily: DataFrame, tool_id: str) -> DataFrame:
    """Audit minus published, per (cal_dt, program_id), desktop and mobile of each family.

    The published rows of the tool are summed over publishers (fan-out rows as they
    stand). Sides are aligned by a union and one aggregation, so a NULL programme
    meets a NULL programme and a side without the key counts 0. Only keys with a
    non-zero difference remain: an empty result means the two agree.
    """
    cols = [f"{f}_{d}" for f in AUDIT_FAMILIES for d in ("desktop", "mobile")]

    def typed(c: str, v: Column) -> Column:
        return v.cast("decimal(38,2)" if c.split("_")[0] in ("gmb", "igmb") else "bigint")

    a = audit.select("cal_dt", "program_id", *[typed(c, F.col(c)).alias(c) for c in cols])
    p = (daily.where(F.col("tool_id") == tool_id)
         .select("cal_dt", "program_id", *[typed(c, -F.col(c)).alias(c) for c in cols]))
    diff = a.unionByName(p).groupBy("cal_dt", "program_id").agg(
        *[typed(c, F.sum(c)).alias(f"diff_{c}") for c in cols])
    nonzero = reduce(lambda x, y: x | y, [F.col(f"diff_{c}") != 0 for c in cols])
    return diff.where(nonzero)


def tool_slice(daily: DataFrame, tool_id: str, start: date | None = None,
               end: date | None = None) -> DataFrame:
    """Published rows of one tool (exact id), optionally within a date range."""
    out = daily.where(F.col("tool_id") == tool_id)
    if start is not None:
        out = out.where(F.col("cal_dt") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("cal_dt") <= F.lit(end))
    return out


def period_coverage(daily: DataFrame, calendar: DataFrame, date_col: str = "cal_dt") -> DataFrame:
    """Loaded days with their retail week and row count, and the table's earliest day.

    The earliest day is an uncorrelated scalar subquery, so no rows pass through
    the Spark driver.
    """
    per_day = daily.groupBy(date_col).agg(F.count(F.lit(1)).alias("n_rows"))
    first = daily.select(F.min(date_col)).scalar()
    return (per_day.join(calendar.select(F.col("cal_dt").alias(date_col), "week_end_dt"), date_col, "left")
            .select(F.col(date_col).alias("cal_dt"), "week_end_dt", "n_rows", first.alias("first_dt")))


def recent_rows(df: DataFrame, date_col: str, as_of: date, days: int = 3) -> DataFrame:
    """Rows dated strictly after ``as_of - days``."""
    return df.where(F.col(date_col) > F.lit(as_of - timedelta(days=days)))


def null_key_rows(df: DataFrame, keys: Sequence[str] = ("tool_id", "publisher_id")) -> DataFrame:
    """Rows with a NULL in any of ``keys``."""
    return df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))


def code_probe(earnings: DataFrame, start: date, end: date) -> DataFrame:
    """Non-zero traffic source codes on earnings rows of a window, with row counts."""
    return (earnings.where(F.col("earning_dt").between(F.lit(start), F.lit(end))
                           & F.col("traffic_source").isNotNull() & (F.col("traffic_source") != 0))
            .groupBy("traffic_source").agg(F.count(F.lit(1)).alias("n_rows")))


def key_statistics(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct key combinations (NULL a value), rows with a NULL key part and
    combinations held by more than one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("has_null"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_rows"),
        count_when(F.col("n") > 1).alias("n_repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             "n_rows", "n_distinct", "n_null_rows", "n_repeated_keys")


def skew_profile(df: DataFrame, key: str = "publisher_id", buckets: int = 64) -> DataFrame:
    """Rows per bucket ``pmod(key, buckets)`` (NULL keys in bucket -1), empty buckets
    included, and the skew factor ``100 - 100 * mean / max`` over the real buckets."""
    spark = df.sparkSession
    counts = (df.select(F.coalesce(F.pmod(F.col(key), F.lit(buckets)), F.lit(-1)).cast("int").alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows")))
    all_buckets = spark.range(-1, buckets).select(F.col("id").cast("int").alias("bucket"))
    full = (all_buckets.join(counts, "bucket", "left")
            .where((F.col("bucket") >= 0) | F.col("n_rows").isNotNull())
            .select("bucket", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
    # At most buckets + 1 rows: a single-partition window is bounded by the bucket count.
    real = F.when(F.col("bucket") >= 0, F.col("n_rows"))
    w = Window.partitionBy()
    skew = F.lit(100.0) - F.lit(100.0) * F.avg(real).over(w) / F.max(real).over(w)
    return full.select("bucket", "n_rows", skew.cast("double").alias("skew_factor"))


def click_id_fanout(clicks: DataFrame, txns: DataFrame, channel: int = C.AFFILIATE_CHANNEL) -> DataFrame:
    """Click ids stored more than once, with their distinct tools, whether all copies are
    identical, and how many affiliate sales lines each would multiply.

    Ids are counted first, so whole rows are only read and grouped for repeated ids.
    """
    repeated = clicks.groupBy("click_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("click_id")
    variants = clicks.join(repeated, "click_id", "left_semi").groupBy(*clicks.columns).agg(F.count(F.lit(1)).alias("n"))
    per_click = (variants.groupBy("click_id")
                 .agg(F.sum("n").cast("bigint").alias("n_rows"),
                      F.count_distinct("tool_id").alias("n_tools"),
                      (F.count(F.lit(1)) == 1).alias("exact_repeat")))
    sales = (txns.where((F.col("channel_id") == channel) & F.col("click_id").isNotNull())
             .groupBy("click_id").agg(F.count(F.lit(1)).alias("n_sales_lines")))
    return (per_click.join(sales, "click_id", "left")
            .select("click_id", "n_rows", "n_tools", "exact_repeat",
                    F.coalesce("n_sales_lines", F.lit(0)).cast("bigint").alias("n_sales_lines")))


def _distinct_with_null(c: Column) -> Column:
    """Distinct values, a NULL counting as one value."""
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def business_model_conflicts(business_models: DataFrame) -> DataFrame:
    """Publishers listed more than once in the business-model table."""
    variants = (business_models.groupBy("publisher_id", "bm", "sub_bm")
                .agg(F.count(F.lit(1)).alias("n")))
    clean = F.upper(F.trim("bm"))
    return (variants.groupBy("publisher_id")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 _distinct_with_null(F.col("bm")).cast("bigint").alias("n_bm"),
                 _distinct_with_null(clean).cast("bigint").alias("n_bm_clean"),
                 (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("n_rows") > 1))


def orphan_keys(fact: DataFrame, source_table: str, key: str, dim: DataFrame,
                dim_key: str | None = None, skip: Sequence[int] = ()) -> DataFrame:
    """Key values used in ``fact`` and missing from ``dim``, with row counts."""
    dim_key = dim_key or key
    cond = F.col(key).isNotNull()
    if skip:
        cond = cond & ~F.col(key).isin(list(skip))
    used = fact.where(cond).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    known = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull())
    return (used.join(known, key, "left_anti")
            .select(F.lit(source_table).alias("source_table"), F.lit(key).alias("key_column"),
                    F.col(key).cast("string").alias("key_value"), F.col("n_rows").cast("bigint")))


def orphan_dimension_keys(facts: dict[str, DataFrame], publishers: DataFrame, programs: DataFrame,
                          ad_tools: DataFrame, tool_categories: DataFrame) -> DataFrame:
    """Tool, publisher and programme ids of the facts, and category ids of the tools,
    that their dimension lacks. NULL keys and the sentinel publisher are not checked."""
    parts = []
    for name, df in facts.items():
        if "tool_id" in df.columns and name != "txn_lines":
            parts.append(orphan_keys(df, name, "tool_id", ad_tools))
        parts.append(orphan_keys(df, name, "publisher_id", publishers, skip=(C.SENTINEL_ID,)))
        parts.append(orphan_keys(df, name, "program_id", programs))
    parts.append(orphan_keys(ad_tools, "ad_tools", "category_id", tool_categories))
    return _union_all(parts)


def repeated_rows(df: DataFrame, source_table: str, date_col: str) -> DataFrame:
    """Per event date with a repeat: the date's rows and the copies beyond the first
    of each group of identical rows (NULLs equal)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (groups.groupBy(F.col(date_col).alias("event_dt"))
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.sum(F.col("n") - 1).cast("bigint").alias("n_extra_copies"))
            .where(F.col("n_extra_copies") > 0)
            .select(F.lit(source_table).alias("source_table"), "event_dt", "n_rows", "n_extra_copies"))


def repeated_row_report(facts: dict[str, DataFrame]) -> DataFrame:
    return _union_all([repeated_rows(df, n, EVENT_DATE[n]) for n, df in facts.items()])


def late_arrival_profile(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows per whole days between event date and load date, and their share per table.

    The per-table total is a window over the per-lag counts, one row per lag value.
    """
    parts = []
    for name, df in facts.items():
        lag = F.datediff(F.to_date("load_ts"), F.col(EVENT_DATE[name])).cast("int")
        parts.append(df.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("source_table"), "lag_days", "n_rows"))
    w = Window.partitionBy("source_table")
    return _union_all(parts).withColumn(
        "share", (F.col("n_rows") / F.sum("n_rows").over(w)).cast("double"))


def dates_needing_repair(facts: dict[str, DataFrame], published_before: date,
                         loaded_from: date) -> DataFrame:
    """Event dates before ``published_before`` with rows loaded at or after
    ``loaded_from`` 00:00, per table."""
    parts = []
    cutoff = F.lit(loaded_from).cast("timestamp_ntz")
    for name, df in facts.items():
        d = EVENT_DATE[name]
        parts.append(df.where((F.col(d) < F.lit(published_before)) & (F.col("load_ts") >= cutoff))
                     .groupBy(F.col(d).alias("event_dt")).agg(F.count(F.lit(1)).alias("n_late_rows"))
                     .select("event_dt", F.lit(name).alias("source_table"), "n_late_rows"))
    return _union_all(parts)


def stale_dates(facts: dict[str, DataFrame], published: ReportWindow, loaded_from: date) -> DataFrame:
    """Dates of a published window that rows loaded from ``loaded_from`` 00:00 on change.

    ``n_late_rows`` counts late rows of all fact tables with that event date.
    ``n_recredited_lines`` counts the date's sales lines that were published before, and whose
    click id a late click of the lookup range has: they may now belong to another tool. The
    search starts from the late clicks, which are few, and repeats count each.
    """
    cutoff = F.lit(loaded_from).cast("timestamp_ntz")
    zero = F.lit(0).cast("bigint")
    parts = []
    for name, df in facts.items():
        d = F.col(EVENT_DATE[name])
        parts.append(df.where(d.between(F.lit(published.start), F.lit(published.end)) & (F.col("load_ts") >= cutoff))
                     .groupBy(d.alias("cal_dt")).agg(F.count("*").alias("n_late_rows"), zero.alias("n_recredited_lines")))
    in_lookup = F.col("click_dt").between(F.lit(published.click_start), F.lit(published.click_end))
    late_clicks = facts["ad_clicks"].where(in_lookup & (F.col("load_ts") >= cutoff)).select("click_id").distinct()
    lines = affiliate_lines(facts["txn_lines"], published.start, published.end).where(
        (F.col("load_ts") < cutoff) & F.col("click_id").isNotNull())
    parts.append(lines.join(late_clicks, "click_id", "left_semi").groupBy(F.col("txn_dt").alias("cal_dt"))
                 .agg(zero.alias("n_late_rows"), F.count("*").alias("n_recredited_lines")))
    return _union_all(parts).groupBy("cal_dt").agg(F.sum("n_late_rows").alias("n_late_rows"),
                                                   F.sum("n_recredited_lines").alias("n_recredited_lines"))


def table_file_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and bytes of every file that the tables are stored in, files without rows included.

    ``skew_factor`` is 100 less the mean file size in percent of the largest, per table: 0 when all
    files are equally large. Sizes and names come from the files' metadata; no column is read.
    """
    parts = []
    for name, df in tables.items():
        path = F.col("_metadata.file_path").alias("path")
        files = df.sparkSession.read.format("binaryFile").load(df.inputFiles()).select(
            path, F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("n_bytes"))
        rows = df.select(path).groupBy("path").agg(F.count("*").alias("n_rows"))
        parts.append(files.join(rows, "path", "left").select(
            F.lit(name).alias("source_table"), "file_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_bytes"))
    files = _union_all(parts)
    share = safe_ratio(F.avg("n_bytes"), F.max("n_bytes"))
    skew = files.groupBy("source_table").agg((100 - 100 * F.coalesce(share, F.lit(1.0))).alias("skew_factor"))
    return files.join(F.broadcast(skew), "source_table")  # one row per table


# Rules a fact row must meet for the daily jobs: tool ids are digit strings,
# stored click dates match the click time, sales lines do not carry the sentinel
# publisher, and earnings rows have an amount.
def validation_rules(table: str) -> dict[str, Column]:
    rules: dict[str, Column] = {}
    if table in ("impressions", "ad_clicks", "publisher_earnings"):
        rules["tool_id_format"] = (F.col("tool_id") == "") | F.col("tool_id").rlike("[^0-9]")
    if table == "ad_clicks":
        rules["date_mismatch"] = F.col("click_dt") != F.to_date("click_ts")
    if table == "txn_lines":
        rules["sentinel_publisher"] = F.col("publisher_id") == C.SENTINEL_ID
    if table == "publisher_earnings":
        rules["missing_amount"] = F.col("amount").isNull()
    return rules


def flag_rule_breaks(df: DataFrame, table: str) -> DataFrame:
    """The table's rows with ``broken_rules``: the names of the rules each breaks."""
    rules = validation_rules(table)
    flags = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules.items()]
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return df.withColumn("broken_rules", broken)


def rule_break_counts(quarantine: DataFrame, table: str) -> DataFrame:
    """Rows per broken rule (a row breaking several rules counts under each)."""
    return (quarantine.select(F.explode("broken_rules").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("source_table"), "rule", "n_rows"))


def source_to_daily_reconciliation(impressions: DataFrame, clicks: DataFrame, earnings: DataFrame,
                                   daily: DataFrame, start: date, end: date) -> DataFrame:
    """Per day: valid impressions, valid clicks and spend counted from the sources
    against the published daily table, with ``diff = daily - source``.

    Every day of the range appears for each measure; the day list is generated
    from the range (its length is bounded by the range).
    """
    spark = daily.sparkSession
    dec = "decimal(38,2)"
    valid = F.col("reason_code") == C.VALID_REASON_CODE

    def in_range(c: str) -> Column:
        return F.col(c).between(F.lit(start), F.lit(end))

    src = (impressions.where(in_range("impression_dt") & valid)
           .groupBy(F.col("impression_dt").alias("cal_dt"))
           .agg(F.count("impression_id").cast(dec).alias("total"))
           .select("cal_dt", F.lit("impr_all").alias("measure"), "total")
           .unionByName(clicks.where(in_range("click_dt") & valid)
                        .groupBy(F.col("click_dt").alias("cal_dt"))
                        .agg(F.count(F.lit(1)).cast(dec).alias("total"))
                        .select("cal_dt", F.lit("click_all").alias("measure"), "total"))
           .unionByName(earnings.where(in_range("earning_dt"))
                        .groupBy(F.col("earning_dt").alias("cal_dt"))
                        .agg(sum_when(None, "amount").cast(dec).alias("total"))
                        .select("cal_dt", F.lit("spend_all").alias("measure"), "total")))
    measures = ("impr_all", "click_all", "spend_all")
    pub = (daily.where(in_range("cal_dt"))
           .select("cal_dt", F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                          F.col(m).cast(dec).alias("total"))
                                                 for m in measures])).alias("m"))
           .groupBy("cal_dt", F.col("m.measure").alias("measure"))
           .agg(F.sum("m.total").cast(dec).alias("daily_total")))
    days = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("cal_dt"))
            .select("cal_dt", F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure")))
    zero = F.lit(0).cast(dec)
    return (days.join(src, ["cal_dt", "measure"], "left").join(pub, ["cal_dt", "measure"], "left")
            .select("cal_dt", "measure",
                    F.coalesce("total", zero).cast(dec).alias("source_total"),
                    F.coalesce("daily_total", zero).cast(dec).alias("daily_total"))
            .withColumn("diff", (F.col("daily_total") - F.col("source_total")).cast(dec)))


def refresh_rebuild_diff(refresh: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Grain keys present on one side only, or whose measures differ, between two
    merged daily facts of the same dates (NULL keys match NULL).

    Both sides are unique on the grain and have no NULL measure, so they are aligned by a
    union and one aggregation: a key differs if a side lacks it, or if a measure counted
    positive on one side and negative on the other doesn't sum to 0.
    """
    dec = "decimal(30,2)"

    def side(df: DataFrame, sign: int) -> DataFrame:
        total = (F.col("gmb_desktop") + F.col("gmb_mobile") + F.col("gmb_other")).cast(dec)
        return df.select(*GRAIN, F.lit(sign).alias("_side"), total.alias("_gmb"),
                         *[(F.col(m) * sign).cast("decimal(30,2)" if is_money(m) else "bigint").alias(m) for m in DAILY_MEASURES])

    in_r, in_b = F.col("_side") == 1, F.col("_side") == -1
    per_key = side(refresh, 1).unionByName(side(rebuilt, -1)).groupBy(*GRAIN).agg(
        (count_when(in_r) > 0).alias("in_refresh"), (count_when(in_b) > 0).alias("in_rebuild"),
        sum_when(in_r, "_gmb").cast(dec).alias("gmb_total_refresh"), sum_when(in_b, "_gmb").cast(dec).alias("gmb_total_rebuild"),
        *[F.sum(m).alias(m) for m in DAILY_MEASURES])
    differs = reduce(lambda x, y: x | y, [F.col(m) != 0 for m in DAILY_MEASURES])
    return (per_key.where(~(F.col("in_refresh") & F.col("in_rebuild")) | differs)
            .select(*GRAIN, "in_refresh", "in_rebuild", "gmb_total_refresh", "gmb_total_rebuild"))

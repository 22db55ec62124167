"""Daily facts at the grain (cal_dt, program_id, publisher_id, tool_id).

Each fact table is reduced to the grain before anything is combined, so the
shuffles that follow carry aggregates rather than raw rows. Filters are written
on the stored date columns so they reach the Parquet scan and prune partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally import config as C
from tooltally.config import ReportWindow
from tooltally.functions.columns import count_when, device_label, in_codes, sentinel_key, sum_when
from tooltally.schemas import CONVERSION_MEASURES, GRAIN


def _between(c: str, start, end) -> Column:
    return F.col(c).between(F.lit(start), F.lit(end))


def traffic_daily(df: DataFrame, date_col: str, start, end, mobile_name: str,
                  all_name: str, all_expr: Column, by: Sequence[str] = ()) -> DataFrame:
    """Valid rows per grain, and per value of the columns ``by``: mobile ones and ``all_expr``."""
    return (df.where(_between(date_col, start, end) & (F.col("reason_code") == C.VALID_REASON_CODE))
            .groupBy(F.col(date_col).alias("cal_dt"),
                     sentinel_key("program_id", C.SENTINEL_ID),
                     sentinel_key("publisher_id", C.SENTINEL_ID),
                     "tool_id", *by)
            .agg(count_when(in_codes("traffic_source", C.TRAFFIC_MOBILE_SOURCES)).alias(mobile_name),
                 all_expr.alias(all_name)))


def impression_daily(impressions: DataFrame, win: ReportWindow) -> DataFrame:
    """Valid impressions per grain: ``impr_mobile`` counts mobile rows, ``impr_all``
    counts non-NULL impression ids; groups with no id are dropped. NULL programme
    and publisher become the sentinel; a NULL tool is a group of its own."""
    daily = traffic_daily(impressions, "impression_dt", win.engagement_from, win.end,
                          "impr_mobile", "impr_all", F.count("impression_id"))
    return daily.where(F.col("impr_all") > 0)


def click_daily(clicks: DataFrame, win: ReportWindow) -> DataFrame:
    """Valid clicks per grain on the stored click date: ``click_mobile`` and ``click_all``
    (every row, repeats included)."""
    return traffic_daily(clicks, "click_dt", win.engagement_from, win.end,
                         "click_mobile", "click_all", F.count(F.lit(1)))


def engagement_daily(impr: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions and clicks side by side per grain, absent measures 0.

    Both inputs carry sentinel programme and publisher ids and the tool compares
    null-safely, so aligning them is a union followed by one aggregation, which
    also keeps a hot key from landing in one join task.
    """
    zero = F.lit(0).cast("bigint")
    both = impr.select(*GRAIN, "impr_mobile", "impr_all",
                       zero.alias("click_mobile"), zero.alias("click_all")) \
        .unionByName(clicks.select(*GRAIN, zero.alias("impr_mobile"), zero.alias("impr_all"),
                                   "click_mobile", "click_all"))
    return both.groupBy(*GRAIN).agg(*[F.sum(m).cast("bigint").alias(m) for m in
                                      ("impr_mobile", "impr_all", "click_mobile", "click_all")])


def click_lookup(clicks: DataFrame, win: ReportWindow) -> DataFrame:
    """Every click, valid or not, whose stored click date lies in the lookup range.

    ``click_dt`` in the output is the date of ``click_ts``; the filter is on the
    stored date so it prunes the scan.
    """
    return (clicks.where(_between("click_dt", win.click_start, win.click_end))
            .select(F.to_date("click_ts").alias("click_dt"), "click_id", "program_id", "tool_id",
                    "publisher_id"))


def affiliate_lines(txns: DataFrame, start, end, channel: int = C.AFFILIATE_CHANNEL,
                    local_client_only: bool = False) -> DataFrame:
    """Sales lines of the channel in the range whose publisher may be credited."""
    cond = (_between("txn_dt", start, end) & (F.col("channel_id") == channel)
            & F.col("publisher_id").isNotNull() & (F.col("publisher_id") != C.SENTINEL_ID))
    if local_client_only:
        cond = cond & (F.col("client_id") == F.col("client_id_global"))
    return txns.where(cond)


def attribute(lines: DataFrame, lookup: DataFrame, click_cols: dict[str, str] | None = None,
              how: str = "left") -> DataFrame:
    """Credit each line to every lookup row with its click id (repeats multiply).

    ``click_cols`` maps lookup columns to output names (default: the tool). Lines
    without a click id cannot match, so with ``how="left"`` they bypass the join
    and get NULL click columns: a NULL key would otherwise hash every such line
    into the same shuffle partition.
    """
    click_cols = click_cols or {"tool_id": "tool_id"}
    right = lookup.select(F.col("click_id").alias("_click_id"),
                          *[F.col(k).alias(v) for k, v in click_cols.items()])
    keyed = lines.where(F.col("click_id").isNotNull())
    joined = keyed.join(right, keyed["click_id"] == right["_click_id"], how).drop("_click_id")
    if how != "left":
        return joined
    types = {f.name: f.dataType for f in right.schema.fields}
    unkeyed = lines.where(F.col("click_id").isNull()).select(
        "*", *[F.lit(None).cast(types[v]).alias(v) for v in click_cols.values()])
    return joined.unionByName(unkeyed)


def sale_attribution(txns: DataFrame, clicks: DataFrame, win: ReportWindow) -> DataFrame:
    """Each affiliate line of the window beside every click row it is credited to."""
    lines = affiliate_lines(txns, win.start, win.end).select(
        "txn_id", "item_id", "txn_dt", "program_id", "publisher_id", "click_id", "device_type", "gmb")
    lookup = clicks.where(_between("click_dt", win.click_start, win.click_end)).select(
        "click_id", "tool_id", F.to_date("click_ts").alias("click_date"),
        F.col("publisher_id").alias("click_publisher_id"))
    return attribute(lines, lookup, {"tool_id": "tool_id", "click_date": "click_date",
                                     "click_publisher_id": "click_publisher_id"})


def _device_bucket(device: str = "device_type") -> Column:
    d = F.col(device)
    return (F.when(in_codes(d, C.SALES_DESKTOP_DEVICES), F.lit(1))
            .when(in_codes(d, C.SALES_MOBILE_DEVICES), F.lit(2))
            .when(d.isNotNull(), F.lit(3)))


def conversion_measures_from_lines(credited: DataFrame, by: Sequence[str] = (), rows_as: str | None = None) -> DataFrame:
    """The twelve sales measures per grain from credited lines (tool already set),
    and per value of the columns ``by``. ``rows_as`` names a column for the number of lines.

    Per device bucket (desktop 1, mobile 2-3, other non-NULL): gmb over lines
    with dup_flag 0, igmb over all lines, trx the distinct (txn_id, item_id)
    pairs, norb the lines of new or reactivated buyers. A first aggregation per
    (grain, bucket, txn_id, item_id) makes each pair one row, so the distinct
    count becomes a plain count in the second aggregation; both aggregations
    combine map-side, and no row is copied per distinct expression.
    """
    dup0 = F.col("dup_flag") == 0
    norb = in_codes("buyer_type", C.NEW_BUYER_TYPES)
    pair_keys = [*GRAIN, *by, "bucket", "txn_id", "item_id"]
    per_pair = (credited.select(F.col("txn_dt").alias("cal_dt"), "program_id", "publisher_id",
                                "tool_id", _device_bucket().alias("bucket"), "txn_id", "item_id",
                                "dup_flag", "buyer_type", "gmb", "igmb", *by)
                .groupBy(*pair_keys)
                .agg(sum_when(dup0, "gmb").alias("gmb"),
                     sum_when(None, "igmb").alias("igmb"),
                     count_when(norb).alias("norb"),
                     *([F.count("*").alias(rows_as)] if rows_as else [])))
    is_pair = F.col("txn_id").isNotNull() & F.col("item_id").isNotNull()
    aggs = []
    for i, dev in enumerate(("desktop", "mobile", "other"), start=1):
        in_b = F.col("bucket") == i
        aggs += [sum_when(in_b, "gmb").cast("decimal(28,2)").alias(f"gmb_{dev}"),
                 sum_when(in_b, "igmb").cast("decimal(28,2)").alias(f"igmb_{dev}"),
                 count_when(in_b & is_pair).alias(f"trx_{dev}"),
                 sum_when(in_b, "norb").cast("bigint").alias(f"norb_{dev}")]
    counted = [rows_as] if rows_as else []
    aggs += [F.sum(c).alias(c) for c in counted]
    return per_pair.groupBy(*GRAIN, *by).agg(*aggs).select(*GRAIN, *by, *CONVERSION_MEASURES, *counted)


def conversion_daily(txns: DataFrame, lookup: DataFrame, win: ReportWindow,
                     channel: int = C.AFFILIATE_CHANNEL, attributed_only: bool = False,
                     local_client_only: bool = False) -> DataFrame:
    """Affiliate sales per grain, the tool taken from the credited click.

    Date, programme and publisher come from the line; a line with no matching
    click keeps a NULL tool unless ``attributed_only`` drops lines left without a
    tool. ``local_client_only`` keeps lines booked on their global client.
    """
    lines = affiliate_lines(txns, win.start, win.end, channel, local_client_only).select(
        "txn_id", "item_id", "txn_dt", "program_id", "publisher_id", "click_id", "device_type",
        "dup_flag", "buyer_type", "gmb", "igmb")
    credited = attribute(lines, lookup, how="inner" if attributed_only else "left")
    if attributed_only:
        credited = credited.where(F.col("tool_id").isNotNull())
    return conversion_measures_from_lines(credited)


def incremental_norb(txns: DataFrame, lookup: DataFrame, win: ReportWindow,
                     channel: int = C.AFFILIATE_CHANNEL) -> DataFrame:
    """Sum of the incrementality factor over new and reactivated buyers per grain."""
    lines = affiliate_lines(txns, win.start, win.end, channel).select(
        "txn_dt", "program_id", "publisher_id", "click_id", "buyer_type", "incr_factor")
    credited = attribute(lines, lookup)
    return (credited.groupBy(F.col("txn_dt").alias("cal_dt"), "program_id", "publisher_id", "tool_id")
            .agg(sum_when(in_codes("buyer_type", C.NEW_BUYER_TYPES), "incr_factor")
                 .cast("decimal(19,4)").alias("inorb")))


def spend_daily(earnings: DataFrame, win: ReportWindow, by: Sequence[str] = (), rows_as: str | None = None) -> DataFrame:
    """Publisher earnings per grain, and per value of the columns ``by``: mobile (non-zero
    source), desktop (source 0) and all rows; NULL keys stay NULL groups and tool ids compare exactly.
    ``rows_as`` names a column for the number of rows."""
    src = F.col("traffic_source")
    return (earnings.where(_between("earning_dt", win.start, win.end))
            .groupBy(F.col("earning_dt").alias("cal_dt"), "program_id", "publisher_id", "tool_id", *by)
            .agg(sum_when(src.isNotNull() & (src != C.SPEND_DESKTOP_SOURCE), "amount")
                 .cast("decimal(28,2)").alias("spend_mobile"),
                 sum_when(src == C.SPEND_DESKTOP_SOURCE, "amount").cast("decimal(28,2)").alias("spend_desktop"),
                 sum_when(None, "amount").cast("decimal(28,2)").alias("spend_all"),
                 *([F.count("*").alias(rows_as)] if rows_as else [])))


def spend_by_device_label(earnings: DataFrame, win: ReportWindow) -> DataFrame:
    """Spend per grain and device label ('Mobile' for a non-zero source, else 'Desktop')."""
    return (earnings.where(_between("earning_dt", win.start, win.end))
            .groupBy(F.col("earning_dt").alias("cal_dt"), "program_id", "publisher_id", "tool_id",
                     device_label("traffic_source").alias("device"))
            .agg(sum_when(None, "amount").cast("decimal(28,2)").alias("spend")))

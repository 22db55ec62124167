"""How much repeated rows inflate the published sales value.

A join copies a sales line once for every row that it meets. Here no line is copied: the number of
copies is counted on the other side and multiplied in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.config import ReportWindow
from tooltally.operators.facts import affiliate_lines


def _repeated(df: DataFrame, key: str, name: str) -> DataFrame:
    """Keys with more than one row, and how many: all others leave a value as it is."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name)).where(F.col(name) > 1)


def published_sales_inflation(txns: DataFrame, clicks: DataFrame, business_models: DataFrame, win: ReportWindow) -> DataFrame:
    """Gross sales value per day and programme at four stages, each with the copies of those before.

    ``gmb_distinct`` counts lines that are equal in every column once, ``gmb_lines`` all stored lines,
    ``gmb_credited`` a line once for every click row with its click id, ``gmb_published`` again for every
    business-model row of its publisher; that is the value in the daily table. A line without such rows
    counts once. Lines are the affiliate ones with a device and without the duplicate flag; NULL values
    count 0. Value is summed before each join, so neither a large publisher nor the lines without a
    click id make a hot key.
    """
    lines = affiliate_lines(txns, win.start, win.end).where((F.col("dup_flag") == 0) & F.col("device_type").isNotNull())
    gmb = F.coalesce("gmb", F.lit(0))

    def total(value: Column, name: str) -> Column:
        return F.sum(value.cast("decimal(38,2)")).cast("decimal(38,2)").alias(name)

    per_click = lines.groupBy(*txns.columns).agg(F.count("*").alias("_rows")).groupBy(
        "txn_dt", "program_id", "publisher_id", "click_id").agg(total(gmb, "gmb_distinct"), total(gmb * F.col("_rows"), "gmb_lines"))
    in_lookup = F.col("click_dt").between(F.lit(win.click_start), F.lit(win.click_end))
    n_clicks, n_models = (F.coalesce(c, F.lit(1)) for c in ("_clicks", "_models"))
    per_publisher = per_click.join(_repeated(clicks.where(in_lookup), "click_id", "_clicks"), "click_id", "left").groupBy(
        "txn_dt", "program_id", "publisher_id").agg(
        total(F.col("gmb_distinct"), "gmb_distinct"), total(F.col("gmb_lines"), "gmb_lines"),
        total(F.col("gmb_lines") * n_clicks, "gmb_credited"))
    return per_publisher.join(_repeated(business_models, "publisher_id", "_models"), "publisher_id", "left").groupBy(
        F.col("txn_dt").alias("cal_dt"), "program_id").agg(
        *[total(F.col(c), c) for c in ("gmb_distinct", "gmb_lines", "gmb_credited")],
        total(F.col("gmb_credited") * n_models, "gmb_published"))

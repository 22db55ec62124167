"""Distinct transactions and publishers of any span of months, from stored daily summaries.

Each day, programme and tool has a HyperLogLog sketch of its transaction-items and one of its
publishers. Sketches merge without counting anything twice, so a span needs no sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.config import ReportWindow
from tooltally.operators.facts import affiliate_lines, attribute, click_lookup
from tooltally.sources import sinks

#: 2**16 registers: a standard error of 0.4 %, so 2 % is about five of them. Small sketches take 4 bytes a value.
LOG_SIZE = 16
SKETCHES = ("trx", "publishers")


def daily_sketches(txns: DataFrame, clicks: DataFrame, win: ReportWindow, log_size: int = LOG_SIZE) -> DataFrame:
    """One row per day, programme and tool with its two sketches; sales are credited as in the daily table."""
    lines = affiliate_lines(txns, win.start, win.end).select("txn_dt", "program_id", "publisher_id", "click_id", "txn_id", "item_id")
    pair = F.when(F.col("txn_id").isNotNull() & F.col("item_id").isNotNull(), F.xxhash64("txn_id", "item_id"))
    return attribute(lines, click_lookup(clicks, win)).groupBy(F.col("txn_dt").alias("cal_dt"), "program_id", "tool_id").agg(
        F.hll_sketch_agg(pair, log_size).alias("trx"), F.hll_sketch_agg("publisher_id", log_size).alias("publishers"))


def store_sketches(sketches: DataFrame, table: str) -> None:
    """Put the sketches of new days beside those stored; days that are stored already are restated."""
    if sketches.sparkSession.catalog.tableExists(table):
        sinks.overwrite_dates(sketches, table)
    else:
        sinks.create_table(sketches, table)


def span_counts(spark: SparkSession, table: str) -> DataFrame:
    """Estimated distinct counts of every span of stored months, per programme and tool.

    ``first_month`` and ``last_month`` are first days of months; spans without sales have no row.
    Days are merged into months first, so spans read one sketch a month.
    """
    stored = spark.table(table)
    month = F.trunc("cal_dt", "month")
    first, last = stored.agg(F.min(month), F.max(month)).first()
    months = stored.groupBy(month.alias("month"), "program_id", "tool_id").agg(*[F.hll_union_agg(s).alias(s) for s in SKETCHES])
    step = F.expr("interval 1 month")
    spans = months.withColumn("first_month", F.explode(F.sequence(F.lit(first).cast("date"), "month", step))) \
        .withColumn("last_month", F.explode(F.sequence("month", F.lit(last).cast("date"), step)))
    return spans.groupBy("first_month", "last_month", "program_id", "tool_id").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(s)).cast("double").alias(f"est_{s}") for s in SKETCHES])

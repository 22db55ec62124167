"""Reports on repeated rows, publishers per tool and stored files, against plain recounts."""

import os
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from tooltally.config import window
from tooltally.operators.analytics import tool_publisher_retention
from tooltally.operators.checks import table_file_sizes
from tooltally.operators.inflation import published_sales_inflation
from tooltally.plans import reports, runs
from tooltally.plans.daily import build_daily
from tooltally.schemas import AD_CLICKS
from tooltally.session import scratch_path
from tooltally.sources.tables import load_sources

from golden import TXNS, golden_sources
from made_facts import made_sources


def test_each_stage_counts_its_copies(spark):
    txns = [t for t in TXNS if t[0] in (1, 12)] * 2  # 100 and 50 on click 100, each stored twice, and a flagged duplicate
    clicks = [(100, "2018-05-01", 1, 1, "11006", 3, 0)] * 3 + [(100, "2017-01-01", 1, 1, "11006", 3, 0)]  # the last is too old
    src = golden_sources(spark, clicks, ((1, "Content", "Blog"), (1, None, None)), txns)
    got = published_sales_inflation(src.txn_lines, src.ad_clicks, src.business_models, window(date(2018, 5, 1), date(2018, 5, 8))).collect()
    assert [tuple(map(str, r)) for r in got] == [("2018-05-01", "1", "150.00", "300.00", "900.00", "1800.00")]


def test_last_stage_is_the_published_value(spark, odd_dir):
    days = window(date(2018, 5, 1), date(2018, 5, 20))
    for src, win in ((made_sources(spark), days), (load_sources(spark, odd_dir), runs.YEAR_TO_DATE)):
        stages = {(r.cal_dt, r.program_id): r for r in published_sales_inflation(
            src.txn_lines, src.ad_clicks, src.business_models, win).collect()}
        assert stages and all(r.gmb_distinct <= r.gmb_lines <= r.gmb_credited <= r.gmb_published for r in stages.values())
        daily = build_daily(src, win).groupBy("cal_dt", "program_id").agg(F.sum(F.expr("gmb_desktop + gmb_mobile + gmb_other")).alias("gmb"))
        published = {(r.cal_dt, r.program_id): r.gmb for r in daily.collect()}
        assert {k: r.gmb_published for k, r in stages.items() if r.gmb_published} == {k: v for k, v in published.items() if v}


def test_retention_of_every_month(spark, odd_dir):
    start, end = date(2017, 1, 1), date(2018, 12, 31)
    clicks = load_sources(spark, odd_dir).ad_clicks
    used = defaultdict(set)
    for r in clicks.collect():
        if start <= r.click_dt <= end and r.reason_code == 0 and r.publisher_id is not None and r.tool_id is not None:
            used[r.tool_id, r.click_dt.year * 12 + r.click_dt.month - 1].add(r.publisher_id)
    expected = {}
    for tool in {t for t, _ in used}:
        seen, last = set(), set()
        for m in range(2017 * 12, 2019 * 12):
            now = used.get((tool, m), set())
            row = (len(now), len(now - seen), len(now & last), len((now & seen) - last), len(last - now))
            if any(row):
                expected[date(m // 12, m % 12 + 1, 1), tool] = row
            seen, last = seen | now, now
    assert {(r.month, r.tool_id): tuple(r)[2:] for r in tool_publisher_retention(clicks, start, end).collect()} == expected


def test_retention_over_the_longest_span(spark):
    rows = [(1, d, None, 1, 7, "11006", 0, 0, None) for d in (date(2014, 1, 31), date(2019, 2, 1), date(2019, 3, 31))]
    got = tool_publisher_retention(spark.createDataFrame(rows, AD_CLICKS), date(2014, 1, 1), date(2019, 3, 31)).orderBy("month").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 1, 0, 0, 0), (0, 0, 0, 0, 1), (1, 0, 0, 1, 0), (1, 0, 1, 0, 0)]


def test_every_file_counts_also_without_rows(spark):
    folder = scratch_path(spark, "files")
    frame = spark.range(1000).withColumn("name", F.repeat(F.lit("x"), F.col("id").cast("int") % 50))
    frame.coalesce(1).write.parquet(folder)
    frame.where("id < 3").coalesce(1).write.mode("append").parquet(folder)
    frame.where("id < 0").coalesce(1).write.mode("append").parquet(folder)
    sizes = {f: os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet") and not f.startswith(".")}
    got = table_file_sizes({"t": spark.read.parquet(folder)}).collect()
    assert {r.file_name: r.n_bytes for r in got} == sizes
    assert sorted(r.n_rows for r in got) == [0, 3, 1000]
    skew = 100 - 100 * sum(sizes.values()) / 3 / max(sizes.values())
    assert all(abs(r.skew_factor - skew) < 1e-9 and r.source_table == "t" for r in got)


def test_single_files_have_no_skew(spark, small_dir):
    assert {(r.source_table, r.skew_factor) for r in reports.table_file_sizes(spark, small_dir).collect()} == {
        (t, 0.0) for t in ("impressions", "ad_clicks", "txn_lines", "publisher_earnings")}

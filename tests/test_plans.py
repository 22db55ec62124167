"""Physical plan checks: filters reach the scans, no nested-loop joins or Python UDFs."""

from tooltally.plans import reports, runs
from tooltally.plans.daily import build_daily
from tooltally.sources.tables import load_sources


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_pushes_date_filters_and_avoids_slow_paths(spark, small_dir):
    plan = _plan(build_daily(load_sources(spark, small_dir), runs.DAILY))
    for col in ("impression_dt", "click_dt", "txn_dt", "earning_dt"):
        assert f"GreaterThanOrEqual({col},2018-06-21)" in plan or f"GreaterThanOrEqual({col}," in plan
    for slow in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert slow not in plan
    assert "PushedFilters" in plan


def test_click_lookup_reads_only_needed_columns(spark, small_dir):
    plan = _plan(build_daily(load_sources(spark, small_dir), runs.DAILY))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ad_clicks" in line]
    assert scans
    assert all("load_ts" not in line.split("ReadSchema:")[-1] for line in scans)


def test_bucketed_clicks_skip_the_click_shuffle(spark, small_dir):
    from tooltally.operators.facts import click_lookup, conversion_daily
    from tooltally.session import scratch_database
    from tooltally.sources.sinks import bucketed_write
    src = load_sources(spark, small_dir)
    db = scratch_database(spark, "bucketed")
    bucketed_write(src.ad_clicks, f"{db}.clicks", ["click_id"], 4)
    stored = src.replace(ad_clicks=spark.table(f"{db}.clicks"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        def plan_of(s):
            df = conversion_daily(s.txn_lines, click_lookup(s.ad_clicks, runs.DAILY), runs.DAILY)
            return df, df._jdf.queryExecution().executedPlan().toString()
        plain, plain_plan = plan_of(src)
        bucketed, bucketed_plan = plan_of(stored)
        assert "SortMergeJoin" in bucketed_plan
        assert bucketed_plan.count("Exchange hashpartitioning") == plain_plan.count("Exchange hashpartitioning") - 1
        key = lambda r: tuple(str(x) for x in r)
        assert sorted(bucketed.collect(), key=key) == sorted(plain.collect(), key=key)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_catalog_sources_with_bucketed_clicks_give_the_same_daily_table(spark, small_dir):
    from tooltally.plans import reports
    from tooltally.schemas import SOURCE_SCHEMAS
    from tooltally.session import scratch_database
    from tooltally.sources.sinks import bucketed_write
    src = load_sources(spark, small_dir)
    db = scratch_database(spark, "catalog_sources")
    for name in SOURCE_SCHEMAS:
        df = getattr(src, name)
        if name == "ad_clicks":
            bucketed_write(df, f"{db}.{name}", ["click_id"], 4)
        else:
            df.write.format("parquet").saveAsTable(f"{db}.{name}")
    key = lambda r: tuple(str(x) for x in r)
    got = reports.tool_daily_labels(spark, f"catalog:{db}").collect()
    want = reports.tool_daily_labels(spark, small_dir).collect()
    assert sorted(got, key=key) == sorted(want, key=key)


def test_a_date_list_reaches_every_fact_scan(spark, small_dir):
    from datetime import date
    from pyspark.sql import functions as F
    from tooltally.config import window
    dates = [date(2018, 5, 3), date(2018, 5, 20)]
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = build_daily(load_sources(spark, small_dir), window(dates[0], dates[-1])).where(F.col("cal_dt").isin(dates))
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for col in ("impression_dt", "click_dt", "txn_dt", "earning_dt"):
        assert f"In({col}, [2018-05-03,2018-05-20]" in plan


def test_sort_merge_path_gives_the_same_daily_rows(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    key = lambda r: tuple(str(x) for x in r)
    broadcast_rows = sorted(build_daily(src, runs.DAILY).collect(), key=key)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = build_daily(src, runs.DAILY)
        plan = _plan(df)
        rows = sorted(df.collect(), key=key)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert rows == broadcast_rows


def test_checks_read_each_table_once(spark, small_dir):
    assert _plan(reports.skew_profile(spark, small_dir)).count("FileScan parquet") == 1
    top = _plan(reports.approx_top_publishers(spark, small_dir))
    assert top.count("FileScan parquet") == 2  # clicks and the calendar
    assert "Expand" not in _plan(reports.conversion_audit(spark, small_dir))

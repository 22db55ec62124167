from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from tooltally.session import scratch_database
from tooltally.sources import sinks

OLD = [date(2018, 4, 29), date(2018, 4, 30), date(2018, 5, 1), date(2018, 5, 2), date(2018, 5, 9)]
NEW = date(2018, 5, 1)


def _target(spark, label):
    db = scratch_database(spark, label)
    table = f"{db}.t"
    old = spark.createDataFrame([(d, "old") for d in OLD], "cal_dt date, tag string")
    sinks.create_table(old, table)
    return table


def _batch(spark, empty=False):
    rows = [] if empty else [(NEW, "new"), (NEW, "new")]
    return spark.createDataFrame(rows, "cal_dt date, tag string")


def _state(spark, table):
    return sorted((r.cal_dt, r.tag) for r in spark.table(table).collect())


@pytest.mark.parametrize("empty", [False, True])
def test_replace_range_keeps_only_dates_outside(spark, empty):
    table = _target(spark, "range")
    sinks.replace_range(_batch(spark, empty), table, date(2018, 4, 30), date(2018, 5, 8))
    kept = [(date(2018, 4, 29), "old"), (date(2018, 5, 9), "old")]
    expected = sorted(kept + ([] if empty else [(NEW, "new"), (NEW, "new")]))
    assert _state(spark, table) == expected
    sinks.replace_range(_batch(spark, empty), table, date(2018, 4, 30), date(2018, 5, 8))
    assert _state(spark, table) == expected


def test_replace_range_rejects_rows_outside(spark):
    table = _target(spark, "reject")
    bad = spark.createDataFrame([(date(2018, 6, 1), "new")], "cal_dt date, tag string")
    with pytest.raises(ValueError):
        sinks.replace_range(bad, table, date(2018, 4, 30), date(2018, 5, 8))
    assert _state(spark, table) == sorted((d, "old") for d in OLD)


@pytest.mark.parametrize("empty", [False, True])
def test_replace_from_min(spark, empty):
    table = _target(spark, "from_min")
    sinks.replace_from_min(_batch(spark, empty), table)
    if empty:
        assert _state(spark, table) == sorted((d, "old") for d in OLD)
    else:
        assert _state(spark, table) == [(date(2018, 4, 29), "old"), (date(2018, 4, 30), "old"),
                                        (NEW, "new"), (NEW, "new")]


def test_replace_table_and_create_table(spark):
    table = _target(spark, "replace")
    sinks.replace_table(_batch(spark), table)
    assert _state(spark, table) == [(NEW, "new"), (NEW, "new")]
    with pytest.raises(Exception):
        sinks.create_table(_batch(spark), table)
    assert _state(spark, table) == [(NEW, "new"), (NEW, "new")]


def test_append_by_name(spark):
    table = _target(spark, "append")
    swapped = spark.createDataFrame([("extra", date(2018, 6, 1))], "tag string, cal_dt date")
    sinks.append_rows(swapped, table)
    assert (date(2018, 6, 1), "extra") in _state(spark, table)


def test_clustered_write_groups_keys_within_dates(spark):
    db = scratch_database(spark, "clustered")
    rows = [(date(2018, 1, 1 + i % 3), i % 5, i % 2, i) for i in range(200)]
    df = spark.createDataFrame(rows, "cal_dt date, publisher_id bigint, program_id bigint, v int")
    sinks.clustered_write(df, f"{db}.c")
    back = spark.table(f"{db}.c")
    assert sorted(back.collect()) == sorted(df.select(*back.columns).collect())
    files = back.select(F.input_file_name().alias("f"), "cal_dt", "publisher_id", "program_id").distinct()
    per_key = files.groupBy("cal_dt", "publisher_id", "program_id").agg(F.count("f").alias("n"))
    assert per_key.agg(F.max("n")).first()[0] == 1


def test_stage_and_scan_table(spark):
    from tooltally.sources.tables import scan_table
    df = spark.createDataFrame([(1,)], "x int")
    sinks.stage(df, "staged_rows", persist=True)
    assert scan_table(spark, "staged_rows").collect()[0].x == 1
    sinks.unstage(spark, "staged_rows")
    assert not spark.catalog.tableExists("staged_rows")


def test_cli_refresh_restates_the_window(spark, small_dir):
    from tooltally import cli
    from tooltally.plans import runs
    from tooltally.plans.daily import build_daily, read_daily
    from tooltally.sources.tables import load_sources
    db = scratch_database(spark, "cli")
    cli.main(["rebuild", "--source", small_dir, "--table", f"{db}.d", "--start", "2018-06-15",
              "--end", "2018-06-30", "--mode", "create_table"])
    cli.main(["refresh", "--source", small_dir, "--table", f"{db}.d", "--as-of", "2018-07-01"])
    got = read_daily(spark, f"{db}.d").where(F.col("cal_dt").between("2018-06-21", "2018-06-29")).collect()
    want = build_daily(load_sources(spark, small_dir), runs.DAILY).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_overwrite_dates_leaves_the_session_mode_as_it_was(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        table = _target(spark, "mode")
        sinks.overwrite_dates(_batch(spark), table)
        assert spark.conf.get(key) == "static"
        assert (date(2018, 4, 29), "old") in _state(spark, table)
    finally:
        spark.conf.set(key, before)


def test_cli_repair_restates_only_late_dates(spark, small_dir):
    from tooltally import cli
    from tooltally.config import window
    from tooltally.operators.checks import dates_needing_repair
    from tooltally.plans.daily import build_daily, read_daily
    from tooltally.sources.tables import load_sources
    src = load_sources(spark, small_dir)
    db = scratch_database(spark, "cli_repair")
    table = f"{db}.d"
    # A target whose rows are all marked, so restated dates are visible.
    marked = build_daily(src, window(date(2018, 6, 1), date(2018, 6, 20))).withColumn("tool_name", F.lit("old"))
    sinks.create_table(marked, table)
    cli.main(["repair", "--source", small_dir, "--table", table, "--since", "2018-06-01",
              "--published-before", "2018-06-21", "--loaded-from", "2018-06-22"])
    late = {r[0] for r in dates_needing_repair(src.facts(), date(2018, 6, 21), date(2018, 6, 22))
            .where(F.col("event_dt") >= "2018-06-01").select("event_dt").collect()}
    after = read_daily(spark, table)
    restated = {r[0] for r in after.where(F.col("tool_name").isNull() | (F.col("tool_name") != "old"))
                .select("cal_dt").distinct().collect()}
    assert late and restated <= late
    assert {r[0] for r in after.where(F.col("tool_name") == "old").select("cal_dt").distinct().collect()}.isdisjoint(late)


def test_parallel_overwrites_leave_other_dates(spark):
    tables = [_target(spark, f"parallel{k}") for k in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda t: sinks.overwrite_dates(_batch(spark), t), tables))
    expected = sorted([(d, "old") for d in OLD if d != NEW] + [(NEW, "new")] * 2)
    assert all(_state(spark, t) == expected for t in tables)


def test_a_large_date_is_written_by_several_tasks(spark):
    key, size = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.lit(NEW).alias("cal_dt"), F.sha2(F.col("id").cast("string"), 256).alias("tag"))
        table = f"{scratch_database(spark, 'hot')}.t"
        sinks.create_table(rows, table)
    finally:
        spark.conf.set(key, before)
    assert spark.table(table).select(F.input_file_name()).distinct().count() > 3


@pytest.mark.parametrize("devices, columns", [(3, 37), (2, 33)])
def test_cli_refreshes_a_published_layout_and_its_weeks(spark, small_dir, devices, columns):
    from tooltally import cli
    from tooltally.operators.weekly import tool_weekly
    from tooltally.plans.daily import read_daily
    from tooltally.schemas import WEEKLY_MEASURES
    from tooltally.sources.tables import load_sources
    db = scratch_database(spark, "layout")
    daily, weekly = f"{db}.d", f"{db}.w"
    cli.main(["rebuild", "--source", small_dir, "--table", daily, "--weekly", weekly, "--start", "2018-06-10", "--end", "2018-06-24",
              "--mode", "create_table", "--devices", str(devices), "--attributed-only", "--engagement-start", "2018-06-12"])
    first = read_daily(spark, daily)
    assert len(spark.table(daily).columns) == columns
    assert first.where("impr_all > 0").agg(F.min("cal_dt")).first()[0] >= date(2018, 6, 12)
    assert first.where("tool_id is null and trx_desktop + trx_mobile > 0").count() == 0
    def weeks():
        return sorted(map(str, spark.table(weekly).select(*sorted(spark.table(weekly).columns)).collect()))

    for _ in range(2):
        cli.main(["refresh", "--source", small_dir, "--table", daily, "--weekly", weekly, "--as-of", "2018-07-01"])
        stored = read_daily(spark, daily)
        assert stored.agg(F.max("cal_dt")).first()[0] == date(2018, 6, 29)
        want = tool_weekly(stored, load_sources(spark, small_dir).retail_calendar, [m for m in WEEKLY_MEASURES if m in stored.columns])
        assert weeks() == sorted(map(str, want.select(*sorted(want.columns)).collect()))

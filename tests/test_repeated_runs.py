"""Jobs over rows that keep arriving: stored clicks, stale dates and the history of versions."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tooltally.config import daily_preset, window
from tooltally.operators.consolidate import MERGED
from tooltally.operators.facts import attribute, click_lookup
from tooltally.operators.weekly import tool_weekly
from tooltally.plans.daily import build_daily, daily_fact, refresh_daily, refresh_from_click_store, repair_stale_dates
from tooltally.plans.publishing import PublishedTables
from tooltally.plans.versions import daily_versions
from tooltally.schemas import DAILY_COLUMNS, DAILY_MEASURES, GRAIN, WEEKLY_MEASURES
from tooltally.session import scratch_database
from tooltally.sources import sinks

from made_facts import START, made_sources


@pytest.fixture(scope="module")
def src(spark):
    return made_sources(spark)


def _as_of(src, run):
    """The rows loaded before 00:00 of ``run``."""
    return src.replace(**{n: df.where(F.col("load_ts") < F.lit(run).cast("timestamp_ntz")) for n, df in src.facts().items()})


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_versions_give_the_table_after_every_run(spark, src):
    runs = [START + timedelta(days=k) for k in range(4, 22)]
    versions = daily_versions(src, runs[0], runs[-1]).collect()
    assert len({(*r[:4], r.valid_from) for r in versions}) == len(versions)
    table, kept = {}, len(GRAIN)
    for run in runs:
        win = daily_preset(run)
        table = {k: v for k, v in table.items() if not win.start <= k[0] <= win.end}
        table |= {tuple(r)[:kept]: tuple(r)[kept:] for r in daily_fact(_as_of(src, run), win, MERGED).select(*GRAIN, *DAILY_MEASURES).collect()}
        told = {tuple(r)[:kept]: tuple(r)[kept + 2:] for r in versions if r.valid_from <= run and (r.valid_to is None or r.valid_to > run)}
        assert told == table, run
    ended = [r for r in versions if r.valid_to]
    assert ended and len(versions) > len(table)
    # equal measures never follow one another without a gap
    starts = {(*r[:4], r.valid_from): tuple(r)[6:] for r in versions}
    assert all(starts.get((*r[:4], r.valid_to)) != tuple(r)[6:] for r in ended)


def test_repair_restates_stale_dates_only(spark, src):
    published, cut = window(START, START + timedelta(days=15)), START + timedelta(days=17)
    table = f"{scratch_database(spark, 'stale')}.t"
    sinks.create_table(build_daily(_as_of(src, cut), published), table)
    files = {f.split("cal_dt=")[1].split("/")[0]: f for f in spark.table(table).inputFiles()}
    found = repair_stale_dates(src, table, published, cut)
    assert _rows(spark.table(table), *DAILY_COLUMNS) == _rows(build_daily(src, published), *DAILY_COLUMNS)

    late, again = Counter(), Counter()
    for df, d in zip(src.facts().values(), ("impression_dt", "click_dt", "txn_dt", "earning_dt")):
        late.update(r[d] for r in df.collect() if r.load_ts.date() >= cut and published.start <= r[d] <= published.end)
    clicks = {r.click_id for r in src.ad_clicks.collect()
              if r.load_ts.date() >= cut and published.click_start <= r.click_dt <= published.click_end}
    again.update(r.txn_dt for r in src.txn_lines.collect()
                 if r.load_ts.date() < cut and r.click_id in clicks and r.channel_id == 6 and r.publisher_id not in (None, -999)
                 and published.start <= r.txn_dt <= published.end)
    assert {r.cal_dt: (r.n_late_rows, r.n_recredited_lines) for r in found.collect()} == {d: (late[d], again[d]) for d in late | again}
    assert any(again[d] and not late[d] for d in again), "some dates are stale only through late clicks"
    now = set(spark.table(table).inputFiles())
    assert all((f in now) == (date.fromisoformat(d) not in late | again) for d, f in files.items())
    assert repair_stale_dates(src, table, published, date(2030, 1, 1)).count() == 0


@pytest.mark.parametrize("buckets", [1, 5])
def test_click_history_takes_each_row_once(spark, src, buckets):
    db = scratch_database(spark, "clicks")
    clicks, table, plain = f"{db}.clicks", f"{db}.t", f"{db}.plain"
    win = daily_preset(START + timedelta(days=14))
    columns = src.ad_clicks.columns
    sinks.append_missing(_as_of(src, win.end).ad_clicks, clicks, ["click_id"], buckets)
    first = set(spark.table(clicks).inputFiles())
    # an earlier run stopped after storing some of the new rows
    src.ad_clicks.where(F.col("load_ts") >= F.lit(win.end).cast("timestamp_ntz")).limit(7).write.format("parquet") \
        .bucketBy(buckets, "click_id").sortBy("click_id").mode("append").saveAsTable(clicks)
    for name in (table, plain):
        sinks.create_table(build_daily(_as_of(src, win.end), window(START, win.end)), name)
    refresh_daily(src, plain, win)
    states = []
    for _ in range(2):
        refresh_from_click_store(src, clicks, table, win, buckets + 1)
        assert _rows(spark.table(clicks), *columns) == _rows(src.ad_clicks, *columns)
        assert _rows(spark.table(table), *DAILY_COLUMNS) == _rows(spark.table(plain), *DAILY_COLUMNS)
        states.append(set(spark.table(clicks).inputFiles()))
    assert first < states[0] == states[1]
    assert len(states[0]) <= 3 * buckets


def test_stored_clicks_are_not_shuffled(spark, src):
    clicks = f"{scratch_database(spark, 'plan')}.clicks"
    sinks.append_missing(src.ad_clicks, clicks, ["click_id"], 16)
    lookup = click_lookup(spark.table(clicks), daily_preset(START + timedelta(days=14)))
    plan = attribute(src.txn_lines.where("click_id is not null"), lookup.hint("merge"), how="inner") \
        ._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


class Stopped(Exception):
    pass


def test_readers_see_both_tables_old_or_both_new(spark, src):
    days = [START + timedelta(days=k) for k in range(25)]
    week = [(d, d - timedelta(days=d.weekday()), d + timedelta(days=6 - d.weekday()), 2018, 1) for d in days]
    src = src.replace(retail_calendar=spark.createDataFrame(week, src.retail_calendar.schema))
    tables = PublishedTables(spark, scratch_database(spark, "publish"))
    win = daily_preset(START + timedelta(days=14))
    first = build_daily(_as_of(src, win.end), window(START, START + timedelta(days=18))).persist()
    tables.create(first, src.retail_calendar)

    def state():
        return {name: _rows(df, *sorted(df.columns)) for name, df in tables.read().items()}

    def weekly(daily):
        df = tool_weekly(daily, src.retail_calendar, WEEKLY_MEASURES)
        return _rows(df, *sorted(df.columns))

    columns = sorted(DAILY_COLUMNS)
    old = {"daily": _rows(first, *columns), "weekly": weekly(first)}
    assert state() == old
    for stop in ("start", "daily_written", "weekly_written"):
        def halt(step):
            if step == stop:
                raise Stopped
        with pytest.raises(Stopped):
            tables.refresh(src, win, halt)
        assert state() == old
    whole = first.where(~F.col("cal_dt").between(F.lit(win.start), F.lit(win.end))).unionByName(build_daily(src, win))
    new = {"daily": _rows(whole, *columns), "weekly": weekly(whole)}
    assert new["daily"] != old["daily"] and new["weekly"] != old["weekly"]
    for _ in range(2):
        tables.refresh(src, win)
        assert state() == new

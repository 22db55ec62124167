"""Daily facts and the weekly table against a plain recount in Python, on the dirtiest tables."""

from collections import defaultdict
from decimal import Decimal

import pytest

from tooltally.operators import checks, facts
from tooltally.operators.weekly import weekly_by_tool
from tooltally.plans import reports, runs
from tooltally.sources.tables import load_sources

WINDOW = runs.DAILY


@pytest.fixture(scope="module")
def sources(spark, odd_dir):
    return load_sources(spark, odd_dir)


def _table(df, *measures):
    return {(r.cal_dt, r.program_id, r.publisher_id, r.tool_id): tuple(r[m] for m in measures) for r in df.collect()}


def _or_unknown(key):
    return -999 if key is None else key


@pytest.mark.parametrize("kind", ["impression", "click"])
def test_traffic_counts(sources, kind):
    rows = sources.impressions if kind == "impression" else sources.ad_clicks
    expected = defaultdict(lambda: [0, 0])
    for r in rows.collect():
        day = r[f"{kind}_dt"]
        if day and WINDOW.start <= day <= WINDOW.end and r.reason_code == 0:
            group = expected[day, _or_unknown(r.program_id), _or_unknown(r.publisher_id), r.tool_id]
            group[0] += r.traffic_source in (1, 2, 3)
            group[1] += kind == "click" or r.impression_id is not None
    expected = {k: tuple(v) for k, v in expected.items() if kind == "click" or v[1]}
    df = facts.impression_daily(rows, WINDOW) if kind == "impression" else facts.click_daily(rows, WINDOW)
    short = "impr" if kind == "impression" else "click"
    assert expected and _table(df, f"{short}_mobile", f"{short}_all") == expected


def test_spend_by_device(sources):
    expected = defaultdict(lambda: [Decimal(0)] * 3)
    for r in sources.publisher_earnings.collect():
        if r.earning_dt and WINDOW.start <= r.earning_dt <= WINDOW.end:
            amount, group = r.amount or 0, expected[r.earning_dt, r.program_id, r.publisher_id, r.tool_id]
            group[0] += amount if r.traffic_source else 0
            group[1] += amount if r.traffic_source == 0 else 0
            group[2] += amount
    got = _table(facts.spend_daily(sources.publisher_earnings, WINDOW), "spend_mobile", "spend_desktop", "spend_all")
    assert expected and got == {k: tuple(v) for k, v in expected.items()}


def test_weekly_sums_come_from_the_daily_rows(spark, odd_dir, sources):
    weeks = {r.cal_dt: r.week_end_dt for r in sources.retail_calendar.collect()}
    daily = reports.tool_daily_labels(spark, odd_dir)
    expected = defaultdict(lambda: [0, Decimal(0)])
    for r in daily.collect():
        if r.cal_dt in weeks:
            group = expected[weeks[r.cal_dt], r.program_id, r.tool_id]
            group[0] += r.click_all or 0
            group[1] += r.gmb_desktop or 0
    got = defaultdict(lambda: [0, Decimal(0)])
    for r in weekly_by_tool(daily, sources.retail_calendar).collect():
        got[r.week_end_dt, r.program_id, r.tool_id][0] += r.click_all
        got[r.week_end_dt, r.program_id, r.tool_id][1] += r.gmb_desktop
    assert expected and got == expected


def test_tool_ids_with_a_line_break_break_the_digit_rule(spark):
    # Made-up tool ids.
    rows = spark.createDataFrame([("123",), ("123\n",), ("",), ("12a",), (None,)], "tool_id string")
    broken = rows.where(checks.validation_rules("impressions")["tool_id_format"]).collect()
    assert sorted(r.tool_id for r in broken) == ["", "123\n", "12a"]

"""Weekly reports, rollups and checks against plain recounts of rows made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tooltally import schemas as S
from tooltally.config import window
from tooltally.operators import checks, facts, weekly
from tooltally.operators.consolidate import measure_type
from tooltally.plans.daily import build_daily, daily_fact

from made_facts import START, made_sources

FIRST = date(2017, 1, 1)  # a Sunday; every year of the made-up calendar has 52 weeks
LABELS = {"program_name": "program_id", "publisher_name": "publisher_id", "tool_name": "tool_id", "category_name": "tool_id"}
DAILY = T.StructType([T.StructField(c, T.DateType() if c == "cal_dt" else measure_type(c) if c in S.DAILY_MEASURES else
                                    T.LongType() if c in ("program_id", "publisher_id") else T.StringType()) for c in S.DAILY_COLUMNS])
AUDIT = window(START, START + timedelta(days=19))


@pytest.fixture(scope="module")
def calendar(spark):
    days = [FIRST + timedelta(days=k) for k in range(728)]
    rows = [(d, FIRST + timedelta(days=k // 7 * 7), FIRST + timedelta(days=k // 7 * 7 + 6), 2017 + k // 364, k % 364 // 7 + 1)
            for k, d in enumerate(days)]
    return spark.createDataFrame(rows, S.RETAIL_CALENDAR)


@pytest.fixture(scope="module")
def rows():
    pick, out = random.Random(5), []
    for _ in range(900):
        r = {"cal_dt": FIRST + timedelta(days=pick.choice([0, 364]) + pick.randrange(70, 98)), "program_id": pick.choice([1, 1, 2, -999, None]),
             "publisher_id": pick.choice([1, 2, 3, None]), "bm": pick.choice(["coupon ", "COUPON", " Blog", None]), "sub_bm": None,
             "tool_id": pick.choice([*"12345678", None])}
        if pick.random() < 0.02:
            r["cal_dt"] = date(2019, 6, 1)  # not in the calendar
        r |= {name: f"{key} {r[key]}" if r[key] else None for name, key in LABELS.items()}
        r |= {m: pick.choice([0, 0, 1, 2, 5]) for m in S.DAILY_MEASURES}
        r |= {m: Decimal(r[m] * pick.choice([1, 1, -1])) for m in S.DAILY_MEASURES if S.is_money(m)}
        out.append(r)
    return out


@pytest.fixture(scope="module")
def daily(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in S.DAILY_COLUMNS) for r in rows], DAILY).cache()


def week_end(day):
    return day + timedelta(days=6 - (day - FIRST).days % 7) if day < FIRST + timedelta(days=728) else None


def sums(rows, key, values):
    """Totals of ``values`` by ``key``, a function each; rows without a week are left out where the key has one."""
    out = defaultdict(lambda: [0] * len(values))
    for r in rows:
        if (k := key(r)) is not None:
            out[k] = [a + v(r) for a, v in zip(out[k], values)]
    return {k: tuple(v) for k, v in out.items()}


def found(df, keys):
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}
    assert len(got) == df.count()
    return got


def measures(names):
    return [lambda r, m=m: r[m] for m in names]


def by_week(*names):
    return lambda r: (week_end(r["cal_dt"]), *(r[n] for n in names)) if week_end(r["cal_dt"]) else None


def gmb(r):
    return r["gmb_desktop"] + r["gmb_mobile"] + r["gmb_other"]


def spend(r):
    return r["spend_mobile"] + r["spend_desktop"]


def test_rollups(rows, daily, calendar):
    assert found(weekly.weekly_by_program(daily, calendar), 3) == sums(rows, by_week("program_id", "program_name"), measures(S.WEEKLY_MEASURES))
    names = ("program_id", "publisher_id", "publisher_name")
    assert found(weekly.publisher_weekly_rollup(daily, calendar), 4) == sums(rows, by_week(*names), measures(S.WEEKLY_MEASURES))
    assert found(weekly.publisher_daily_rollup(daily, S.DAILY_MEASURES), 4) == sums(
        rows, lambda r: (r["cal_dt"], *(r[n] for n in names)), measures(S.DAILY_MEASURES))
    assert found(weekly.monthly_program_bm_rollup(daily), 3) == sums(
        rows, lambda r: (r["cal_dt"].replace(day=1), r["program_id"], r["bm"] and r["bm"].strip().upper()),
        [lambda r: r["click_all"], gmb, lambda r: r["trx_desktop"] + r["trx_mobile"] + r["trx_other"], lambda r: r["spend_all"]])
    known = [r for r in rows if r["program_id"] is not None]
    assert found(weekly.tool_category_weekly(weekly.tool_weekly(daily, calendar)), 3) == sums(
        known, by_week("program_id", "category_name"), [lambda r: r["click_all"], gmb, spend])


def ratio(a, b):
    return pytest.approx(float(a) / float(b)) if b else None


def test_weekly_rankings_and_ratios(rows, daily, calendar):
    table = weekly.tool_weekly(daily, calendar).cache()
    known = [r for r in rows if r["program_id"] is not None]
    tools = sums(known, by_week("program_id", "tool_id"), [gmb, lambda r: r["click_all"], lambda r: r["impr_all"], spend,
                                                          lambda r: r["norb_desktop"] + r["norb_mobile"] + r["norb_other"],
                                                          lambda r: r["gmb_desktop"] + r["gmb_mobile"]])
    best = defaultdict(list)
    for (week, program, tool), (value, *_) in tools.items():
        if value > 0:
            best[week, program].append((-value, tool is None, tool or ""))
    expected = {(*k, n): (t or None, -v) for k, all_ in best.items() for n, (v, _, t) in enumerate(sorted(all_)[:5], 1)}
    top = found(weekly.weekly_top_tools(table, 5), 3)
    assert {k: (v[0], v[2]) for k, v in top.items()} == expected
    assert any(len(v) > 5 for v in best.values())

    assert found(weekly.tool_efficiency_weekly(table), 3) == {
        k: (ratio(clicks, seen), ratio(cost, clicks), ratio(cost, value)) for k, (value, clicks, seen, cost, *_) in tools.items()}
    assert found(weekly.tool_cost_per_new_buyer_weekly(table), 3) == {
        k: (buyers, cost, ratio(cost, buyers)) for k, (_, _, _, cost, buyers, _) in tools.items()}

    totals = sums(known, by_week("program_id"), [lambda r: r["gmb_desktop"] + r["gmb_mobile"]])
    share = {k: v[-1] / totals[k[:2]][0] if totals[k[:2]][0] else None for k, v in tools.items()}
    changes = found(weekly.weekly_share_change(weekly.weekly_shares(table)), 3)
    assert changes.keys() == share.keys()
    for (week, *key), (now, before, change) in changes.items():
        a, b = share[week, *key], share.get((week - timedelta(days=7), *key))
        near = [None if x is None else pytest.approx(float(x), abs=1e-12) for x in (a, b, None if a is None or b is None else a - b)]
        assert [now, before, change] == near
    assert any(v[1] is not None for v in changes.values())


def test_year_over_year(rows, daily, calendar):
    weeks = defaultdict(lambda: [0] * 4)
    for r in rows:
        if week_end(r["cal_dt"]):
            year, day = divmod((r["cal_dt"] - FIRST).days, 364)
            at = weeks[day // 7 + 1, r["program_id"], r["tool_id"]]
            at[1 - year] += r["click_all"]
            at[3 - year] += gmb(r)
    assert found(weekly.tool_weekly_yoy(weekly.weekly_by_tool(daily, calendar), calendar, 2018), 3) == {k: tuple(v) for k, v in weeks.items()}


def test_table_checks(rows, daily, calendar):
    def same(df, kept):
        assert Counter(map(tuple, df.collect())) == Counter(tuple(r[c] for c in S.DAILY_COLUMNS) for r in kept)
    same(checks.tool_slice(daily, "3"), [r for r in rows if r["tool_id"] == "3"])
    same(checks.null_key_rows(daily), [r for r in rows if r["tool_id"] is None or r["publisher_id"] is None])
    days = Counter(r["cal_dt"] for r in rows)
    assert found(checks.period_coverage(daily, calendar), 1) == {(d,): (week_end(d), n, min(days)) for d, n in days.items()}


@pytest.fixture(scope="module")
def src(spark):
    return made_sources(spark, seed=8, rows=400)


def credited(src, tool):
    """Affiliate lines of the audit's days, once for each click of the tool that they name."""
    clicks = Counter(r.click_id for r in src.ad_clicks.collect() if r.tool_id == tool and AUDIT.click_start <= r.click_dt <= AUDIT.click_end)
    return [r for r in src.txn_lines.collect() if r.channel_id == 6 and r.publisher_id not in (None, -999) and AUDIT.start <= r.txn_dt <= AUDIT.end
            for _ in range(clicks[r.click_id])]


def test_audit_recounts_one_tool(src):
    expected = defaultdict(lambda: [[0, 0, set(), 0] for _ in range(3)])
    for r in credited(src, "11006"):
        for at, holds in zip(expected[r.txn_dt, r.program_id, "11006"], (r.device_type == 1, r.device_type in (2, 3), True)):
            if holds:
                at[0] += (r.gmb or 0) * (r.dup_flag == 0)
                at[1] += r.igmb or 0
                at[2].add((r.txn_id, r.item_id))
                at[3] += r.buyer_type in (1, 2)
    audit = checks.conversion_audit(src.txn_lines, src.ad_clicks, AUDIT, "11006")
    assert audit.columns[3:6] == ["gmb_desktop", "gmb_mobile", "gmb_all"]
    assert found(audit, 3) == {k: tuple(len(d[f]) if f == 2 else d[f] for f in range(4) for d in v) for k, v in expected.items()}

    recount = {k[:2]: tuple(len(d[f]) if f == 2 else d[f] for f in range(4) for d in v[:2]) for k, v in expected.items()}
    zero = (0,) * 8

    def apart(published):
        pooled = sums([r.asDict() for r in published.where("tool_id = '11006'").collect()], lambda r: (r["cal_dt"], r["program_id"]),
                      measures([f"{f}_{d}" for f in checks.AUDIT_FAMILIES for d in ("desktop", "mobile")]))
        return {k: tuple(a - b for a, b in zip(recount.get(k, zero), pooled.get(k, zero))) for k in recount.keys() | pooled.keys()}

    # values agree; items that several publishers sold in one transaction count once in the audit
    published = build_daily(src.replace(business_models=src.business_models.limit(0)), AUDIT)
    once = apart(published)
    assert all(not any(v[:4]) for v in once.values())
    assert found(checks.reconcile(audit, published, "11006"), 2) == {k: v for k, v in once.items() if any(v)}
    # publisher 1 has two business models, so its published rows count twice
    published = build_daily(src, AUDIT)
    twice = apart(published)
    assert found(checks.reconcile(audit, published, "11006"), 2) == {k: v for k, v in twice.items() if any(v)}
    assert any(min(v[:4]) < 0 for v in twice.values())


def test_sources_are_reconciled_with_the_daily_table(src):
    start, end = START + timedelta(days=3), START + timedelta(days=24)
    once = src.replace(business_models=src.business_models.limit(0))
    totals = Counter()
    for r in src.impressions.collect():
        totals[r.impression_dt, "impr_all"] += r.reason_code == 0 and r.impression_id is not None
    for r in src.ad_clicks.collect():
        totals[r.click_dt, "click_all"] += r.reason_code == 0
    for r in src.publisher_earnings.collect():
        totals[r.earning_dt, "spend_all"] += r.amount or 0
    days = [start + timedelta(days=k) for k in range(22)]
    facts_ = (src.impressions, src.ad_clicks, src.publisher_earnings)
    right = found(checks.source_to_daily_reconciliation(*facts_, build_daily(once, window(start, end)), start, end), 2)
    assert right == {(d, m): (totals[d, m], totals[d, m], 0) for d in days for m in ("impr_all", "click_all", "spend_all")}
    # publisher 1 has two business models, so its rows count twice
    doubled = found(checks.source_to_daily_reconciliation(*facts_, build_daily(src, window(start, end)), start, end), 2)
    assert all(v[2] == v[1] - v[0] for v in doubled.values()) and any(v[2] > 0 for v in doubled.values())


def test_refresh_and_rebuild_are_compared(src):
    near, far = (window(START, START + timedelta(days=9), click_start=START - timedelta(days=d)) for d in (30, 400))
    tables = [{tuple(r)[:4]: r.asDict() for r in daily_fact(src, w).collect()} for w in (near, far)]
    expected = {}
    for key in tables[0].keys() | tables[1].keys():
        a, b = (t.get(key) for t in tables)
        if a != b:
            expected[key] = (a is not None, b is not None, gmb(a) if a else 0, gmb(b) if b else 0)
    assert expected and found(checks.refresh_rebuild_diff(daily_fact(src, near), daily_fact(src, far)), 4) == expected


def test_lines_of_other_clients_are_left_out(spark, src):
    lines = [r.asDict() | {"client_id": k % 3 or None, "client_id_global": k % 2 or None} for k, r in enumerate(src.txn_lines.collect())]
    mixed = spark.createDataFrame([tuple(r.values()) for r in lines], S.TXN_LINES)
    own = spark.createDataFrame([tuple(r.values()) for r in lines if r["client_id"] and r["client_id"] == r["client_id_global"]], S.TXN_LINES)
    lookup = facts.click_lookup(src.ad_clicks, AUDIT)
    local = found(facts.conversion_daily(mixed, lookup, AUDIT, local_client_only=True), 4)
    assert local and local == found(facts.conversion_daily(own, lookup, AUDIT), 4)

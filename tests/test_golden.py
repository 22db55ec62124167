from datetime import date
from decimal import Decimal

import pytest

from tooltally.config import daily_preset
from tooltally.operators.consolidate import MERGED, SPLIT, report_layout
from tooltally.operators.weekly import tool_weekly, weekly_shares
from tooltally.plans.daily import build_daily, daily_fact
from tooltally.schemas import DAILY_MEASURES

from golden import CLICKS, golden_sources

WIN = daily_preset(date(2018, 5, 10))

# Non-zero measures per (program, publisher, tool) on 2018-05-01, worked out by hand.
EXPECTED_MERGED = {
    (-999, -999, None): dict(impr_mobile=1, impr_all=1, click_all=1),
    (1, 1, "11006"): dict(impr_mobile=2, impr_all=2, click_mobile=1, click_all=1, gmb_desktop=150,
                          igmb_desktop=20, trx_desktop=2, norb_desktop=2, spend_mobile=2,
                          spend_desktop=1, spend_all=7),
    (1, 2, "11006"): dict(click_all=1, gmb_mobile=20, igmb_mobile=2, trx_mobile=1, norb_mobile=1),
    (1, 3, "11006"): dict(impr_all=1, spend_mobile=8, spend_all=8),
    (1, 4, "11006"): dict(gmb_other=30, igmb_other=3, trx_other=1, norb_other=1, spend_desktop=16,
                          spend_all=16),
    (1, 6, None): dict(gmb_mobile=40, igmb_mobile=4, trx_mobile=1),
    (None, 7, "11006"): dict(spend_desktop=32, spend_all=32),
}


def _full(measures):
    return {m: measures.get(m, 0) for m in DAILY_MEASURES}


def _rows(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(((d["program_id"], d["publisher_id"], d["tool_id"]),
                    {m: (int(d[m]) if isinstance(d[m], Decimal) and d[m] == int(d[m]) else d[m])
                     for m in DAILY_MEASURES}))
    return out


def test_window_preset():
    assert (WIN.start, WIN.end, WIN.click_start) == (date(2018, 4, 30), date(2018, 5, 8), date(2017, 4, 30))


def test_merged_daily_matches_hand_worked_rows(spark):
    rows = _rows(daily_fact(golden_sources(spark), WIN, MERGED))
    assert len(rows) == 7
    assert {k: v for k, v in rows} == {k: _full(v) for k, v in EXPECTED_MERGED.items()}


def test_split_daily_puts_spend_apart_for_es_and_ts_keys(spark):
    rows = _rows(daily_fact(golden_sources(spark), WIN, SPLIT))
    assert len(rows) == 9
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    assert len(by_key[(1, 3, "11006")]) == 2 and len(by_key[(1, 4, "11006")]) == 2
    spend_only = [v for v in by_key[(1, 3, "11006")] if v["spend_all"]]
    assert spend_only == [_full(dict(spend_mobile=8, spend_all=8))]
    for k in EXPECTED_MERGED:
        summed = {m: sum(v[m] for v in by_key[k]) for m in DAILY_MEASURES}
        assert summed == _full(EXPECTED_MERGED[k])


def test_labels_and_unknown_keys(spark):
    daily = build_daily(golden_sources(spark), WIN).collect()
    assert len(daily) == 7
    acme = [r for r in daily if r.publisher_id == 1][0]
    assert (acme.program_name, acme.publisher_name, acme.bm, acme.sub_bm, acme.tool_name, acme.category_name) == \
        ("North", "Acme", "Content", "Blog", "Link Builder", "Links")
    sentinel = [r for r in daily if r.publisher_id == -999][0]
    assert sentinel.program_name is None and sentinel.tool_name is None


def test_repeated_click_multiplies_all_but_trx(spark):
    clicks = CLICKS + [CLICKS[0]]
    rows = dict(_rows(daily_fact(golden_sources(spark, clicks=clicks), WIN)))
    acme = rows[(1, 1, "11006")]
    assert (acme["gmb_desktop"], acme["igmb_desktop"], acme["norb_desktop"], acme["trx_desktop"]) == (300, 40, 4, 2)
    assert acme["click_all"] == 2


def test_repeated_business_model_doubles_daily_row(spark):
    src = golden_sources(spark, business_models=((1, "Content", "Blog"), (1, "Content", "Blog")))
    daily = build_daily(src, WIN).collect()
    assert len(daily) == 8
    assert sum(r.spend_all for r in daily if r.publisher_id == 1) == 14


def test_weekly_table_and_shares(spark):
    src = golden_sources(spark)
    for mode in (MERGED, SPLIT):
        from tooltally.operators.consolidate import tool_daily
        daily = tool_daily(daily_fact(src, WIN, mode), src.programs, src.publishers, src.business_models,
                           src.ad_tools, src.tool_categories)
        weekly = tool_weekly(daily, src.retail_calendar)
        rows = {(r.program_id, r.tool_id): r for r in weekly.collect()}
        assert set(rows) == {(-999, None), (1, "11006"), (1, None)}
        t = rows[(1, "11006")]
        assert (t.click_all, t.impr_all, t.gmb_desktop, t.gmb_mobile, t.tot_gmb_mobile, t.spend_desktop) == \
            (2, 3, 150, 20, 60, 17)
        shares = {(r.program_id, r.tool_id): r for r in weekly_shares(weekly).collect()}
        assert shares[(1, "11006")].share_gmb_mobile == pytest.approx(1 / 3)
        assert shares[(1, "11006")].share_gmb_all == pytest.approx(170 / 210)
        assert shares[(1, "11006")].share_trx_all == pytest.approx(0.75)
        assert shares[(1, None)].share_gmb_mobile == pytest.approx(2 / 3)
        assert shares[(-999, None)].share_gmb_all is None


def test_report_layouts(spark):
    daily = build_daily(golden_sources(spark), WIN)
    wide = report_layout(daily, 3)
    narrow = report_layout(daily, 2)
    assert len(wide.columns) == 37 and len(narrow.columns) == 33
    assert "gmb_other_device" not in narrow.columns
    placeholders = [c for c in wide.columns if c.endswith("_all") and c not in
                    ("impr_all", "click_all", "spend_all")]
    assert len(placeholders) == 8
    assert all(v == 0 for r in wide.select(*placeholders).collect() for v in r)

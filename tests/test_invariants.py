from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tooltally.operators import analytics
from tooltally.operators.consolidate import MERGED, SPLIT
from tooltally.plans import reports, runs
from tooltally.plans.daily import daily_fact
from tooltally.schemas import AD_CLICKS, DAILY_MEASURES, GRAIN
from tooltally.sources.tables import load_sources


def test_split_and_merged_have_equal_totals_and_merged_is_unique(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    merged = daily_fact(src, runs.DAILY, MERGED)
    split = daily_fact(src, runs.DAILY, SPLIT)
    totals = [F.sum(m).alias(m) for m in DAILY_MEASURES]
    assert merged.agg(*totals).first() == split.agg(*totals).first()
    assert merged.count() == merged.select(*GRAIN).distinct().count()
    assert split.count() >= merged.count()


def test_shares_add_up_to_one(spark, small_dir):
    shares = reports.weekly_tool_shares(spark, small_dir)
    sums = shares.groupBy("week_end_dt", "program_id").agg(
        F.sum("share_gmb_all").alias("s"), F.count("share_gmb_all").alias("n")).where("n > 0")
    for r in sums.collect():
        assert r.s == pytest.approx(1.0)


def test_weekly_totals_equal_sum_of_tools(spark, small_dir):
    weekly = reports._tool_weekly(load_sources(spark, small_dir))
    check = weekly.groupBy("week_end_dt", "program_id").agg(
        F.sum("gmb_mobile").alias("s"), F.max("tot_gmb_mobile").alias("t"), F.min("tot_gmb_mobile").alias("u"))
    assert check.where("s <> t OR t <> u").count() == 0


def test_approx_weekly_trx_within_five_percent_of_exact(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    est = reports.approx_weekly_trx(spark, odd_dir)
    win = runs.YEAR_TO_DATE
    from tooltally.operators.facts import affiliate_lines, attribute
    lines = affiliate_lines(src.txn_lines, win.start, win.end)
    lookup = src.ad_clicks.where(F.col("click_dt").between(F.lit(win.click_start), F.lit(win.click_end)))
    credited = attribute(lines, lookup.select("click_id", "tool_id"))
    exact = (credited.join(src.retail_calendar.select(F.col("cal_dt").alias("txn_dt"), "week_end_dt"), "txn_dt")
             .groupBy("week_end_dt", "program_id", "tool_id")
             .agg(F.count_distinct("txn_id", "item_id").alias("exact")))
    keys = ["week_end_dt", "program_id", "tool_id"]
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "full")
    assert joined.where(est.est_trx.isNull() | exact.exact.isNull()).count() == 0
    assert joined.where(F.abs(est.est_trx - exact.exact) > 0.05 * exact.exact).count() == 0


def test_approx_lag_quantiles_rank_bounds(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    pairs = analytics.click_sale_pairs(src.txn_lines, src.ad_clicks, runs.YEAR_TO_DATE).collect()
    by_prog = defaultdict(list)
    for r in pairs:
        by_prog[r.program_id].append(r.lag_days)
    for r in reports.approx_lag_quantiles(spark, odd_dir).collect():
        lags = by_prog[r.program_id]
        assert r.n_pairs == len(lags)
        for q, v in ((0.5, r.p50_lag), (0.9, r.p90_lag)):
            assert v in lags
            assert sum(x < v for x in lags) <= (q + 0.01) * len(lags)
            assert sum(x <= v for x in lags) >= (q - 0.01) * len(lags)


def test_top_publishers_match_brute_force_shares(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    clicks = src.ad_clicks.where(F.col("click_dt").between("2018-01-01", "2018-12-31")
                                 & (F.col("reason_code") == 0)).select("click_dt", "publisher_id").toPandas()
    cal = src.retail_calendar.select("cal_dt", "week_end_dt").toPandas()
    joined = clicks.merge(cal, left_on="click_dt", right_on="cal_dt")
    totals = joined.groupby("week_end_dt").size()
    shares = {}
    for (week, pub), n in joined.dropna(subset=["publisher_id"]).groupby(["week_end_dt", "publisher_id"]).size().items():
        shares[(week, int(pub))] = n / totals[week]
    got = {(r.week_end_dt, r.publisher_id): r.est_share
           for r in reports.approx_top_publishers(spark, odd_dir).collect()}
    assert {k for k, v in shares.items() if v >= 0.01} <= set(got)
    assert all(shares[k] >= 0.009 and abs(v - shares[k]) <= 0.001 for k, v in got.items())
    rate = reports.invalid_traffic_rate(spark, odd_dir)
    assert rate.where((F.col("invalid_rate") < 0) | (F.col("invalid_rate") > 1)).count() == 0


def test_daily_preview_rows_come_from_the_daily_table(spark, small_dir):
    preview = reports.daily_preview(spark, small_dir).collect()
    daily = reports.tool_daily_labels(spark, small_dir).collect()
    assert len(preview) == min(10, len(daily))
    for row in preview:
        assert row in daily


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, t in edges:
        parent[find(("p", p))] = find(("t", t))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    out = {}
    for members in groups.values():
        pubs = [n[1] for n in members if n[0] == "p"]
        tools = [n for n in members if n[0] == "t"]
        for p in pubs:
            out[p] = (min(pubs), len(pubs), len(tools))
    return out


def test_components_match_union_find(spark):
    # Invented edges: two chains, a star, a repeated row, an invalid click and NULL keys.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b"), (10, "x"), (11, "x"), (12, "x"),
             (20, "y"), (7, "z")]
    day = date(2018, 3, 1)
    rows = [(i, day, datetime(2018, 3, 1, 12), None, p, t, 0, 0, datetime(2018, 3, 2))
            for i, (p, t) in enumerate(edges)]
    rows += [(99, day, datetime(2018, 3, 1, 12), None, 1, "x", 0, 9, datetime(2018, 3, 2)),
             (98, day, datetime(2018, 3, 1, 12), None, None, "a", 0, 0, datetime(2018, 3, 2)),
             (97, day, datetime(2018, 3, 1, 12), None, 5, None, 0, 0, datetime(2018, 3, 2))]
    clicks = spark.createDataFrame(rows, AD_CLICKS)
    got = {r.publisher_id: (r.component_id, r.n_publishers, r.n_tools)
           for r in analytics.publisher_tool_components(clicks, date(2018, 1, 1), date(2018, 12, 31)).collect()}
    assert got == _brute_components(set(edges))


def test_components_follow_a_chain_of_300_publishers(spark):
    # Invented edges: each publisher shares one tool with the next.
    day = date(2018, 3, 1)
    rows = [(2 * p + k, day, datetime(2018, 3, 1, 12), None, p, f"t{p + k}", 0, 0, datetime(2018, 3, 2))
            for p in range(300) for k in (0, 1)]
    got = analytics.publisher_tool_components(spark.createDataFrame(rows, AD_CLICKS), date(2018, 1, 1), date(2018, 12, 31)).collect()
    assert {(r.component_id, r.n_publishers, r.n_tools) for r in got} == {(0, 300, 301)} and len(got) == 300

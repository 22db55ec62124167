"""Streaming loads on small landed files, checked against brute force and across restarts.

All rows are invented for the tests.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tooltally.schemas import AD_CLICKS, IMPRESSIONS, TXN_LINES
from tooltally.session import scratch_database, scratch_path
from tooltally.streaming import jobs


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _ts(d, h=12):
    return datetime(d.year, d.month, d.day, h)


def test_click_counts_upsert_across_a_restart(spark):
    db = scratch_database(spark, "stream_clicks")
    landing, ckpt, table = scratch_path(spark, "land"), scratch_path(spark, "ckpt"), f"{db}.clicks"
    d1, d2 = date(2018, 3, 1), date(2018, 3, 2)
    first = [(1, d1, _ts(d1), 1, 10, "7", 1, 0, _ts(d1, 20)), (2, d1, _ts(d1), None, 10, "7", 0, 0, _ts(d1, 21)),
             (3, d2, _ts(d2), 1, 10, None, 2, 0, _ts(d2, 20)), (4, d2, _ts(d2), 1, 10, None, 2, 9, _ts(d2, 20))]
    late = [(5, d1, _ts(d1), 1, 10, "7", 3, 0, _ts(d1 + timedelta(days=30))), first[0]]
    _land(spark, first, AD_CLICKS, landing)
    jobs.click_daily_stream(spark, landing, table, ckpt).awaitTermination()
    _land(spark, late, AD_CLICKS, landing)
    jobs.click_daily_stream(spark, landing, table, ckpt).awaitTermination()
    jobs.click_daily_stream(spark, landing, table, ckpt).awaitTermination()
    got = {(r.cal_dt, r.program_id, r.tool_id): (r.click_mobile, r.click_all) for r in spark.table(table).collect()}
    assert got == {(d1, 1, "7"): (3, 3), (d1, -999, "7"): (0, 1), (d2, 1, None): (1, 1)}


def test_first_arrivals_keep_the_earliest_copy(spark):
    landing, ckpt = scratch_path(spark, "land"), scratch_path(spark, "ckpt")
    table = f"{scratch_database(spark, 'stream_first')}.t"
    d = date(2018, 3, 1)
    rows = [(1, d, 1, 1, "7", 0, 0, _ts(d, 20)), (1, d, 1, 1, "7", 1, 0, _ts(d, 20)),
            (2, d, 1, 2, "7", 0, 0, _ts(d, 21)), (None, d, 1, 2, "7", 0, 0, _ts(d, 21)),
            (None, d, 1, 2, "7", 0, 0, _ts(d, 21))]
    again = [(1, d, None, 1, "7", 0, 0, _ts(d, 23)), (2, d, 1, 2, "8", 0, 0, _ts(d, 23)),
             (3, d, 1, 3, "7", 0, 0, _ts(d, 23)), (2, d, 1, 2, "9", 0, 0, _ts(d, 1))]
    _land(spark, rows, IMPRESSIONS, landing)
    jobs.impression_first_arrivals(spark, landing, table, ckpt).awaitTermination()
    _land(spark, again, IMPRESSIONS, landing)
    jobs.impression_first_arrivals(spark, landing, table, ckpt).awaitTermination()
    got = [tuple(r) for r in jobs.first_arrivals(spark.table(table)).collect()]
    # the earliest copy of id 2 lands in the later file
    expected = sorted([rows[0], again[3], rows[3], rows[4], again[2]], key=str)
    assert sorted(got, key=str) == expected


def test_quarantine_splits_on_three_days(spark):
    landing = scratch_path(spark, "land")
    passed, late, ckpt = scratch_path(spark, "ok"), scratch_path(spark, "late"), scratch_path(spark, "ckpt")
    d = date(2018, 3, 1)
    rows = [(1, d, 1, 1, "7", 0, 0, datetime(2018, 3, 3, 23, 59)), (2, d, 1, 1, "7", 0, 0, datetime(2018, 3, 4)),
            (3, d, 1, 1, "7", 0, 0, datetime(2018, 5, 1))]
    _land(spark, rows, IMPRESSIONS, landing)
    for q in jobs.quarantine_late_rows(spark, landing, IMPRESSIONS, "impression_dt", passed, late, ckpt):
        q.awaitTermination()
    counts = jobs.arrival_counts(spark.read.schema(IMPRESSIONS).parquet(passed),
                                 spark.read.schema(IMPRESSIONS).parquet(late), "impressions", "impression_dt")
    assert [tuple(r) for r in counts.collect()] == [("impressions", d, 1, 2)]
    assert sorted(r.impression_id for r in spark.read.schema(IMPRESSIONS).parquet(late).collect()) == [2, 3]


def test_sales_credit_in_either_arrival_order(spark):
    db = scratch_database(spark, "stream_credit")
    lines_land, clicks_land = scratch_path(spark, "lines"), scratch_path(spark, "clicks")
    ckpt = scratch_path(spark, "ckpt")
    sale = date(2018, 3, 10)
    line = [(1, 1, sale, 1, 10, 100, 6, 1, 0, 1, Decimal("5.00"), Decimal("1.00"), None, 1, 1, _ts(sale, 20)),
            (2, 1, sale, 1, 10, 200, 6, 2, 0, 2, Decimal("7.00"), Decimal("2.00"), None, 1, 1, _ts(sale, 20)),
            (3, 1, sale, 1, 10, None, 6, 2, 0, 2, Decimal("9.00"), None, None, 1, 1, _ts(sale, 20))]
    old_click = sale - timedelta(days=400)
    click_first = [(100, sale, _ts(sale), 1, 10, "7", 0, 0, _ts(sale, 1)),
                   (200, old_click, _ts(old_click), 1, 10, "8", 0, 0, _ts(old_click, 1))]
    _land(spark, click_first[:1], AD_CLICKS, clicks_land)
    _land(spark, line, TXN_LINES, lines_land)

    def run():
        jobs.conversion_attribution_stream(spark, lines_land, clicks_land, f"{db}.l", f"{db}.c", f"{db}.t",
                                           ckpt).awaitTermination()
    run()
    late_click = [(200, sale - timedelta(days=3), _ts(sale), 1, 10, "9", 0, 0, _ts(sale, 22))]
    _land(spark, click_first[1:] + late_click, AD_CLICKS, clicks_land)
    run()
    got = {r.tool_id: (r.gmb_desktop, r.gmb_mobile, r.trx_mobile) for r in spark.table(f"{db}.t").collect()}
    assert got == {"7": (Decimal("5.00"), Decimal("0.00"), 0), "9": (Decimal("0.00"), Decimal("7.00"), 1),
                   None: (Decimal("0.00"), Decimal("9.00"), 1)}
    assert spark.table(f"{db}.t").where(F.col("tool_id") == "8").count() == 0

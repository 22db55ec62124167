"""Hand-worked source rows for the golden tests.

All rows are invented for the tests. With run date 2018-05-10 the daily window
is 2018-04-30 to 2018-05-08 and clicks are looked up from 2017-04-30; every
expected figure in the tests was worked out by hand from these rows.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tooltally import schemas as S
from tooltally.sources.tables import Sources

D1 = date(2018, 5, 1)


def _d(s: str | None) -> date | None:
    return date.fromisoformat(s) if s else None


def _m(v: str | None) -> Decimal | None:
    return Decimal(v) if v is not None else None


def _load(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, 20, 0, 0)


IMPRESSIONS = [  # impression_id, impression_dt, program, publisher, tool, source, reason
    (1, "2018-05-01", 1, 1, "11006", 0, 0),
    (2, "2018-05-01", 1, 1, "11006", 2, 0),
    (None, "2018-05-01", 1, 1, "11006", 1, 0),    # NULL id counts in impr_mobile only
    (4, "2018-05-01", 1, 1, "11006", 0, 9),       # invalid traffic
    (5, "2018-05-01", 1, 3, "11006", 4, 0),       # source 4 is not mobile traffic
    (6, "2018-05-01", None, None, None, 1, 0),    # sentinel keys and NULL tool
    (None, "2018-05-02", 1, 1, "11006", 1, 0),    # group without ids is dropped
    (8, "2018-05-09", 1, 1, "11006", 0, 0),       # one day after the window
]

CLICKS = [  # click_id, click_dt, program, publisher, tool, source, reason
    (100, "2018-05-01", 1, 1, "11006", 3, 0),
    (101, "2018-05-01", 1, 2, "11006", 0, 0),     # no impression for this key
    (102, "2018-05-01", 1, 4, "11006", 0, 9),     # invalid yet attributable
    (103, "2017-04-30", 1, 9, "11006", 0, 0),     # first lookback day
    (104, "2017-04-29", 1, 6, "11006", 0, 0),     # one day too old
    (105, "2018-05-01", None, None, None, 0, 0),  # meets impression 6
]

TXNS = [  # txn, item, dt, program, publisher, click, channel, device, dup, buyer, gmb, igmb
    (1, 23, "2018-05-01", 1, 1, 100, 6, 1, 0, 1, "100.00", "10.00"),
    (1, 23, "2018-05-01", 1, 1, 100, 6, 1, 1, 1, "100.00", "10.00"),   # duplicate: out of gmb only
    (12, 3, "2018-05-01", 1, 1, 100, 6, 1, 0, 3, "50.00", None),       # ids that concatenate alike
    (2, 1, "2018-05-01", 1, 1, 100, 6, None, 0, 1, "7.00", "1.00"),    # NULL device: no bucket
    (3, 1, "2018-05-01", 1, 2, 103, 6, 2, 0, 2, "20.00", "2.00"),      # year-old click
    (4, 1, "2018-05-01", 1, 4, 102, 6, 5, 0, 1, "30.00", "3.00"),      # other device
    (5, 1, "2018-05-01", 1, 6, 104, 6, 3, 0, 3, "40.00", "4.00"),      # unattributed
    (6, 1, "2018-05-01", 1, -999, 100, 6, 1, 0, 1, "9.00", "9.00"),    # sentinel publisher
    (7, 1, "2018-05-01", 1, None, 100, 6, 1, 0, 1, "9.00", "9.00"),    # NULL publisher
    (8, 1, "2018-05-01", 1, 1, 100, 5, 1, 0, 1, "9.00", "9.00"),       # wrong channel
]

EARNINGS = [  # dt, program, publisher, tool, source, amount
    ("2018-05-01", 1, 1, "11006", 0, "1.00"),
    ("2018-05-01", 1, 1, "11006", 4, "2.00"),     # source 4 is mobile spend
    ("2018-05-01", 1, 1, "11006", None, "4.00"),  # counts in spend_all only
    ("2018-05-01", 1, 3, "11006", 1, "8.00"),     # engagement and spend without a sale
    ("2018-05-01", 1, 4, "11006", 0, "16.00"),    # sale and spend without engagement
    ("2018-05-01", None, 7, "11006", 0, "32.00"),  # NULL programme
]


def golden_sources(spark: SparkSession, clicks=CLICKS, business_models=((1, "Content", "Blog"),),
                   txns=TXNS) -> Sources:
    impressions = spark.createDataFrame(
        [(i, _d(dt), p, pb, t, s, r, _load(_d(dt))) for i, dt, p, pb, t, s, r in IMPRESSIONS], S.IMPRESSIONS)
    ad_clicks = spark.createDataFrame(
        [(c, _d(dt), datetime.fromisoformat(dt + "T12:00:00"), p, pb, t, s, r, _load(_d(dt)))
         for c, dt, p, pb, t, s, r in clicks], S.AD_CLICKS)
    txn_lines = spark.createDataFrame(
        [(a, b, _d(dt), p, pb, c, ch, dv, dp, by, _m(g), _m(ig), Decimal("0.5000"), 1, 1, _load(_d(dt)))
         for a, b, dt, p, pb, c, ch, dv, dp, by, g, ig in txns], S.TXN_LINES)
    earnings = spark.createDataFrame(
        [(_d(dt), p, pb, t, s, _m(a), "CPS", _load(_d(dt))) for dt, p, pb, t, s, a in EARNINGS],
        S.PUBLISHER_EARNINGS)
    return Sources(
        impressions=impressions, ad_clicks=ad_clicks, txn_lines=txn_lines, publisher_earnings=earnings,
        publishers=spark.createDataFrame([(1, "Acme", "US", "ACTIVE", date(2010, 1, 1))], S.PUBLISHERS),
        business_models=spark.createDataFrame(list(business_models), S.BUSINESS_MODELS),
        ad_tools=spark.createDataFrame([("11006", "Link Builder", 1, date(2010, 1, 1))], S.AD_TOOLS),
        tool_categories=spark.createDataFrame([(1, "Links")], S.TOOL_CATEGORIES),
        programs=spark.createDataFrame([(1, "North", "NA", "USD", date(2010, 1, 1))], S.PROGRAMS),
        retail_calendar=spark.createDataFrame(
            [(D1, date(2018, 4, 29), date(2018, 5, 5), 2018, 18)], S.RETAIL_CALENDAR),
    )

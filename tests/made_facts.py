"""Random fact rows made up for tests of jobs that run again and again: many arrive late, repeat or change."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tooltally import schemas as S

from golden import golden_sources

START = date(2018, 5, 1)


def made_sources(spark, days: int = 20, rows: int = 250, seed: int = 1):
    """Facts of ``days`` dates from ``START``; a third of the rows arrive up to 14 days late."""
    pick = random.Random(seed)

    def loaded(d):
        late = pick.choice([0, 0, 1, pick.randint(2, 14)])
        return datetime.combine(d + timedelta(days=late), pick.choice([time(0), time(13)]))

    def some_day():
        return START + timedelta(days=pick.randrange(days))

    def keys():
        return pick.choice([1, 1, 2, None]), pick.choice([1, 2, 3, -999, None])

    def money():
        return pick.choice([None, Decimal(pick.randint(1, 5))])

    impressions, clicks, lines, earnings = [], [], [], []
    for k in range(rows):
        d, (p, b) = some_day(), keys()
        impressions.append((pick.choice([k, None]), d, p, b, pick.choice(["11006", None]), pick.randrange(3), pick.choice([0, 0, 4]), loaded(d)))
        d, (p, b) = some_day(), keys()
        # sales of the same days may name clicks that are over a year old, about to leave the lookup range
        d -= timedelta(days=pick.choice([0, 1, pick.randint(360, 376)]))
        clicks.append((k % 90, d, datetime.combine(d, time(9)), p, b, pick.choice(["11006", "7", None]), pick.randrange(3), 0, loaded(d)))
        d, (p, b) = some_day(), keys()
        lines.append((k % 40, pick.randrange(2), d, p, b, pick.choice([pick.randrange(100), None]), pick.choice([6, 6, 5]),
                      pick.choice([1, 2, 4, None]), pick.choice([0, 0, 1]), pick.choice([0, 1, None]), money(), money(), None, 1, 1, loaded(d)))
        d, (p, b) = some_day(), keys()
        earnings.append((d, p, b, pick.choice(["11006", None]), pick.choice([0, 1, None]), money(), "CPS", loaded(d)))
    repeated = [x + x[::9] for x in (impressions, clicks, lines, earnings)]
    frames = [spark.createDataFrame(x, schema) for x, schema in zip(
        repeated, (S.IMPRESSIONS, S.AD_CLICKS, S.TXN_LINES, S.PUBLISHER_EARNINGS))]
    names = ("impressions", "ad_clicks", "txn_lines", "publisher_earnings")
    return golden_sources(spark, business_models=((1, "Content", "Blog"), (1, "Coupon", None))).replace(**dict(zip(names, frames)))

"""Standard run dates and windows of the named reports."""

from __future__ import annotations

from datetime import date

from tooltally.config import (
    daily_preset, history_preset, monthly_preset, split_preset, window,
    year_to_date_preset,
)

# Run date of the scheduled reports: the daily refresh covers T-10 to T-2.
RUN_DATE = date(2018, 7, 1)
DAILY = daily_preset(RUN_DATE)                      # 2018-06-21..2018-06-29, clicks from 2017-06-21
MONTHLY = monthly_preset(RUN_DATE)                  # 2018-05-30..2018-06-29, clicks from 2017-05-30
YEAR_TO_DATE = year_to_date_preset(RUN_DATE)        # 2018-01-01..2018-06-29, clicks from 2017-01-01
SPLIT = split_preset(RUN_DATE, date(2018, 4, 21))   # sales and spend from 2018-04-21, engagement 9 days

# History rebuild run at the end of the span.
HISTORY_RUN_DATE = date(2018, 12, 31)
HISTORY = history_preset(HISTORY_RUN_DATE, date(2017, 1, 1))  # 2017-01-01..2018-12-29, clicks from 2016-01-01

# Audit of one tool over a fixed range, and a fixed repair range.
AUDIT_TOOL = "11235"
AUDIT = window(date(2018, 4, 26), date(2018, 5, 27))
SLICE = window(date(2018, 4, 10), date(2018, 5, 27))
REPAIR = window(date(2018, 4, 11), date(2018, 4, 20))

# A rebuild of the daily window whose clicks reach back to the start of the data.
DAILY_LONG_LOOKBACK = DAILY.with_click_start(date(2016, 1, 1))

# Calendar year of the weekly traffic analyses, and the whole event span.
YEAR_START, YEAR_END = date(2018, 1, 1), date(2018, 12, 31)
SPAN_START, SPAN_END = date(2017, 1, 1), date(2018, 12, 31)

# Earnings window of the traffic-code probe.
CODE_PROBE_START, CODE_PROBE_END = date(2018, 3, 16), date(2018, 7, 1)

# Dates up to the day before the daily window were published from rows loaded
# before the window's second day.
REPAIR_PUBLISHED_BEFORE, REPAIR_LOADED_FROM = date(2018, 6, 21), date(2018, 6, 22)


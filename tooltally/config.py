"""Report windows, presets and the code maps the daily measures are defined by.

Every job resolves one explicit run date (``as_of``) and derives all of its
date bounds from it, so a run that crosses midnight still loads and restates
one consistent window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

# Sentinel that impressions and clicks store for a missing programme or
# publisher, and that sales lines use for a publisher that must not be credited.
SENTINEL_ID = -999

# reason_code of valid (non-fraudulent) traffic.
VALID_REASON_CODE = 0

# traffic_source codes that count as mobile traffic for impressions and clicks.
TRAFFIC_MOBILE_SOURCES = (1, 2, 3)

# traffic_source code of desktop traffic for publisher earnings; any other
# non-NULL code counts as mobile spend.
SPEND_DESKTOP_SOURCE = 0

# device_type codes of sales lines: desktop, and the two mobile kinds. Any other
# non-NULL code is "other"; a NULL device is in no bucket.
SALES_DESKTOP_DEVICES = (1,)
SALES_MOBILE_DEVICES = (2, 3)

# channel_id of the affiliate channel on sales lines.
AFFILIATE_CHANNEL = 6

# buyer_type codes of new and reactivated buyers (NORB).
NEW_BUYER_TYPES = (1, 2)

# Days of clicks looked up before the report window to credit sales.
DEFAULT_LOOKBACK_DAYS = 365


@dataclass(frozen=True)
class ReportWindow:
    """Closed date range of a report plus the closed range of clicks it may credit.

    ``engagement_start`` lets impressions and clicks cover a shorter span than
    sales and spend (it defaults to ``start``).
    """

    start: date
    end: date
    click_start: date
    click_end: date
    engagement_start: date | None = None

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"window start {self.start} is after its end {self.end}")
        if self.click_start > self.click_end:
            raise ValueError("click lookup start is after its end")

    @property
    def engagement_from(self) -> date:
        return self.engagement_start or self.start

    def dates(self) -> list[date]:
        """Every date of the window; its length is bounded by the window, not the data."""
        n = (self.end - self.start).days
        return [self.start + timedelta(days=i) for i in range(n + 1)]

    def with_click_start(self, click_start: date) -> "ReportWindow":
        return replace(self, click_start=click_start)


def window(start: date, end: date, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
           click_start: date | None = None) -> ReportWindow:
    """A window whose clicks reach ``lookback_days`` before its start."""
    return ReportWindow(start, end, click_start or start - timedelta(days=lookback_days), end)


def relative_window(as_of: date, back_days: int, lag_days: int = 2,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> ReportWindow:
    """``as_of - back_days`` to ``as_of - lag_days``; clicks from ``lookback_days`` earlier."""
    return window(as_of - timedelta(days=back_days), as_of - timedelta(days=lag_days), lookback_days)


def daily_preset(as_of: date) -> ReportWindow:
    """Scheduled daily refresh: T-10 to T-2, clicks from T-375."""
    return relative_window(as_of, 10)


def monthly_preset(as_of: date) -> ReportWindow:
    """Monthly refresh: T-32 to T-2, clicks from T-397."""
    return relative_window(as_of, 32)


def year_to_date_preset(as_of: date) -> ReportWindow:
    """1 January of T-2's year to T-2, clicks from one year before that."""
    end = as_of - timedelta(days=2)
    start = date(end.year, 1, 1)
    return ReportWindow(start, end, date(start.year - 1, 1, 1), end)


def history_preset(as_of: date, first_day: date) -> ReportWindow:
    """Everything from ``first_day`` to T-2, clicks from one calendar year earlier."""
    end = as_of - timedelta(days=2)
    return ReportWindow(first_day, end, first_day.replace(year=first_day.year - 1), end)


def split_preset(as_of: date, sales_start: date, engagement_days: int = 10) -> ReportWindow:
    """Engagement over the last nine days, sales and spend from a fixed earlier date."""
    end = as_of - timedelta(days=2)
    return ReportWindow(sales_start, end, sales_start - timedelta(days=DEFAULT_LOOKBACK_DAYS), end,
                        engagement_start=as_of - timedelta(days=engagement_days))

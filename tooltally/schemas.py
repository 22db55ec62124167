"""Declared schemas of the source tables and the column layouts of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IMPRESSIONS = _struct(
    ("impression_id", _L), ("impression_dt", _D), ("program_id", _L), ("publisher_id", _L),
    ("tool_id", _S), ("traffic_source", _I), ("reason_code", _I), ("load_ts", _TS))

AD_CLICKS = _struct(
    ("click_id", _L), ("click_dt", _D), ("click_ts", _TS), ("program_id", _L), ("publisher_id", _L),
    ("tool_id", _S), ("traffic_source", _I), ("reason_code", _I), ("load_ts", _TS))

TXN_LINES = _struct(
    ("txn_id", _L), ("item_id", _L), ("txn_dt", _D), ("program_id", _L), ("publisher_id", _L),
    ("click_id", _L), ("channel_id", _I), ("device_type", _I), ("dup_flag", _I), ("buyer_type", _I),
    ("gmb", MONEY), ("igmb", MONEY), ("incr_factor", T.DecimalType(9, 4)), ("client_id", _L),
    ("client_id_global", _L), ("load_ts", _TS))

PUBLISHER_EARNINGS = _struct(
    ("earning_dt", _D), ("program_id", _L), ("publisher_id", _L), ("tool_id", _S),
    ("traffic_source", _I), ("amount", MONEY), ("earning_type", _S), ("load_ts", _TS))

PUBLISHERS = _struct(
    ("publisher_id", _L), ("publisher_name", _S), ("country_code", _S), ("status", _S),
    ("signup_dt", _D))

BUSINESS_MODELS = _struct(("publisher_id", _L), ("bm", _S), ("sub_bm", _S))

AD_TOOLS = _struct(("tool_id", _S), ("tool_name", _S), ("category_id", _I), ("created_dt", _D))

TOOL_CATEGORIES = _struct(("category_id", _I), ("category_name", _S))

PROGRAMS = _struct(
    ("program_id", _L), ("program_name", _S), ("region", _S), ("currency_code", _S),
    ("launch_dt", _D))

RETAIL_CALENDAR = _struct(
    ("cal_dt", _D), ("week_beg_dt", _D), ("week_end_dt", _D), ("retail_year", _I),
    ("retail_week", _I))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "impressions": IMPRESSIONS,
    "ad_clicks": AD_CLICKS,
    "txn_lines": TXN_LINES,
    "publisher_earnings": PUBLISHER_EARNINGS,
    "publishers": PUBLISHERS,
    "business_models": BUSINESS_MODELS,
    "ad_tools": AD_TOOLS,
    "tool_categories": TOOL_CATEGORIES,
    "programs": PROGRAMS,
    "retail_calendar": RETAIL_CALENDAR,
}

# Event date column of each fact table.
EVENT_DATE = {
    "impressions": "impression_dt",
    "ad_clicks": "click_dt",
    "txn_lines": "txn_dt",
    "publisher_earnings": "earning_dt",
}

# Grain of every daily fact.
GRAIN = ("cal_dt", "program_id", "publisher_id", "tool_id")

ENGAGEMENT_MEASURES = ("impr_mobile", "impr_all", "click_mobile", "click_all")
SPEND_MEASURES = ("spend_mobile", "spend_desktop", "spend_all")
SALES_FAMILIES = ("gmb", "igmb", "trx", "norb")
SALES_DEVICES = ("desktop", "mobile", "other")
CONVERSION_MEASURES = tuple(f"{f}_{d}" for f in SALES_FAMILIES for d in SALES_DEVICES)
MONEY_FAMILIES = ("gmb", "igmb")

# The 19 measures of the daily table, in published order.
DAILY_MEASURES = ENGAGEMENT_MEASURES + SPEND_MEASURES + CONVERSION_MEASURES

# The 18 measures carried into the weekly table (all but spend_all).
WEEKLY_MEASURES = tuple(m for m in DAILY_MEASURES if m != "spend_all")

LABEL_COLUMNS = ("program_name", "publisher_name", "bm", "sub_bm", "tool_name", "category_name")

# Keys and labels of the published daily table, in published order.
DAILY_KEYS = ("cal_dt", "program_id", "program_name", "publisher_id", "publisher_name", "bm",
              "sub_bm", "tool_id", "tool_name", "category_name")
DAILY_COLUMNS = DAILY_KEYS + DAILY_MEASURES

WEEKLY_KEYS = ("week_end_dt", "program_id", "program_name", "tool_id", "tool_name", "category_name")


def is_money(measure: str) -> bool:
    return measure.startswith("spend_") or measure.split("_")[0] in MONEY_FAMILIES

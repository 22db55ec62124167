"""Each report against its DuckDB reference SQL, on the smallest and the dirtiest tables."""

import math
from pathlib import Path

import duckdb
import pytest

from tooltally.plans import reports

SQL_DIR = Path(reports.__file__).parent
SOURCE_TABLES = ("impressions", "ad_clicks", "txn_lines", "publisher_earnings", "publishers",
                 "business_models", "ad_tools", "tool_categories", "programs", "retail_calendar")
REPORTS = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(base):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return _duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


def _compare(spark, con, base, name):
    df = getattr(reports, name)(spark, base)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    assert [c for c in df.columns] == list(rel.columns)
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_sort_key)
    assert got == expected


def test_every_sql_names_a_report():
    assert REPORTS and all(callable(getattr(reports, n, None)) for n in REPORTS)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, duck_odd, odd_dir, name):
    _compare(spark, duck_odd, odd_dir, name)


@pytest.mark.parametrize("name", ["sale_attribution", "publisher_tool_components", "click_to_sale_lag",
                                  "spend_anomaly_flags"])
def test_report_matches_sql_on_small_tables(spark, duck_small, small_dir, name):
    _compare(spark, duck_small, small_dir, name)

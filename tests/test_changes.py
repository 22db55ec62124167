"""The daily table kept up to date from new rows, copies compared by checksums, counts of any span, two-key layout."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tooltally.config import window
from tooltally.operators import copies, periods
from tooltally.operators.facts import affiliate_lines, attribute, click_lookup
from tooltally.plans import changes
from tooltally.plans.daily import daily_fact
from tooltally.schemas import DAILY_MEASURES, EVENT_DATE, GRAIN
from tooltally.session import scratch_database
from tooltally.sources import sinks

from made_facts import START, made_sources

WINDOW = window(START, START + timedelta(days=15))


@pytest.fixture(scope="module")
def src(spark):
    return made_sources(spark, seed=3)


def _table(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.select(*GRAIN, *DAILY_MEASURES).collect()}


def _whole(src, until):
    return _table(daily_fact(changes.loaded(src, None, until), WINDOW))


def test_updates_equal_a_recompute(spark, src):
    table = f"{scratch_database(spark, 'counted')}.t"
    first = START + timedelta(days=6)
    changes.create_counted(src, table, WINDOW, first)
    before, kinds = _whole(src, first), Counter()
    assert _table(changes.read_counted(spark, table)) == before
    for day in (first + timedelta(days=1), first + timedelta(days=8), first + timedelta(days=30)):
        told = changes.update_counted(src, table, WINDOW, day).collect()
        now = _whole(src, day)
        assert _table(changes.read_counted(spark, table)) == now
        zero = (0,) * len(DAILY_MEASURES)
        expected = {k: ("insert" if k not in before else "delete" if k not in now else "update",
                        *(a - b for a, b in zip(now.get(k, zero), before.get(k, zero))))
                    for k in before.keys() | now.keys() if before.get(k) != now.get(k)}
        assert {tuple(r)[:4]: tuple(r)[4:] for r in told} == expected
        kinds.update(r.change for r in told)
        before = now
    assert min(kinds[k] for k in ("insert", "update", "delete")) > 0


def test_a_stopped_update_is_completed(spark, src, monkeypatch):
    table = f"{scratch_database(spark, 'stopped')}.t"
    first, second, third = (START + timedelta(days=k) for k in (6, 9, 12))
    changes.create_counted(src, table, WINDOW, first)
    replace = sinks.replace_dates

    def half(df, name, dates):
        replace(df.where(F.col("cal_dt").isin(dates[::2])), name, dates[::2])
        raise RuntimeError("stopped")
    monkeypatch.setattr(sinks, "replace_dates", half)
    with pytest.raises(RuntimeError):
        changes.update_counted(src, table, WINDOW, second)
    monkeypatch.undo()
    changes.update_counted(src, table, WINDOW, third)
    assert _table(changes.read_counted(spark, table)) == _whole(src, third)
    files = set(spark.table(table).inputFiles())
    changes.update_counted(src, table, WINDOW, third)
    assert set(spark.table(table).inputFiles()) == files
    with pytest.raises(ValueError):
        changes.update_counted(src, table, WINDOW, second)
    with pytest.raises(ValueError):
        changes.update_counted(src, table, window(START, START + timedelta(days=3)), third)


def test_copies_are_compared_row_by_row_only_where_they_differ(spark, src):
    db = scratch_database(spark, "copies")
    for name, df in src.facts().items():
        day = EVENT_DATE[name]
        rows = [tuple(r) for r in df.collect()]
        assert not copies.compare_copy(df, df, day, f"{db}.none_{name}").count()
        # a row less, one twice more, and one with its null and its value exchanged
        at = df.columns.index("program_id")
        odd = next(r for r in rows if r[at] is None and r[at + 1] is not None)
        other = list(rows[1:])
        other += [rows[5]] * 2
        other.remove(odd)
        other.append((*odd[:at], odd[at + 1], None, *odd[at + 2:]))
        copy = spark.createDataFrame(other, df.schema)
        missing, extra = Counter(rows) - Counter(other), Counter(other) - Counter(rows)
        where = df.columns.index(day)
        found = {r.event_dt: r for r in copies.compare_copy(df, copy, day, f"{db}.{name}").collect()}
        assert found.keys() == {r[where] for r in missing | extra}
        for d, r in found.items():
            assert r.n_missing == sum(n for k, n in missing.items() if k[where] == d)
            assert r.n_extra == sum(n for k, n in extra.items() if k[where] == d)
            assert r.n_source - r.n_missing + r.n_extra == r.n_copy
            assert r.n_source == sum(k[where] == d for k in rows)
        mended = copies.mended_dates(copy, spark.table(f"{db}.{name}"), day).collect()
        assert Counter(map(tuple, mended)) == Counter(r for r in rows if r[where] in found)


def test_equal_dates_are_not_read_again(src):
    rows = copies.differing_rows(src.ad_clicks, src.ad_clicks.limit(0), "click_dt", [START])
    assert {r.click_dt for r in rows.select("click_dt").distinct().collect()} == {START}


def test_span_counts_come_from_stored_days(spark, src):
    table = f"{scratch_database(spark, 'spans')}.t"
    # sales of five months, made from those of one
    lines = src.txn_lines.withColumn("txn_dt", F.expr("add_months(txn_dt, cast(txn_id % 5 as int))"))
    half, end = date(2018, 7, 10), date(2018, 10, 31)
    periods.store_sketches(periods.daily_sketches(lines, src.ad_clicks, window(START, half, click_start=date(2017, 1, 1))), table)
    files = set(spark.table(table).inputFiles())
    later = window(half + timedelta(days=1), end, click_start=date(2017, 1, 1))
    periods.store_sketches(periods.daily_sketches(lines, src.ad_clicks, later), table)
    assert files < set(spark.table(table).inputFiles())

    exact = defaultdict(lambda: (set(), set()))
    credited = attribute(affiliate_lines(lines, START, end), click_lookup(src.ad_clicks, window(START, half, click_start=date(2017, 1, 1))))
    rows = credited.select("txn_dt", "program_id", "tool_id", "txn_id", "item_id", "publisher_id").collect()
    late = attribute(affiliate_lines(lines, half + timedelta(days=1), end), click_lookup(src.ad_clicks, later))
    rows = [r for r in rows if r.txn_dt <= half] + late.select(*credited.select("txn_dt", "program_id", "tool_id", "txn_id", "item_id", "publisher_id").columns).collect()
    for r in rows:
        for a in range(5, r.txn_dt.month + 1):
            for b in range(r.txn_dt.month, max(x.txn_dt.month for x in rows) + 1):
                trx, publishers = exact[date(2018, a, 1), date(2018, b, 1), r.program_id, r.tool_id]
                trx.add((r.txn_id, r.item_id))
                publishers.add(r.publisher_id)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in periods.span_counts(spark, table).collect()}
    assert found.keys() == exact.keys()
    for key, (trx, publishers) in exact.items():
        assert found[key] == pytest.approx((len(trx), len(publishers)), rel=0.02)


def _groups_read(spark, table, column, value):
    """Row groups whose statistics admit the value."""
    read = 0
    for file in spark.table(table).inputFiles():
        meta = pq.ParquetFile(unquote(urlparse(file).path)).metadata
        at = [meta.schema.column(k).name for k in range(meta.num_columns)].index(column)
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(at).statistics
            read += not stats.has_min_max or stats.min <= value <= stats.max
    return read


def test_either_key_alone_reads_few_files(spark):
    db = scratch_database(spark, "layout")
    rows = spark.range(40_000).selectExpr("cast(pmod(hash(id), 400) as bigint) publisher_id", "pmod(hash(id, 1), 24) program_id", "id")
    rows = rows.union(spark.sql("select null, null, -1L")).union(spark.sql("select 7L, 3, id from range(15000)"))
    sinks.interleaved_write(rows, f"{db}.t", rows_per_file=500)
    assert Counter(map(tuple, spark.table(f"{db}.t").collect())) == Counter(map(tuple, rows.collect()))
    files = len(spark.table(f"{db}.t").inputFiles())
    assert files > 100
    assert _groups_read(spark, f"{db}.t", "publisher_id", 250) < files / 4
    assert _groups_read(spark, f"{db}.t", "program_id", 17) < files / 4
    sinks.interleaved_write(rows.limit(0), f"{db}.empty")
    assert not spark.table(f"{db}.empty").count()

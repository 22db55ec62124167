"""Find where a copy of a table differs from its original, reading closely only what differs.

Checksums are taken per date, then per block of rows on the dates that differ; only blocks whose
checksums differ are compared row by row. Rows need no key: whole rows are compared, and repeated
rows count as often as they occur.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.sources import sinks

#: Parts that a differing date is split into.
BLOCKS = 256


def _signed(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows of both sides with a hash of the whole row; ``side`` is 1 for the source and -1 for the copy."""
    columns = source.columns
    # a hash skips nulls, so which columns are null goes in too
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return source.select("*", F.lit(1).alias("side"), row.alias("row_hash")).union(
        copy.select(*columns, F.lit(-1).alias("side"), row.alias("row_hash")))


def _differs() -> Column:
    total = F.sum(F.col("row_hash").cast("decimal(20,0)") * F.col("side"))
    return (total != 0) | (F.sum("side") != 0)


def _dated(date_col: str, dates: list[date | None]) -> Column:
    found = F.col(date_col).isin([d for d in dates if d is not None])
    return found | F.col(date_col).isNull() if None in dates else found


def differing_dates(source: DataFrame, copy: DataFrame, date_col: str) -> DataFrame:
    """Dates whose rows differ: ``event_dt``, ``n_source`` and ``n_copy``. Reads every row once."""
    return _signed(source, copy).groupBy(F.col(date_col).alias("event_dt")).agg(
        F.count_if(F.col("side") == 1).alias("n_source"), F.count_if(F.col("side") == -1).alias("n_copy"),
        _differs().alias("differs")).where("differs").drop("differs")


def differing_rows(source: DataFrame, copy: DataFrame, date_col: str, dates: list[date | None], blocks: int = BLOCKS) -> DataFrame:
    """Rows of ``dates`` that one side holds more often: ``n`` times more in the source, or if negative in the copy."""
    wanted = _dated(date_col, dates)
    rows = _signed(source.where(wanted), copy.where(wanted)).withColumn("block", F.pmod("row_hash", F.lit(blocks)))
    suspect = rows.groupBy(F.col(date_col).alias("_date"), F.col("block").alias("_block")).agg(_differs().alias("differs")).where("differs")
    near = rows.join(suspect, F.col(date_col).eqNullSafe(F.col("_date")) & (F.col("block") == F.col("_block")), "left_semi")
    return near.groupBy(*source.columns).agg(F.sum("side").alias("n")).where("n <> 0")


def compare_copy(source: DataFrame, copy: DataFrame, date_col: str, differences: str, blocks: int = BLOCKS) -> DataFrame:
    """Dates on which ``copy`` lacks rows of ``source`` or holds others; a faultless copy gives none.

    The differing rows are stored as table ``differences``, each with ``n`` as in
    ``differing_rows``; ``mended_dates`` repairs the copy from them.
    """
    found = differing_dates(source, copy, date_col).collect()  # one row per date at most
    rows = differing_rows(source, copy, date_col, [r.event_dt for r in found], blocks)
    sinks.replace_table(rows, differences, partition_by=())
    spark = source.sparkSession
    counts = spark.createDataFrame(found, "event_dt date, n_source long, n_copy long")
    wrong = spark.table(differences).groupBy(F.col(date_col).alias("_date")).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_extra"))
    return counts.join(wrong, F.col("event_dt").eqNullSafe(F.col("_date"))).drop("_date")


def mended_dates(copy: DataFrame, differences: DataFrame, date_col: str) -> DataFrame:
    """The right rows of the dates on which the copy differs, to put in place of what it holds."""
    days = differences.select(F.col(date_col).alias("_date")).distinct()
    rows = copy.join(days, F.col(date_col).eqNullSafe(F.col("_date")), "left_semi").withColumn("n", F.lit(-1).cast("long"))
    right = rows.groupBy(*copy.columns).agg((-F.sum("n")).alias("n")).union(differences.select(*copy.columns, "n"))
    counted = right.groupBy(*copy.columns).agg(F.sum("n").alias("n")).where("n > 0")
    return counted.withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n")

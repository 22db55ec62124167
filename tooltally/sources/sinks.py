"""Writing result tables: create, replace, append, replace a date range, clustered layout.

Targets are catalog tables partitioned by date (one folder per day), so a date
range is replaced by overwriting exactly the dates a batch holds (dynamic
partition overwrite) and then dropping the range's dates that received no rows.
The order is deliberate: new rows are written before anything is removed, so a
run that stops part way leaves every date either old or new, never missing,
and rerunning the same batch converges to the same table. The replacement is
not atomic across dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows per output file, so a hot date does not produce one huge file.
MAX_RECORDS_PER_FILE = 5_000_000

# Held while the session's partition overwrite mode is switched for one write.
_overwrite_mode = Lock()


def stage(df: DataFrame, name: str, persist: bool = False) -> DataFrame:
    """Name an intermediate result for the session, optionally keeping it cached."""
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.createOrReplaceTempView(name)
    return df


def unstage(spark: SparkSession, name: str) -> None:
    """Drop a staged name (and its cache) before a rerun."""
    if spark.catalog.tableExists(name):
        spark.catalog.uncacheTable(name)
    spark.catalog.dropTempView(name)


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring each partition value's rows together before a partitioned write.

    Small dates become one file each instead of one per upstream task; adaptive
    execution splits a date that is too large for one task over several.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _writer(df: DataFrame, partition_by: Sequence[str]):
    w = by_partition(df, partition_by).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format("parquet")


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def create_table(df: DataFrame, table: str, partition_by: Sequence[str] = ("cal_dt",)) -> None:
    """Create a permanent table from a query; fail, writing nothing, if it exists."""
    _writer(df, partition_by).mode("errorifexists").saveAsTable(table)


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = ("cal_dt",)) -> None:
    """Drop the table if it exists and create it again from the query."""
    _writer(df, partition_by).mode("overwrite").saveAsTable(table)


def _table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Select ``df``'s columns by name in the target's stored order."""
    target_cols = spark.table(table).columns
    missing = set(target_cols) - set(df.columns)
    if missing:
        raise ValueError(f"batch lacks target columns {sorted(missing)}")
    return df.select(*target_cols)


def append_rows(df: DataFrame, table: str) -> None:
    """``INSERT INTO`` by column name."""
    spark = df.sparkSession
    ordered = by_partition(_table_order(spark, df, table), _partition_columns(spark, table))
    ordered.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).insertInto(table, overwrite=False)


def overwrite_dates(df: DataFrame, table: str) -> None:
    """Replace, in full, every date partition the batch holds; other dates stay.

    ``insertInto`` ignores a per-write overwrite mode, so the session's mode is
    switched to dynamic for this write only and restored afterwards. Writes from
    several threads take turns: none can restore the mode under another.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    ordered = by_partition(_table_order(spark, df, table), _partition_columns(spark, table))
    with _overwrite_mode:
        previous = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            ordered.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).insertInto(table, overwrite=True)
        finally:
            spark.conf.set(key, previous)


def table_dates(spark: SparkSession, table: str, date_col: str = "cal_dt") -> list[date | None]:
    """Dates the table holds, read from its partition list (metadata only)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(p.split("=", 1) for p in row[0].split("/"))
        value = spec[date_col]
        out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value))
    return out


def drop_dates(spark: SparkSession, table: str, dates: Sequence[date], date_col: str = "cal_dt") -> None:
    """Remove the given date partitions of a managed table; absent dates are ignored."""
    if not dates:
        return
    specs = ", ".join(f"PARTITION ({date_col} = '{d.isoformat()}')" for d in sorted(set(dates)))
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _batch_dates(batch: DataFrame, date_col: str) -> list[date | None]:
    # One row per distinct date: bounded by the length of the batch's window.
    return [r[0] for r in batch.select(date_col).distinct().collect()]


def replace_range(df: DataFrame, table: str, start: date, end: date, date_col: str = "cal_dt") -> list[date]:
    """Restate the closed range ``start``..``end``: after the call the table's rows
    in that range are exactly the batch's, dates without new rows end empty, and
    dates outside the range are untouched. Returns the dates that were emptied.

    A batch row outside the range is an error and nothing is written.
    """
    spark = df.sparkSession
    batch = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = _batch_dates(batch, date_col)
        outside = [d for d in dates if d is None or d < start or d > end]
        if outside:
            raise ValueError(f"batch holds dates outside {start}..{end}: {sorted(map(str, outside))[:5]}")
        if dates:
            overwrite_dates(batch, table)
        present = set(dates)
        stale = [d for d in table_dates(spark, table, date_col)
                 if d is not None and start <= d <= end and d not in present]
        drop_dates(spark, table, stale, date_col)
        return stale
    finally:
        batch.unpersist()


def replace_dates(df: DataFrame, table: str, dates: Sequence[date], date_col: str = "cal_dt") -> list[date]:
    """Make the table's rows on ``dates`` exactly the batch's; dates of the list
    without batch rows end empty, other dates are untouched. A batch row dated
    outside the list is an error and nothing is written. Returns the emptied dates."""
    spark = df.sparkSession
    wanted = set(dates)
    batch = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = set(_batch_dates(batch, date_col))
        if present - wanted:
            raise ValueError(f"batch holds dates outside the list: {sorted(map(str, present - wanted))[:5]}")
        if present:
            overwrite_dates(batch, table)
        stale = sorted(wanted - present)
        drop_dates(spark, table, stale, date_col)
        return stale
    finally:
        batch.unpersist()


def replace_from_min(df: DataFrame, table: str, date_col: str = "cal_dt") -> list[date]:
    """Delete every date from the batch's first date on (later dates included),
    then append the batch. An empty batch deletes nothing. Returns the dropped dates."""
    spark = df.sparkSession
    batch = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = [d for d in _batch_dates(batch, date_col)]
        if not dates:
            return []
        if None in dates:
            raise ValueError("batch holds rows without a date")
        first = min(dates)
        overwrite_dates(batch, table)
        present = set(dates)
        stale = [d for d in table_dates(spark, table, date_col)
                 if d is not None and d >= first and d not in present]
        drop_dates(spark, table, stale, date_col)
        return stale
    finally:
        batch.unpersist()


def clustered_write(df: DataFrame, table: str, date_col: str = "cal_dt",
                    cluster_keys: Sequence[str] = ("publisher_id", "program_id"),
                    mode: str = "overwrite") -> None:
    """Store rows by date, and within a date keep each cluster key's rows together.

    Range partitioning on (date, keys) sends all rows of one (date, key) to one
    task while splitting large dates over several tasks; sorting within each task
    then lays a key's rows out contiguously inside the date's files.
    """
    keys = [date_col, *cluster_keys]
    laid = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys]) \
        .sortWithinPartitions(*keys)
    laid.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(date_col) \
        .format("parquet").mode(mode).saveAsTable(table)


def _rank(key: Column, bounds: Sequence, low: int = 0) -> Column:
    """How many of the sorted ``bounds`` the key reaches, by halving; NULL reaches all."""
    if not bounds:
        return F.lit(low)
    middle = len(bounds) // 2
    return F.when(key < F.lit(bounds[middle]), _rank(key, bounds[:middle], low)) \
        .otherwise(_rank(key, bounds[middle + 1:], low + middle + 1))


def interleaved_write(df: DataFrame, table: str, keys: Sequence[str] = ("publisher_id", "program_id"), bits: int = 6,
                      rows_per_file: int = 1_000_000, mode: str = "overwrite") -> None:
    """Store rows so that a filter on any one of ``keys`` reads few files.

    Each key is ranked among its quantiles, 2**``bits`` steps, and rows are laid out by the
    interleaved bits of the ranks (Z-order). A file then spans a small range of every key, which its
    statistics tell the reader. Keys should be few: each further one widens the ranges of the others.
    """
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps = 1 << bits
        points = [k / steps for k in range(1, steps)]
        found = rows.agg(*[F.percentile_approx(k, points, 10 * steps).alias(k) for k in keys]).first()
        place = F.lit(0)
        for n, key in enumerate(keys):
            bounds = sorted(set(found[key] or []))
            # few distinct values spread over all steps, so that their highest bits tell them apart
            rank = F.floor(_rank(F.col(key), bounds) * steps / (len(bounds) + 1)).cast("int")
            for bit in range(bits):
                place = place.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(keys) + len(keys) - 1 - n))
        laid = rows.withColumn("_place", place).repartitionByRange("_place", *keys).sortWithinPartitions("_place", *keys).drop("_place")
        laid.write.option("maxRecordsPerFile", rows_per_file).format("parquet").mode(mode).saveAsTable(table)
    finally:
        rows.unpersist()


def bucketed_write(df: DataFrame, table: str, keys: Sequence[str], buckets: int,
                   partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Store rows hash-bucketed (and sorted) by ``keys``, optionally by date folders too.

    A join on ``keys`` against such a table needs no shuffle of its side: for the
    sales-to-click attribution this keeps a year of clicks in place while only the
    window's sales lines are shuffled into the same buckets. New dates are added
    with ``mode="append"`` using the same bucket count.
    """
    w = df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.mode(mode).saveAsTable(table)


def _stored_buckets(spark: SparkSession, table: str) -> int:
    found = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    return int(found["data_type"])


def append_missing(df: DataFrame, table: str, keys: Sequence[str], buckets: int, loaded_col: str = "load_ts") -> None:
    """Append to a bucketed table the rows of ``df`` that it doesn't hold yet, repeats included.

    Afterwards the table holds every row as often as ``df`` does; what it held before stays in
    its files. ``df`` must only ever gain rows. Row counts per load day, which read one column,
    tell the days that gained some; only these are compared, as whole rows. So a rerun appends
    nothing, and one that stopped part way appends the rest. The first call creates the table
    with ``buckets`` buckets; later calls keep its number. Every call adds at most one file for
    each bucket and ``MAX_RECORDS_PER_FILE`` rows.
    """
    spark = df.sparkSession
    new = df
    if spark.catalog.tableExists(table):
        buckets = _stored_buckets(spark, table)
        stored = spark.table(table).select(*df.columns)
        day = F.to_date(loaded_col)
        counts = df.groupBy(day.alias("day")).agg(F.count("*").alias("n")).unionByName(
            stored.groupBy(day.alias("day")).agg((-F.count("*")).alias("n")))
        # One row per day that gained rows: bounded by the length of the history.
        grown = [r.day for r in counts.groupBy("day").agg(F.sum("n").alias("n")).where("n > 0").collect()]
        if not grown:
            return
        wanted = day.isin([d for d in grown if d is not None])
        if None in grown:
            wanted = wanted | day.isNull()
        else:  # the range reaches the scans
            wanted = wanted & (F.col(loaded_col) >= F.lit(min(grown)).cast("timestamp_ntz"))
        new = df.where(wanted).exceptAll(stored.where(wanted))
    new.repartition(buckets, *keys).write.format("parquet").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE) \
        .bucketBy(buckets, *keys).sortBy(*keys).mode("append").saveAsTable(table)

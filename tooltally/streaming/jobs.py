"""Structured Streaming loads of the fact tables as their rows land.

Every job reads Parquet files from a landing folder, keeps its progress in a
checkpoint folder (so a restart processes no file twice) and writes its result
idempotently, so a micro-batch replayed after a failure leaves the same result:

* running counts and sums per grain key live in the state store of a streaming
  aggregation; each micro-batch upserts the keys it changed into the target's
  date partitions (rewriting those dates from the target's other keys plus the
  new values, with lineage cut by a reliable checkpoint before the overwrite);
* first-arrival de-duplication keeps each id's earliest copy in the state store and
  stores what a micro-batch changed under its id;
* the quarantine split goes to file sinks, whose commit log makes them exactly-once;
* sales credit keeps both inputs in tables overwritten per micro-batch id and
  recomputes the sale dates a micro-batch can change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tooltally import config as C
from tooltally.functions.columns import count_when, in_codes, sentinel_key, sum_when
from tooltally.operators.facts import conversion_measures_from_lines
from tooltally.schemas import AD_CLICKS, CONVERSION_MEASURES, GRAIN, IMPRESSIONS, PUBLISHER_EARNINGS, TXN_LINES
from tooltally.sources import sinks


def read_landing(spark: SparkSession, folder: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest file first.

    A micro-batch takes all files that are there, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool, spark: SparkSession | None = None,
         state_partitions: int | None = None) -> StreamingQuery:
    """Start a query. ``state_partitions`` sets the number of state partitions of a new
    checkpoint (a restart keeps the number it recorded); the session's setting is only
    changed while the query starts, as the query keeps its own copy of the settings."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _empty_table(spark: SparkSession, table: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    if not spark.catalog.tableExists(table):
        sinks.create_table(spark.createDataFrame([], schema), table, partition_by)


def upsert_by_key(updated: DataFrame, table: str, keys: Sequence[str], date_col: str = "cal_dt") -> None:
    """Replace the rows of ``keys`` in ``table`` by ``updated`` (NULL keys are values).

    Only the dates the update touches are rewritten. The merged rows are
    checkpointed to reliable storage first, because a table cannot be
    overwritten by a plan that still reads it.
    """
    spark = updated.sparkSession
    batch = updated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = [r[0] for r in batch.select(date_col).distinct().collect()]
        if not dates:
            return
        current = spark.table(table).where(F.col(date_col).isin(dates))
        cond = [current[k].eqNullSafe(batch[k]) for k in keys]
        kept = current.join(batch.select(*keys), cond, "left_anti")
        merged = kept.unionByName(batch.select(*current.columns)).checkpoint()
        sinks.overwrite_dates(merged, table)
    finally:
        batch.unpersist()


def click_counts(clicks: DataFrame) -> DataFrame:
    """Valid clicks per grain over all dates (no window)."""
    return (clicks.where(F.col("reason_code") == C.VALID_REASON_CODE)
            .groupBy(F.col("click_dt").alias("cal_dt"), sentinel_key("program_id", C.SENTINEL_ID),
                     sentinel_key("publisher_id", C.SENTINEL_ID), "tool_id")
            .agg(count_when(in_codes("traffic_source", C.TRAFFIC_MOBILE_SOURCES)).alias("click_mobile"),
                 F.count(F.lit(1)).alias("click_all")))


def spend_sums(earnings: DataFrame) -> DataFrame:
    """Spend per grain over all dates (no window)."""
    src = F.col("traffic_source")
    return (earnings.groupBy(F.col("earning_dt").alias("cal_dt"), "program_id", "publisher_id", "tool_id")
            .agg(sum_when(src.isNotNull() & (src != C.SPEND_DESKTOP_SOURCE), "amount")
                 .cast("decimal(28,2)").alias("spend_mobile"),
                 sum_when(src == C.SPEND_DESKTOP_SOURCE, "amount").cast("decimal(28,2)").alias("spend_desktop"),
                 sum_when(None, "amount").cast("decimal(28,2)").alias("spend_all")))


def stream_aggregate_upsert(spark: SparkSession, landing: str, schema: T.StructType,
                            aggregate: Callable[[DataFrame], DataFrame], table: str,
                            checkpoint: str, available_now: bool = True,
                            date_col: str | None = None, span: tuple | None = None,
                            state_partitions: int | None = None,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain ``aggregate(stream)`` per grain key in ``table`` as rows land.

    The streaming aggregation runs in update mode: its state holds each key's
    running values, so late rows update earlier dates and nothing is dropped.
    ``span`` (with ``date_col``) keeps only events dated inside a closed range.
    """
    stream = read_landing(spark, landing, schema, files_per_batch)
    if span is not None:
        stream = stream.where(F.col(date_col).between(F.lit(span[0]), F.lit(span[1])))
    agg = aggregate(stream)
    _empty_table(spark, table, agg.schema, ("cal_dt",))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table, GRAIN)

    return _run(agg.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now,
                spark, state_partitions)


def click_daily_stream(spark, landing, table, checkpoint, available_now=True, span=None,
                       state_partitions=None, files_per_batch=None) -> StreamingQuery:
    """Valid-click counts per day, programme, publisher and tool, upserted as clicks land."""
    return stream_aggregate_upsert(spark, landing, AD_CLICKS, click_counts, table, checkpoint, available_now,
                                   "click_dt", span, state_partitions, files_per_batch)


def spend_daily_stream(spark, landing, table, checkpoint, available_now=True, span=None,
                       state_partitions=None, files_per_batch=None) -> StreamingQuery:
    """Daily spend per programme, publisher and tool, upserted as earnings land."""
    return stream_aggregate_upsert(spark, landing, PUBLISHER_EARNINGS, spend_sums, table, checkpoint,
                                   available_now, "earning_dt", span, state_partitions, files_per_batch)


# Order that decides which copy of an impression id is kept: earliest load, then
# the smallest stored values, NULL first.
FIRST_ARRIVAL_ORDER = ("load_ts", "impression_dt", "program_id", "publisher_id", "tool_id",
                       "traffic_source", "reason_code")


def _earliest(impressions: DataFrame) -> DataFrame:
    """The first copy of each impression id by ``FIRST_ARRIVAL_ORDER``."""
    return impressions.groupBy("impression_id").agg(F.min(F.struct(*FIRST_ARRIVAL_ORDER)).alias("first")) \
        .select("impression_id", "first.*").select(*IMPRESSIONS.fieldNames())


def impression_first_arrivals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              available_now: bool = True, state_partitions: int | None = None,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Impressions with re-delivered ids removed, keeping each id's earliest copy.

    The state store holds the earliest copy of every id, whatever order the files land in. A
    micro-batch adds the ids it touched to ``table`` under its batch id, so a replay leaves the same
    rows and nothing stored is rewritten; ``first_arrivals`` reads the result. Rows without an id
    pass unchanged.
    """
    stream = read_landing(spark, landing, IMPRESSIONS, files_per_batch)
    out = _earliest(stream.where(F.col("impression_id").isNotNull())) \
        .unionByName(stream.where(F.col("impression_id").isNull()))
    _empty_table(spark, table, _with_batch_id(IMPRESSIONS), ("batch_id",))

    def apply(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, batch_id, table)

    return _run(out.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now,
                spark, state_partitions)


def first_arrivals(stored: DataFrame) -> DataFrame:
    """One row per impression id from what ``impression_first_arrivals`` stored, and every row without an id."""
    rows = stored.select(*IMPRESSIONS.fieldNames())
    return _earliest(rows.where(F.col("impression_id").isNotNull())).unionByName(rows.where(F.col("impression_id").isNull()))


def quarantine_late_rows(spark: SparkSession, landing: str, schema: T.StructType, date_col: str,
                         passed: str, quarantine: str, checkpoint: str, days: int = 3,
                         available_now: bool = True, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Split a landing stream: rows loaded at or after 00:00 of their event date plus
    ``days`` go unchanged to ``quarantine``, the others to ``passed``."""
    stream = read_landing(spark, landing, schema, files_per_batch)
    late = F.col("load_ts") >= F.date_add(F.col(date_col), days).cast("timestamp_ntz")
    queries = []
    for name, part, path in (("passed", stream.where(~late), passed), ("late", stream.where(late), quarantine)):
        writer = part.writeStream.format("parquet").option("path", path).outputMode("append")
        queries.append(_run(writer, f"{checkpoint}/{name}", available_now))
    return queries


def _store_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Keep a micro-batch's rows in ``table`` under its id; a replay overwrites the same
    (date, batch id) partitions and so leaves the same rows."""
    sinks.overwrite_dates(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table)


def recompute_conversions(lines_store: DataFrame, clicks_store: DataFrame, dates: Sequence,
                          lookback_days: int = C.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The twelve sales measures for the given sale dates from everything stored:
    each affiliate line meets every click with its id whose stored click date lies
    from ``lookback_days`` before the sale to the sale date."""
    lines = (lines_store.where(F.col("txn_dt").isin(list(dates)) & (F.col("channel_id") == C.AFFILIATE_CHANNEL)
                               & F.col("publisher_id").isNotNull() & (F.col("publisher_id") != C.SENTINEL_ID))
             .select("txn_id", "item_id", "txn_dt", "program_id", "publisher_id", "click_id", "device_type",
                     "dup_flag", "buyer_type", "gmb", "igmb"))
    lo, hi = min(dates), max(dates)
    clicks = clicks_store.where(F.col("click_dt").between(F.date_sub(F.lit(lo), lookback_days), F.lit(hi)))
    keyed = lines.where(F.col("click_id").isNotNull())
    right = clicks.select(F.col("click_id").alias("_cid"), F.col("click_dt").alias("_cdt"), "tool_id")
    matched = keyed.join(right, (keyed["click_id"] == right["_cid"])
                         & right["_cdt"].between(F.date_sub(keyed["txn_dt"], lookback_days), keyed["txn_dt"]),
                         "left").drop("_cid", "_cdt")
    unkeyed = lines.where(F.col("click_id").isNull()).withColumn("tool_id", F.lit(None).cast("string"))
    return conversion_measures_from_lines(matched.unionByName(unkeyed))


CONVERSION_SCHEMA = T.StructType(
    [T.StructField("cal_dt", T.DateType()), T.StructField("program_id", T.LongType()),
     T.StructField("publisher_id", T.LongType()), T.StructField("tool_id", T.StringType())]
    + [T.StructField(m, T.DecimalType(28, 2) if m.startswith(("gmb", "igmb")) else T.LongType())
       for m in CONVERSION_MEASURES])


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def conversion_attribution_stream(spark: SparkSession, lines_landing: str, clicks_landing: str,
                                  lines_table: str, clicks_table: str, target: str, checkpoint: str,
                                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Credit sales to tools as sales lines and clicks land, in either order.

    Both landings feed one streaming query (a union of the two streams), so one
    micro-batch at a time stores its lines and clicks (by event date and batch
    id) and then recomputes the target's sale dates the batch can change: the
    sale dates of its new lines, and the dates of stored lines that carry one of
    its new click ids within a year after the click. Those dates are rewritten
    whole from everything stored, so replays and arrival order do not change
    the result.
    """
    line_t = T.StructType(TXN_LINES.fields)
    click_t = T.StructType(AD_CLICKS.fields)
    lines = read_landing(spark, lines_landing, TXN_LINES, files_per_batch).select(
        F.struct(*TXN_LINES.fieldNames()).alias("line"), F.lit(None).cast(click_t).alias("click"))
    clicks = read_landing(spark, clicks_landing, AD_CLICKS, files_per_batch).select(
        F.lit(None).cast(line_t).alias("line"), F.struct(*AD_CLICKS.fieldNames()).alias("click"))
    _empty_table(spark, lines_table, _with_batch_id(TXN_LINES), ("txn_dt", "batch_id"))
    _empty_table(spark, clicks_table, _with_batch_id(AD_CLICKS), ("click_dt", "batch_id"))
    _empty_table(spark, target, CONVERSION_SCHEMA, ("cal_dt",))

    def apply(batch: DataFrame, batch_id: int) -> None:
        both = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new_lines = both.where(F.col("line").isNotNull()).select("line.*")
            new_clicks = both.where(F.col("click").isNotNull()).select("click.*")
            _store_batch(new_lines, batch_id, lines_table)
            _store_batch(new_clicks, batch_id, clicks_table)
            dates = {r[0] for r in new_lines.select("txn_dt").distinct().collect()}
            span = new_clicks.agg(F.min("click_dt"), F.max("click_dt")).first()
            if span[0] is not None:
                stored = (spark.table(lines_table)
                          .where(F.col("txn_dt").between(F.lit(span[0]),
                                                         F.date_add(F.lit(span[1]), C.DEFAULT_LOOKBACK_DAYS)))
                          .select("click_id", "txn_dt"))
                hit = stored.join(new_clicks.select("click_id", "click_dt").distinct(), "click_id").where(
                    F.col("txn_dt").between(F.col("click_dt"), F.date_add("click_dt", C.DEFAULT_LOOKBACK_DAYS)))
                dates |= {r[0] for r in hit.select("txn_dt").distinct().collect()}
            if dates:
                fresh = recompute_conversions(spark.table(lines_table), spark.table(clicks_table), sorted(dates))
                sinks.replace_dates(fresh, target, sorted(dates))
        finally:
            both.unpersist()

    return _run(lines.unionByName(clicks).writeStream.foreachBatch(apply), checkpoint, available_now)


def arrival_counts(passed: DataFrame, quarantined: DataFrame, source_table: str, date_col: str) -> DataFrame:
    """On-time and late rows per event date of one table."""
    tagged = (passed.select(F.col(date_col).alias("event_dt"), F.lit(False).alias("late"))
              .unionByName(quarantined.select(F.col(date_col).alias("event_dt"), F.lit(True).alias("late"))))
    return (tagged.groupBy("event_dt")
            .agg(count_when(~F.col("late")).alias("n_on_time"), count_when(F.col("late")).alias("n_late"))
            .select(F.lit(source_table).alias("source_table"), "event_dt", "n_on_time", "n_late"))

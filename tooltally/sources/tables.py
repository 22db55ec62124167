"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from tooltally.schemas import SOURCE_SCHEMAS


def scan_table(spark: SparkSession, name_or_path: str, schema=None) -> DataFrame:
    """Read a catalog table or view by name, or a Parquet path (with an optional schema)."""
    if "/" not in name_or_path and not name_or_path.endswith(".parquet"):
        return spark.table(name_or_path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(name_or_path)


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``base/name.parquet`` (or ``base/name``) with the table's declared schema.

    Only the declared columns are read, with the declared types; Parquet files
    holding extra columns are accepted.
    """
    path = os.path.join(base, f"{name}.parquet")
    if not path.startswith(("s3", "gs:", "hdfs:", "abfs", "file:")) and not os.path.exists(path):
        path = os.path.join(base, name)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The four dated fact tables and the six dimensions the reports read."""

    impressions: DataFrame
    ad_clicks: DataFrame
    txn_lines: DataFrame
    publisher_earnings: DataFrame
    publishers: DataFrame
    business_models: DataFrame
    ad_tools: DataFrame
    tool_categories: DataFrame
    programs: DataFrame
    retail_calendar: DataFrame

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return Sources(**values)

    def facts(self) -> dict[str, DataFrame]:
        return {"impressions": self.impressions, "ad_clicks": self.ad_clicks,
                "txn_lines": self.txn_lines, "publisher_earnings": self.publisher_earnings}


def load_sources(spark: SparkSession, base: str) -> Sources:
    """All ten source tables of a folder, each read with its declared schema."""
    return Sources(**{f.name: read_source(spark, base, f.name) for f in fields(Sources)})


def load_catalog_sources(spark: SparkSession, database: str, **tables: DataFrame) -> Sources:
    """The ten source tables from a catalog database, with their declared columns.

    Tables keep their stored layout, so a click table kept bucketed by click id
    (see ``sinks.bucketed_write``) reaches the attribution join without a
    shuffle. Keyword arguments replace single tables.
    """
    loaded = {}
    for f in fields(Sources):
        if f.name in tables:
            loaded[f.name] = tables[f.name]
            continue
        schema = SOURCE_SCHEMAS[f.name]
        df = spark.table(f"{database}.{f.name}")
        loaded[f.name] = df.select(*[df[c.name].cast(c.dataType).alias(c.name) for c in schema.fields])
    return Sources(**loaded)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Parallel read of a table in a remote database, split on a numeric or date column.

    Each of the ``num_partitions`` tasks reads one stride of ``partition_column``
    between the bounds (rows outside them land in the first and last strides), so
    no single connection carries the whole table.
    """
    return spark.read.jdbc(url=url, table=table, column=partition_column,
                           lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})

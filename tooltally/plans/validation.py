"""Load-time validation: split each fact table into clean rows and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.operators.checks import flag_rule_breaks, rule_break_counts
from tooltally.sources import sinks


def validate_sources(facts: dict[str, DataFrame], database: str) -> DataFrame:
    """Write the rows of each fact table that pass every rule to ``<database>.clean_<table>``
    and the rows breaking any rule, with the rules they break and the row as JSON,
    to ``<database>.quarantine``. Returns the quarantine's rows per (table, rule).

    Each output is its own scan of the source, filtered on the rule flags, so no
    table is held in memory between the two writes.
    """
    quarantine = f"{database}.quarantine"
    first = True
    for table, df in facts.items():
        cols = df.columns
        flagged = flag_rule_breaks(df, table)
        sinks.replace_table(flagged.where(F.size("broken_rules") == 0).select(*cols),
                            f"{database}.clean_{table}", partition_by=())
        bad = flagged.where(F.size("broken_rules") > 0).select(
            F.lit(table).alias("source_table"), "broken_rules",
            F.to_json(F.struct(*cols)).alias("row_json"))
        if first:
            sinks.replace_table(bad, quarantine, partition_by=("source_table",))
            first = False
        else:
            sinks.append_rows(bad, quarantine)
    stored = facts and next(iter(facts.values())).sparkSession.table(quarantine)
    counts = None
    for table in facts:
        part = rule_break_counts(stored.where(F.col("source_table") == table), table)
        counts = part if counts is None else counts.unionByName(part)
    return counts

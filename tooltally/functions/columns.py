"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_codes(c: str | Column, codes: Iterable[int]) -> Column:
    """``c IN codes``; a NULL value satisfies neither this nor its negation."""
    return col(c).isin(list(codes))


def count_when(pred: Column) -> Column:
    """``SUM(CASE WHEN pred THEN 1 ELSE 0 END)`` as a BIGINT; NULL predicates count 0."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def sum_when(pred: Column | None, value: str | Column) -> Column:
    """Sum of ``value`` (NULL as 0) over rows where ``pred`` holds; 0 when none do."""
    v = F.coalesce(col(value), F.lit(0))
    if pred is None:
        return F.sum(v)
    return F.sum(F.when(pred, v).otherwise(F.lit(0)))


def sentinel_key(c: str, sentinel: int) -> Column:
    """Map a NULL key to the sentinel value."""
    return F.coalesce(F.col(c), F.lit(sentinel)).cast("bigint").alias(c)


def device_label(source: str | Column) -> Column:
    """'Mobile' for a non-NULL, non-zero traffic source, else 'Desktop' (NULL included)."""
    s = col(source)
    return F.when(s.isNotNull() & (s != 0), F.lit("Mobile")).otherwise(F.lit("Desktop"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Real-valued ratio, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))

"""One wide daily fact from engagement, sales and spend, its labels and layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tooltally.schemas import (
    CONVERSION_MEASURES, DAILY_COLUMNS, DAILY_MEASURES, ENGAGEMENT_MEASURES, GRAIN, SPEND_MEASURES,
    is_money,
)

MERGED = "merged"
SPLIT = "split"


def measure_type(m: str) -> T.DataType:
    return T.DecimalType(28, 2) if is_money(m) else T.LongType()


def _widen(df: DataFrame, present: tuple[str, ...], source: str) -> DataFrame:
    """All 19 measures (absent ones 0) plus a presence flag for ``source``."""
    cols = [F.col(c) for c in GRAIN]
    for m in DAILY_MEASURES:
        value = F.col(m) if m in present else F.lit(0)
        cols.append(value.cast(measure_type(m)).alias(m))
    for s in ("E", "T", "S"):
        cols.append(F.lit(1 if s == source else 0).alias(f"_has_{s}"))
    return df.select(*cols)


def consolidate(engagement: DataFrame, conversions: DataFrame, spend: DataFrame,
                mode: str = MERGED) -> DataFrame:
    """Combine the three daily facts into one row set at the grain, measures 0 where absent.

    ``merged``: one row per distinct key of any input, NULL keys grouping together.

    ``split``: the row splitting of the published report, where engagement (E) and
    sales (T) match on the key with a NULL programme or publisher matching
    nothing, and a spend (S) row joins only a key that has both E and T. Keys in
    E and S only, or T and S only, give one row without spend and one with only
    spend; a key with a NULL programme or publisher gives one row per source.

    Both modes are a union and a single aggregation on the grain rather than
    chained full outer joins, so Spark combines map-side and a hot key never
    becomes one join task. Column totals are equal in both modes.
    """
    rows = (_widen(engagement, ENGAGEMENT_MEASURES, "E")
            .unionByName(_widen(conversions, CONVERSION_MEASURES, "T"))
            .unionByName(_widen(spend, SPEND_MEASURES, "S")))
    sums = [F.sum(m).cast(measure_type(m)).alias(m) for m in DAILY_MEASURES]
    if mode == MERGED:
        return rows.groupBy(*GRAIN).agg(*sums)
    if mode != SPLIT:
        raise ValueError(f"unknown mode {mode!r}")
    # Rows with a NULL programme or publisher match no other source: keep the
    # source apart in the grouping key.
    unmatched = F.col("program_id").isNull() | F.col("publisher_id").isNull()
    source = F.when(F.col("_has_E") == 1, "E").when(F.col("_has_T") == 1, "T").otherwise("S")
    grouped = (rows.withColumn("_apart", F.when(unmatched, source))
               .groupBy(*GRAIN, "_apart")
               .agg(*sums, *[F.max(f"_has_{s}").alias(f"_has_{s}") for s in ("E", "T", "S")]))
    has_e, has_t, has_s = (F.col(f"_has_{s}") == 1 for s in ("E", "T", "S"))
    split = has_s & (has_e | has_t) & ~(has_e & has_t)
    parts = F.explode(F.when(split, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0))))
    exploded = grouped.select("*", parts.alias("_part"))
    zero_when = {m: 2 for m in ENGAGEMENT_MEASURES + CONVERSION_MEASURES}
    zero_when.update({m: 1 for m in SPEND_MEASURES})
    out = [F.col(c) for c in GRAIN]
    for m in DAILY_MEASURES:
        out.append(F.when(F.col("_part") == zero_when[m], F.lit(0).cast(measure_type(m)))
                   .otherwise(F.col(m)).alias(m))
    return exploded.select(*out)


def tool_daily(fact: DataFrame, programs: DataFrame, publishers: DataFrame,
               business_models: DataFrame, ad_tools: DataFrame,
               tool_categories: DataFrame) -> DataFrame:
    """Add programme, publisher, business model, tool and category labels by exact key.

    Every lookup is a left join, so an unknown key keeps its row with NULL labels.
    A publisher with several business-model rows yields one row per such row,
    measures repeated. Labels are copied as stored. The category is looked up
    through the tool's category id after the tool join, so each dimension is
    sized (and broadcast or not) on its own. The planner broadcasts a
    dimension only when its measured size is under the broadcast threshold and
    sort-merges it otherwise; publishers grow with the data, so no side is forced.
    """
    return (fact
            .join(programs.select("program_id", "program_name"), "program_id", "left")
            .join(publishers.select("publisher_id", "publisher_name"), "publisher_id", "left")
            .join(business_models.select("publisher_id", "bm", "sub_bm"), "publisher_id", "left")
            .join(ad_tools.select("tool_id", "tool_name", "category_id"), "tool_id", "left")
            .join(tool_categories.select("category_id", "category_name"), "category_id", "left")
            .select(*DAILY_COLUMNS))


# Published column names of the daily table, in published order, mapped from our
# measure names; None marks the constant-zero placeholders the layout carries.
PUBLISHED_LAYOUT_3_DEVICE = (
    ("impr_mobile", "impr_mobile"), ("impr_all", "impr_all"),
    ("click_mobile", "click_mobile"), ("click_all", "click_all"),
    ("gmb_desktop", "gmb_24hr_desktop"), (None, "gmb_24hr_all"),
    ("igmb_desktop", "fam2_igmb_desktop"), (None, "fam2_igmb_all"),
    ("trx_desktop", "fam2_trx_desktop"), (None, "fam2_trx_all"),
    ("norb_desktop", "fam2_norb_desktop"), (None, "fam2_norb_all"),
    ("gmb_mobile", "gmb_bbowac_mobile"), (None, "gmb_bbowac_all"),
    ("igmb_mobile", "igmb_bbowac_mobile"), (None, "igmb_bbowac_all"),
    ("trx_mobile", "fam3_trx_mobile"), (None, "fam3_trx_all"),
    ("norb_mobile", "fam3_norb_mobile"), (None, "fam3_norb_all"),
    ("gmb_other", "gmb_other_device"), ("igmb_other", "igmb_other_device"),
    ("trx_other", "fam3_trx_other_device"), ("norb_other", "fam3_norb_other_device"),
    ("spend_mobile", "spend_mobile"), ("spend_desktop", "spend_desktop"), ("spend_all", "spend_all"),
)

_OTHER_DEVICE = {"gmb_other", "igmb_other", "trx_other", "norb_other"}


def layout_devices(columns: Sequence[str]) -> int | None:
    """Devices of the published layout that has these columns; None for the plain daily table."""
    if "gmb_24hr_desktop" not in columns:
        return None
    return 3 if "gmb_other_device" in columns else 2


def plain_names(published: DataFrame) -> DataFrame:
    """A table in the published layout under the daily table's own names, without its placeholders."""
    names = {ours: stored for ours, stored in PUBLISHED_LAYOUT_3_DEVICE if ours and stored in published.columns}
    return published.select(*DAILY_COLUMNS[:10], *[F.col(names[m]).alias(m) for m in DAILY_COLUMNS[10:] if m in names])


def report_layout(daily: DataFrame, devices: int = 3) -> DataFrame:
    """The published daily layout: 37 columns for three devices, 33 for two.

    The eight ``*_all`` placeholders are the integer 0, not totals. The two-device
    layout leaves the other-device measures out.
    """
    if devices not in (2, 3):
        raise ValueError("devices must be 2 or 3")
    cols = [F.col(c) for c in DAILY_COLUMNS[:10]]
    for ours, published in PUBLISHED_LAYOUT_3_DEVICE:
        if devices == 2 and ours in _OTHER_DEVICE:
            continue
        cols.append(F.lit(0).cast("int").alias(published) if ours is None
                    else F.col(ours).alias(published))
    return daily.select(*cols)

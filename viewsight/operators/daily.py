"""From clean records to daily category totals and the wide daily usage table.

The plausibility bound applies to the per-contract, per-day, per-category sum
(not to single records): a negative record may offset a positive one, and a
cell outside 0..86,400 is dropped, never clamped.

The wide table is built with ONE aggregation keyed by (Contract, Date) that
sums each category conditionally; map-side partial aggregation means even a
contract holding a large share of all records ships at most one partial row
per day from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.functions.categories import category_of
from viewsight.functions.validation import exact_sum
from viewsight.spec import DEFAULT_USAGE, UsageSpec, duration_column

NEGATIVE = "negative"
OVER_DAY = "over_day"


def with_category(clean: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Clean records with their content category (unmapped apps get the unmapped label)."""
    return clean.select("Date", "Contract", "AppName", category_of("AppName", spec).alias("Category"), "TotalDuration")


def mapped(clean: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Categorised records of mapped apps only."""
    return with_category(clean, spec).filter(F.col("Category") != F.lit(spec.unmapped_label))


def category_totals(clean: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Seconds per (Contract, Date, Category) before the bound; copies and negatives count.

    A total that does not fit 64 bits is NULL and counts as out of range.
    """
    return (
        mapped(clean, spec)
        .groupBy("Contract", "Date", "Category")
        .agg(exact_sum("TotalDuration").alias("TotalDuration"))
    )


def in_bound(value: Column, spec: UsageSpec = DEFAULT_USAGE) -> Column:
    return value.between(F.lit(spec.min_daily_seconds), F.lit(spec.max_daily_seconds))


def bounded_totals(cells: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Cells that pass the plausibility bound of one day."""
    return cells.filter(F.coalesce(in_bound(F.col("TotalDuration"), spec), F.lit(False)))


def out_of_range_totals(cells: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Cells the bound removes, with the side they fail on."""
    v = F.col("TotalDuration")
    side = F.when(v < F.lit(spec.min_daily_seconds), F.lit(NEGATIVE)).otherwise(F.lit(OVER_DAY))
    return cells.filter(~F.coalesce(in_bound(v, spec), F.lit(False))).withColumn("side", side)


def daily_wide(clean: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """The stored daily usage table: one row per (Contract, Date) with a kept cell.

    Each category column holds the kept cell's seconds, NULL where the category
    has no kept cell (NULL is not zero). Every category column always exists.
    """
    app = F.col("AppName")
    sums = [
        exact_sum(F.when(app.isin(*spec.apps_of(c)), F.col("TotalDuration"))).alias(duration_column(c))
        for c in spec.daily_order
    ]
    wide = clean.groupBy("Contract", "Date").agg(*sums)
    kept = [
        F.when(F.coalesce(in_bound(F.col(duration_column(c)), spec), F.lit(False)), F.col(duration_column(c))).alias(
            duration_column(c)
        )
        for c in spec.daily_order
    ]
    any_kept = None
    for c in spec.daily_order:
        test = F.col(duration_column(c)).isNotNull()
        any_kept = test if any_kept is None else any_kept | test
    return wide.select("Contract", "Date", *kept).filter(any_kept)


def long_to_wide(cells: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Pivot bounded long cells (Contract, Date, Category, TotalDuration) to the wide table.

    A pivot with the fixed category list: no label-discovery job, one exchange.
    """
    cols = [
        F.max(F.when(F.col("Category") == F.lit(c), F.col("TotalDuration"))).alias(duration_column(c))
        for c in spec.daily_order
    ]
    return cells.groupBy("Contract", "Date").agg(*cols)


def wide_to_long(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE, keep_nulls: bool = True) -> DataFrame:
    """Five rows per daily row, one per category, NULL cells kept by default."""
    long = daily.unpivot(
        ["Contract", "Date"],
        [F.col(duration_column(c)).alias(c) for c in spec.daily_order],
        "Category",
        "TotalDuration",
    )
    return long if keep_nulls else long.filter(F.col("TotalDuration").isNotNull())


def category_of_column(spec: UsageSpec = DEFAULT_USAGE) -> Column:
    """Category of the `AppName` column of the current row."""
    return category_of(F.col("AppName"), spec)


def canonical_daily_wide(clean: DataFrame, canonical, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """The daily usage table with contract keys in canonical form.

    Records are first summed per (raw Contract, Date, Category) - a
    map-side-combined aggregate - so the key normalisation (`canonical`, a
    column function) runs on cells, not on raw records. Cells of key
    variants are then summed per canonical key, and only then is the bound of
    one day applied, so variants of one subscriber count together.
    """
    cells = mapped(clean, spec).groupBy("Contract", "Date", "Category").agg(
        exact_sum("TotalDuration").alias("TotalDuration")
    )
    merged = cells.withColumn("Contract", canonical(F.col("Contract"))).groupBy("Contract", "Date", "Category").agg(
        exact_sum("TotalDuration").alias("TotalDuration")
    )
    return long_to_wide(bounded_totals(merged, spec), spec).select("Contract", "Date", *spec.daily_columns())

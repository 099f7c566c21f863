"""Monthly totals per contract and category, taste and favourite category.

Everything here is one aggregation keyed by (Month, Contract) followed by
projections: no self-join and no window, so the plan has a single exchange
and partial sums are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.functions.categories import favourite_labels, taste
from viewsight.spec import DEFAULT_USAGE, UsageSpec, duration_column

MONTH_FORMAT = "yyyy-MM"


def month_of(date: Column | str) -> Column:
    return F.date_format(F.col(date) if isinstance(date, str) else date, MONTH_FORMAT)


def period_totals_wide(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """One row per (Month, Contract): each category's seconds over the month.

    Copies of a stored row are counted; a category with only NULLs stays NULL,
    a zero stays zero.
    """
    sums = [F.sum(duration_column(c)).alias(duration_column(c)) for c in spec.categories]
    return daily.groupBy(month_of("Date").alias("Month"), "Contract").agg(*sums)


def period_totals_long(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Five rows per (Month, Contract), one per category, NULL totals kept.

    Aggregating the wide columns first and unpivoting the (much smaller)
    result avoids multiplying the input rows by five before the shuffle.
    """
    wide = period_totals_wide(daily, spec)
    return wide.unpivot(
        ["Month", "Contract"],
        [F.col(duration_column(c)).alias(c) for c in spec.categories],
        "Category",
        "TotalDuration",
    )


def _totals(spec: UsageSpec) -> dict[str, Column]:
    return {c: F.col(duration_column(c)) for c in spec.categories}


def with_taste(wide: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    return wide.withColumn("Taste", taste(_totals(spec), spec))


def with_most_watch(wide: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """One row per favourite label: tied categories each give a row."""
    return wide.withColumn("Most_watch", F.explode(favourite_labels(_totals(spec), spec)))


def monthly_profile(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Month, Contract, five totals, Taste and Most_watch (a row per tied favourite)."""
    wide = period_totals_wide(daily, spec)
    return with_most_watch(with_taste(wide, spec), spec).select(
        "Month", "Contract", *spec.duration_columns(), "Taste", "Most_watch"
    )


def zero_filled(profile: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """The profile with NULL totals replaced by 0, for distribution statistics."""
    return profile.fillna(0, subset=spec.duration_columns())


def profile_values_long(profile: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Zero-filled profile as (Month, Contract, Category, value), one row per profile row and category."""
    filled = zero_filled(profile, spec)
    return filled.unpivot(
        ["Month", "Contract"],
        [F.col(duration_column(c)).alias(c) for c in spec.categories],
        "Category",
        "value",
    )

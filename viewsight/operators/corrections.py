"""What late messages change in a daily table that was closed without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.functions.validation import exact_sum
from viewsight.spec import DEFAULT_USAGE, UsageSpec, duration_column


def live_and_corrected(messages: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Per contract and date the daily rows `live` (without late messages) and `corrected` (with them), NULL where there is none.

    `messages` holds each message once. Both rows come from one aggregate. A sum outside the plausible range is no
    cell, so a late message can also remove one or bring it back.
    """
    def row(side: str) -> Column:
        cells = {c: F.col(f"{side}_{c}") for c in spec.daily_order}
        kept = {c: F.when(x.between(spec.min_daily_seconds, spec.max_daily_seconds), x) for c, x in cells.items()}
        return F.when(F.coalesce(*kept.values()).isNotNull(), F.struct(*[x.alias(duration_column(c)) for c, x in kept.items()]))

    sums = [
        exact_sum(F.when((F.col("Category") == c) & counts, F.col("Duration"))).alias(f"{side}_{c}")
        for side, counts in (("live", ~F.col("is_late")), ("corrected", F.lit(True)))
        for c in spec.daily_order
    ]
    days = messages.groupBy("Contract", F.col("event_date").alias("Date")).agg(*sums)
    return days.select("Contract", "Date", row("live").alias("live"), row("corrected").alias("corrected"))


def corrections(days: DataFrame) -> DataFrame:
    """The days of `live_and_corrected` that differ: 'added', 'removed' or 'changed', with the corrected durations."""
    change = F.when(F.col("live").isNull(), "added").when(F.col("corrected").isNull(), "removed").otherwise("changed")
    return days.filter(~F.col("live").eqNullSafe(F.col("corrected"))).select("Contract", "Date", change.alias("change"), "corrected.*")

"""One row per subscriber from everything known about them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.functions.categories import favourite_labels, row_seconds, taste
from viewsight.operators.history import side_segment
from viewsight.spec import DEFAULT_USAGE, UsageSpec


def subscriber_overview(
    history: DataFrame, devices: DataFrame, latest: DataFrame, periods: dict[str, tuple[dt.date, dt.date]], spec: UsageSpec = DEFAULT_USAGE
) -> DataFrame:
    """Activity, taste, segments, devices and latest viewing of every contract of any source.

    `history` is a daily table; `devices` (Contract, devices) and `latest` (Contract, last_event_time, last_app) have one row for
    each contract. `periods` names a column for the segment in each period ('None' without a row there). All
    rows are put together and aggregated once, so no source has to know a contract. Columns of
    a source that lacks the contract are NULL.
    """
    seconds = row_seconds([F.col(c) for c in spec.daily_columns()])
    measures = [
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.size(F.collect_set("Date")).cast("long").alias("days"),
        *[F.sum(c).alias(c) for c in spec.duration_columns()], F.max("devices").alias("devices"),
        F.max("last_event_time").alias("last_event_time"), F.max("last_app").alias("last_app"),
    ]
    for side, (start, end) in enumerate(periods.values()):
        on = F.col("Date").between(F.lit(start), F.lit(end))
        measures += [
            F.count_if(on).alias(f"rows_{side}"), F.max(F.when(on, F.col("Date"))).alias(f"last_{side}"),
            F.size(F.collect_set(F.when(on, F.col("Date")))).alias(f"days_{side}"), F.sum(F.when(on, seconds)).alias(f"seconds_{side}"),
        ]
    rows = history.unionByName(devices.select("Contract", "devices"), allowMissingColumns=True)
    rows = rows.unionByName(latest.select("Contract", "last_event_time", "last_app"), allowMissingColumns=True)
    totals = {c: F.col(column) for c, column in zip(spec.categories, spec.duration_columns())}
    active = F.col("days") > 0
    segments = [side_segment(side, end, (end - start).days + 1).alias(name) for side, (name, (start, end)) in enumerate(periods.items())]
    return rows.groupBy("Contract").agg(*measures).select(
        "Contract", "first_date", "last_date", F.when(active, F.col("days")).alias("active_days"), *spec.duration_columns(),
        F.when(active, taste(totals, spec)).alias("Taste"),
        F.when(active, F.concat_ws("-", favourite_labels(totals, spec))).alias("Most_watch"),
        *segments, "devices", "last_event_time", "last_app",
    )

"""Recency / frequency / monetary scores and segments over a daily table.

The three measures come from ONE aggregation keyed by the contract (and the
month when scoring every month): latest date, set of active dates and
summed seconds. The set of dates is bounded by the period's length, so
`size(collect_set(Date))` gives an exact distinct count without the extra
shuffle of a distinct aggregate. No join assembles the parts.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.functions.categories import row_seconds
from viewsight.functions.scoring import band_score, monetary_score, rfm_cell, rfm_score_text, segment
from viewsight.operators.profile import month_of
from viewsight.spec import DEFAULT_RFM, DEFAULT_USAGE, RfmSpec, UsageSpec, duration_column

def month_period(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a 'yyyy-MM' month."""
    year, mon = (int(p) for p in month.split("-"))
    return dt.date(year, mon, 1), dt.date(year, mon, calendar.monthrange(year, mon)[1])


def measures(daily: DataFrame, keys: list, spec: UsageSpec = DEFAULT_USAGE, with_categories: bool = False) -> DataFrame:
    """Latest date, distinct active days and summed seconds per key, in one aggregate.

    With `with_categories`, the per-category totals (for Taste) are computed in
    the same pass.
    """
    seconds = row_seconds([F.col(c) for c in spec.daily_columns()])
    aggs = [
        F.max("Date").alias("last_date"),
        F.size(F.collect_set("Date")).alias("Frequency"),
        F.sum(seconds).alias("Monetary"),
    ]
    if with_categories:
        aggs += [F.sum(duration_column(c)).alias(duration_column(c)) for c in spec.categories]
    return daily.groupBy(*keys).agg(*aggs)


def score(measured: DataFrame, period_end, period_days, rfm: RfmSpec = DEFAULT_RFM) -> DataFrame:
    """Add Recency, the three scores, RFM_CELL, RFM_SCORE and Segment to measures."""
    return _score(measured, period_end, period_days, rfm)


def _score(measured: DataFrame, period_end, period_days, rfm: RfmSpec) -> DataFrame:
    r = F.col("R_Score")
    f = F.col("F_Score")
    m = F.col("M_Score")
    return (
        measured.withColumn("Recency", F.datediff(period_end, F.col("last_date")))
        .withColumn("R_Score", band_score(F.col("Recency"), rfm.recency_bands))
        .withColumn("F_Score", band_score(F.col("Frequency"), rfm.frequency_bands))
        .withColumn("M_Score", monetary_score(F.col("Monetary"), period_days, rfm))
        .withColumn("RFM_CELL", rfm_cell(r, f, m))
        .withColumn("RFM_SCORE", rfm_score_text(r, f, m))
        .withColumn("Segment", segment(r + f + m, rfm))
    )


def rfm_segments(
    daily: DataFrame,
    start: dt.date,
    end: dt.date,
    spec: UsageSpec = DEFAULT_USAGE,
    rfm: RfmSpec = DEFAULT_RFM,
) -> DataFrame:
    """Scores and segment per contract active in [start, end]; other dates are ignored.

    The period filter is on the partition/date column, so it reaches the scan.
    """
    in_period = daily.filter(F.col("Date").between(F.lit(start), F.lit(end)))
    days = (end - start).days + 1
    scored = _score(measures(in_period, ["Contract"], spec), F.lit(end), F.lit(days), rfm)
    return scored.select(
        "Contract",
        F.col("Recency").cast("int").alias("Recency"),
        F.col("Frequency").cast("int").alias("Frequency"),
        F.col("Monetary").cast("bigint").alias("Monetary"),
        *[F.col(c).cast("int").alias(c) for c in ("R_Score", "F_Score", "M_Score")],
        "RFM_CELL",
        "RFM_SCORE",
        "Segment",
    )


def rfm_for_month(daily: DataFrame, month: str, spec: UsageSpec = DEFAULT_USAGE, rfm: RfmSpec = DEFAULT_RFM) -> DataFrame:
    start, end = month_period(month)
    return rfm_segments(daily, start, end, spec, rfm)


def rfm_every_month(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE, rfm: RfmSpec = DEFAULT_RFM) -> DataFrame:
    """Scores per (Month, Contract) for every calendar month present, each month its own period."""
    measured = measures(daily.withColumn("Month", month_of("Date")), ["Month", "Contract"], spec)
    period_end = F.last_day(F.col("last_date"))
    period_days = F.dayofmonth(period_end)
    scored = _score(measured, period_end, period_days, rfm)
    return scored.select(
        "Month",
        "Contract",
        F.col("Recency").cast("int").alias("Recency"),
        F.col("Frequency").cast("int").alias("Frequency"),
        F.col("Monetary").cast("bigint").alias("Monetary"),
        *[F.col(c).cast("int").alias(c) for c in ("R_Score", "F_Score", "M_Score")],
        "RFM_CELL",
        "RFM_SCORE",
        "Segment",
    )


def segment_sizes(rfm_rows: DataFrame, rfm: RfmSpec = DEFAULT_RFM) -> DataFrame:
    """Subscribers per segment in the configured order (Low, Mid, High)."""
    order = F.array(*[F.lit(s) for s in rfm.segment_order])
    return (
        rfm_rows.groupBy("Segment")
        .agg(F.count(F.lit(1)).alias("Number of Customers"))
        .orderBy(F.array_position(order, F.col("Segment")))
    )


def segment_score_means(rfm_rows: DataFrame) -> DataFrame:
    return rfm_rows.groupBy("Segment").agg(
        F.avg("R_Score").alias("mean_r_score"),
        F.avg("F_Score").alias("mean_f_score"),
        F.avg("M_Score").alias("mean_m_score"),
    )

"""Activity over the daily table: active days, streaks, rolling sums, cohorts.

Windows here are partitioned by contract over the DAILY table, where a
contract has at most one row per calendar day (plus rare copies), so a
window partition is bounded by the calendar, not by viewing volume. Windows
without a partition run only over per-day or per-week aggregates, which are
bounded by the calendar too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsight.functions.categories import row_seconds
from viewsight.spec import DEFAULT_USAGE, UsageSpec, duration_column


def day_seconds(spec: UsageSpec = DEFAULT_USAGE) -> Column:
    """Seconds of one daily row over all categories (NULL when all are NULL)."""
    return row_seconds([F.col(c) for c in spec.daily_columns()])


def iso_weekday(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(date) + 5) % 7) + 1


def week_start(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(date, ((F.dayofweek(date) + 5) % 7).cast("int"))


def latest_rows(daily: DataFrame) -> DataFrame:
    """Each contract's rows on its latest date (copies of that day all kept).

    `rank() == 1` lets Spark plan a group limit that drops older rows before
    the shuffle.
    """
    w = Window.partitionBy("Contract").orderBy(F.col("Date").desc())
    return daily.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def number_active_days(daily: DataFrame) -> DataFrame:
    """Position 1..k of each row among its contract's rows in date order."""
    w = Window.partitionBy("Contract").orderBy("Date")
    return daily.select("Contract", "Date", F.row_number().over(w).cast("int").alias("day_number"))


def active_day_counts(daily: DataFrame) -> DataFrame:
    """Stored rows, distinct active days and first / last day per contract."""
    return daily.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("daily_rows"),
        F.size(F.collect_set("Date")).cast("bigint").alias("active_days"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def daily_active_contracts(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    return daily.groupBy("Date").agg(
        F.countDistinct("Contract").alias("contracts"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.sum(day_seconds(spec)).alias("seconds"),
    )


def new_contracts_per_day(daily: DataFrame) -> DataFrame:
    """Contracts first seen on each day, and the running total of contracts seen.

    The running total is a window over one row per day (bounded by the
    calendar), after the per-contract minimum has been aggregated.
    """
    firsts = daily.groupBy("Contract").agg(F.min("Date").alias("Date"))
    per_day = firsts.groupBy("Date").agg(F.count(F.lit(1)).alias("new_contracts"))
    w = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_contracts", F.sum("new_contracts").over(w))


def usage_streaks(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive active days per contract (earliest run on ties)."""
    days = daily.select("Contract", "Date").distinct()
    w = Window.partitionBy("Contract").orderBy("Date")
    islands = days.withColumn("_island", F.date_sub(F.col("Date"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("Contract", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("Date").alias("_start")
    )
    best = F.max(F.struct(F.col("_len"), (-F.unix_date(F.col("_start"))).alias("_neg"), F.col("_start")))
    return runs.groupBy("Contract").agg(best.alias("_b"), F.sum("_len").alias("_days")).select(
        "Contract",
        F.col("_b._len").cast("int").alias("longest_streak"),
        F.col("_b._start").alias("streak_start"),
        F.col("_days").cast("int").alias("active_days"),
    )


def rolling_7day_usage(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Per contract and active day: that day's seconds, and seconds and active days over 7 days."""
    per_day = daily.groupBy("Contract", "Date").agg(
        F.coalesce(F.sum(day_seconds(spec)), F.lit(0).cast("bigint")).alias("seconds_day")
    )
    w = Window.partitionBy("Contract").orderBy(F.unix_date(F.col("Date"))).rangeBetween(-6, 0)
    return per_day.select(
        "Contract",
        "Date",
        "seconds_day",
        F.sum("seconds_day").over(w).alias("seconds_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"),
    )


def weekly_retention(daily: DataFrame) -> DataFrame:
    """Cohorts by first active week and how many members are active in each later week."""
    weeks = daily.select("Contract", week_start(F.col("Date")).alias("week")).distinct()
    by_contract = Window.partitionBy("Contract")
    tagged = weeks.withColumn("cohort_week", F.min("week").over(by_contract)).withColumn(
        "week_offset", (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    )
    counts = tagged.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_contracts"))
    by_cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_contracts"))).over(by_cohort)
    return counts.withColumn("cohort_size", size)


def weekday_category_profile(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Seconds and non-NULL cells per weekday and category (aggregate wide, unpivot the small result)."""
    aggs = []
    for c in spec.categories:
        aggs.append(F.coalesce(F.sum(duration_column(c)), F.lit(0).cast("bigint")).alias(f"{c}__s"))
        aggs.append(F.count(duration_column(c)).alias(f"{c}__n"))
    per_day = daily.groupBy(iso_weekday(F.col("Date")).cast("int").alias("weekday")).agg(*aggs)
    long = per_day.unpivot(
        ["weekday"],
        [F.struct(F.col(f"{c}__s").alias("s"), F.col(f"{c}__n").alias("n")).alias(c) for c in spec.categories],
        "Category",
        "_v",
    )
    return long.select("weekday", "Category", F.col("_v.s").alias("seconds"), F.col("_v.n").alias("cells"))


def returning(first: DataFrame, history: DataFrame, min_days: int = 15) -> DataFrame:
    """Contracts whose first new viewing came `min_days` or more after the last date of a daily table.

    `first` has one row (Contract, event_time, AppName) for each contract that views again; contracts without a history are new and left out.
    """
    last = history.groupBy("Contract").agg(F.max("Date").alias("last_date"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
    found = first.join(last, "Contract").withColumn("days_away", F.datediff(day, "last_date"))
    return found.filter(F.col("days_away") >= min_days).select(
        "Contract", "last_date", F.col("event_time").alias("returned_at"), F.col("AppName").alias("app"), "days_away"
    )

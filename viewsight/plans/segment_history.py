"""The segment that each subscriber was in on any day, kept as dated runs.

A segment is judged by the 30 days up to the day. Runs that go on are stored apart from those that have ended, so adding a
day reads and writes only the runs of the day before:

    current/day=D   the runs that hold on day D
    ended/day=D     the runs that ended the day before D
    added           the days added so far; a day counts once it is listed here
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsight.functions.categories import row_seconds
from viewsight.operators import rfm as R
from viewsight.spec import DEFAULT_USAGE, UsageSpec

PERIOD_DAYS = 30
RUNS = "Contract string, Segment string, valid_from date, valid_to date"


def segment_runs(daily: DataFrame, first: dt.date, last: dt.date, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Runs of days from `first` to `last` on which a contract is in the same segment, in one shuffle of the daily table."""
    rows = daily.filter(F.col("Date").between(F.lit(first - dt.timedelta(PERIOD_DAYS - 1)), F.lit(last)))
    seconds = F.coalesce(row_seconds([F.col(c) for c in spec.daily_columns()]), F.lit(0))
    contracts = rows.groupBy("Contract").agg(F.collect_list(F.struct("Date", seconds.alias("seconds"))).alias("rows"))
    days = contracts.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    recent = F.filter("rows", lambda x: x["Date"].between(F.date_sub("day", PERIOD_DAYS - 1), F.col("day")))
    days = days.select("Contract", "day", recent.alias("rows")).filter(F.size("rows") > 0)
    measured = days.select(
        "Contract", "day", F.array_max("rows.Date").alias("last_date"), F.size(F.array_distinct("rows.Date")).alias("Frequency"),
        F.aggregate("rows.seconds", F.lit(0).cast("long"), lambda total, x: total + x).alias("Monetary"),
    )
    scored = R.score(measured, F.col("day"), F.lit(PERIOD_DAYS)).select("Contract", "day", "Segment")
    # Days in a row less their number within the segment stay the same as long as a run lasts.
    number = F.row_number().over(Window.partitionBy("Contract", "Segment").orderBy("day"))
    runs = scored.withColumn("run", F.date_sub("day", number)).groupBy("Contract", "Segment", "run")
    return runs.agg(F.min("day").alias("valid_from"), F.max("day").alias("valid_to")).drop("run")


def start(daily: DataFrame, root: str, first: dt.date, last: dt.date) -> None:
    """Store the history of all days from `first` to `last` at a new location."""
    runs = segment_runs(daily, first, last).persist()
    _store(runs.filter(F.col("valid_to") == F.lit(last)), runs.filter(F.col("valid_to") < F.lit(last)), root, last)
    runs.unpersist()


def add_day(daily: DataFrame, root: str, day: dt.date) -> None:
    """Add the day after the last one; a day that the history has already is left as it is."""
    spark = daily.sparkSession
    before = last_day(spark, root)
    if before is not None and day <= before:
        return
    if before is None or day != before + dt.timedelta(1):
        raise ValueError(f"{day} does not follow the last day of the history, {before}")
    now = R.rfm_segments(daily, day - dt.timedelta(PERIOD_DAYS - 1), day).select("Contract", "Segment")
    open_runs = spark.read.schema(RUNS).parquet(f"{root}/current/day={before}")
    current = now.join(open_runs.drop("valid_to"), ["Contract", "Segment"], "left")
    current = current.select("Contract", "Segment", F.coalesce("valid_from", F.lit(day)).alias("valid_from"), F.lit(day).alias("valid_to"))
    _store(current, open_runs.join(now, ["Contract", "Segment"], "left_anti"), root, day)


def _store(current: DataFrame, ended: DataFrame, root: str, day: dt.date) -> None:
    ended.write.mode("overwrite").parquet(f"{root}/ended/day={day}")
    current.write.mode("overwrite").parquet(f"{root}/current/day={day}")
    current.sparkSession.createDataFrame([(day,)], "day date").coalesce(1).write.mode("append").parquet(f"{root}/added")


def last_day(spark: SparkSession, root: str) -> dt.date | None:
    """The last day of the history, or None before the first."""
    try:
        return spark.read.schema("day date").parquet(f"{root}/added").agg(F.max("day")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read(spark: SparkSession, root: str) -> DataFrame:
    """All runs up to the last day that was added."""
    day = last_day(spark, root)
    if day is None:
        return spark.createDataFrame([], RUNS)
    ended = spark.read.schema(f"{RUNS}, day date").parquet(f"{root}/ended").filter(F.col("day") <= F.lit(day)).drop("day")
    return ended.union(spark.read.schema(RUNS).parquet(f"{root}/current/day={day}"))

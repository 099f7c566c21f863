"""How many subscribers a period reaches, for every period at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.spec import DEFAULT_USAGE, UsageSpec

ALL = "All"


def period_reach(cells: DataFrame, start: dt.date, end: dt.date, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Contracts and contract days of every period within [start, end], per category and over all of them.

    `cells` holds Contract, Date and Category. A period reaches a contract on the contract's first
    active day in it: the day before that with activity, if any, lies before the period. So it is enough to count how
    often each day follows each earlier one as the next active day. That table is bounded by the calendar, and all periods are sums over it.
    """
    days = cells.filter(F.col("Date").between(F.lit(start), F.lit(end))).select("Contract", "Category", F.datediff("Date", F.lit(start)).alias("day"))
    days = days.select("Contract", "day", F.explode(F.array("Category", F.lit(ALL))).alias("Category"))
    active = days.groupBy("Contract", "Category").agg(F.array_sort(F.collect_set("day")).alias("days"))
    steps = F.transform("days", lambda day, i: F.struct(F.when(i > 0, F.get("days", i - 1)).otherwise(-1).alias("before"), day.alias("day")))
    steps = active.select("Category", F.explode(steps).alias("step")).groupBy("Category", "step.before", "step.day").agg(F.count("*").alias("n"))

    spark, length = cells.sparkSession, (end - start).days + 1
    periods = spark.range(length).select(F.col("id").cast("int").alias("first")).select("first", F.explode(F.sequence("first", F.lit(length - 1))).alias("last"))
    periods = periods.select("*", F.explode(F.array(*map(F.lit, [*spec.categories, ALL]))).alias("Category"))
    found = periods.join(F.broadcast(steps), "Category", "left").groupBy("first", "last", "Category").agg(
        F.sum(F.when(F.col("day").between(F.col("first"), F.col("last")) & (F.col("before") < F.col("first")), F.col("n")).otherwise(0)).alias("contracts"),
        F.sum(F.when(F.col("day").between(F.col("first"), F.col("last")), F.col("n")).otherwise(0)).alias("contract_days"),
    )
    return found.select(F.date_add(F.lit(start), F.col("first")).alias("from_date"), F.date_add(F.lit(start), F.col("last")).alias("to_date"), "Category", "contracts", "contract_days")

"""What subscribers watch next within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "start", "end"


def viewing_paths(viewings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each app follows another, by viewings of Contract, event_time, seq and AppName.

    Equal times are ordered by `seq`. A session ends before a gap of more than `gap_minutes`; it leads from 'start' to its first app
    and from its last to 'end'. Viewings are put in order hour by hour, and then the last of each hour
    meets the first of the contract's next one, so a contract with very many viewings is spread over tasks.
    """
    viewings = viewings.select("Contract", F.date_trunc("hour", "event_time").alias("hour"), F.struct("event_time", "seq", "AppName").alias("now"))
    within = viewings.withColumn("before", F.lag("now").over(Window.partitionBy("Contract", "hour").orderBy("now"))).filter("before is not null")
    hours = viewings.groupBy("Contract", "hour").agg(F.min("now").alias("now"), F.max("now").alias("last"))
    across = hours.withColumn("before", F.lag("last").over(Window.partitionBy("Contract").orderBy("hour")))
    steps = within.select("Contract", "before", "now").union(across.select("Contract", "before", "now"))

    def step(source, target):
        return F.struct(source.alias("from_app"), target.alias("to_app"))

    before, now = F.col("before.AppName"), F.col("now.AppName")
    apart = F.unix_micros("now.event_time") - F.unix_micros("before.event_time") > gap_minutes * 60_000_000
    taken = (
        F.when(F.col("before").isNull(), F.array(step(F.lit(START), now)))
        .when(apart, F.array(step(before, F.lit(END)), step(F.lit(START), now)))
        .otherwise(F.array(step(before, now)))
    )
    steps = steps.select("Contract", F.explode(taken).alias("step")).select("Contract", "step.*")
    last = hours.groupBy("Contract").agg(F.max("last").alias("last")).select("Contract", F.col("last.AppName").alias("from_app"), F.lit(END).alias("to_app"))
    # One row for each contract and step first, which makes both counts cheap.
    per_contract = steps.union(last).groupBy("from_app", "to_app", "Contract").agg(F.count("*").alias("times"))
    paths = per_contract.groupBy("from_app", "to_app").agg(F.sum("times").alias("times"), F.count("*").alias("contracts"))
    return paths.withColumn("share", F.col("times") / F.sum("times").over(Window.partitionBy("from_app")))

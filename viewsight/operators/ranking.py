"""Counts, distributions and top-k reports.

Top-k per group uses `row_number() <= k` over a window, which Spark plans
with a partial group limit before the shuffle, so each task ships at most k
rows per group. Global top-k uses `orderBy().limit()`, planned as a
take-ordered of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k_per_group(
    counts: DataFrame, group: list[str], order: list, k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first k rows of each group in the given order, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows overall in the given order, numbered 1..k."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_tastes(profile: DataFrame, k: int = 5) -> DataFrame:
    """The k most common tastes per month by profile rows (ties by Taste, byte order)."""
    counts = count_by(profile, ["Month", "Taste"])
    ranked = top_k_per_group(counts, ["Month"], [F.col("count").desc(), F.col("Taste").asc()], k)
    return ranked.select("Month", "rank", "Taste", "count")


def most_watch_distribution(profile: DataFrame) -> DataFrame:
    """Profile rows per favourite category per month, largest first."""
    return count_by(profile, ["Month", "Most_watch"]).orderBy(
        "Month", F.col("count").desc(), F.col("Most_watch").asc()
    )

"""Apps that a subscriber may like, by how similar the audiences of apps are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.session import materialize


def recommend_apps(rows: DataFrame, apps: list[str]) -> DataFrame:
    """(Contract, AppName, score) for each contract and each of `apps` that it has not used.

    `rows` holds Contract, Date and AppName; a contract counts for an app with its number of days. Two apps are as
    similar as the cosine of these counts over all contracts, and a score is the mean similarity to
    the apps used, weighted by days. The counts are one row per contract, and all similarities come from
    one aggregate over them. The list of apps should be short: the aggregate has a sum for every two of them.
    """
    if not apps:
        return rows.limit(0).select("Contract", "AppName", F.lit(0.0).alias("score"))
    n = [F.col(f"n{i}") for i in range(len(apps))]
    days = [F.size(F.collect_set(F.when(F.col("AppName") == app, F.col("Date")))).cast("long").alias(f"n{i}") for i, app in enumerate(apps)]
    used = materialize(rows.filter(F.col("AppName").isin(apps)).groupBy("Contract").agg(*days), "app-days")

    pairs = [(i, j) for i in range(len(apps)) for j in range(i, len(apps))]
    sums = dict(zip(pairs, used.agg(*[F.sum(n[i] * n[j]) for i, j in pairs]).first()))

    def similarity(i: int, j: int) -> float:
        both = sums[min(i, j), max(i, j)]
        return both / math.sqrt(sums[i, i] * sums[j, j]) if both else 0.0

    def total(terms: list[Column]) -> Column:
        return sum(terms[1:], terms[0])

    def score(j: int) -> Column:
        return total([n[i] * F.lit(similarity(i, j)) for i in range(len(apps))]) / total(n)

    unused = [F.when(n[j] == 0, F.struct(F.lit(app).alias("AppName"), score(j).alias("score"))) for j, app in enumerate(apps)]
    return used.select("Contract", F.explode(F.array_compact(F.array(*unused))).alias("app")).select("Contract", "app.AppName", "app.score")

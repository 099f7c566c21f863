"""K-means on per-contract viewing-mix features (Lloyd iterations on Spark).

The feature table (one row per contract) is written once to the shared folder, and so are its
different feature vectors with their counts. Each round is ONE aggregation over these: they
are assigned to the nearest centre by column expressions that carry the k centres as literals
(no join), and the same pass returns the new centre means and how many assignments changed.
Only k x d numbers per round come back to the driver. Contracts are assigned once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.session import materialize
from viewsight.spec import DEFAULT_USAGE, UsageSpec, duration_column


def share_features(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Per contract with positive total seconds: each category's share of its seconds (NULL as 0)."""
    sums = [F.coalesce(F.sum(duration_column(c)), F.lit(0).cast("bigint")).alias(c) for c in spec.categories]
    per = daily.groupBy("Contract").agg(*sums)
    total = None
    for c in spec.categories:
        total = F.col(c) if total is None else total + F.col(c)
    per = per.withColumn("_total", total).filter(F.col("_total") > 0)
    return per.select(
        "Contract",
        *[(F.col(c).cast("double") / F.col("_total").cast("double")).alias(f"f{i}") for i, c in enumerate(spec.categories)],
    )


def _sq_dist(features: list[Column], centre: list) -> Column:
    total = None
    for f, c in zip(features, centre, strict=True):
        cv = c if isinstance(c, Column) else F.lit(float(c))
        term = (f - cv) * (f - cv)
        total = term if total is None else total + term
    return total


def assign(features: list[Column], centres: list[list]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    dists = [_sq_dist(features, c) for c in centres]
    best_d = dists[0]
    best_i: Column = F.lit(0)
    for i in range(1, len(centres)):
        closer = dists[i] < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best_i


def initial_centres(points: DataFrame, names: list[str], k: int) -> list[list[float]]:
    """The k different feature vectors whose first contract (`first`, byte order) comes first."""
    return [[float(r[n]) for n in names] for r in points.orderBy("first").limit(k).collect()]


def kmeans(feats: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Cluster number and distance to the final centre per contract.

    Each round assigns every feature vector to its nearest centre, then moves each
    centre to its members' mean (an empty centre stays); it stops when no
    assignment changes or after `max_rounds` rounds. Each round is one
    aggregate keyed by cluster (at most k groups, combined map-side) that
    also counts changed assignments.
    """
    names = [c for c in feats.columns if c != "Contract"]
    data = materialize(feats, "kmeans-features")
    counted = data.groupBy(*names).agg(F.min("Contract").alias("first"), F.count(F.lit(1)).alias("contracts"))
    points = materialize(counted, "kmeans-points").persist()  # in memory for the rounds
    try:
        cols = [F.col(n) for n in names]
        centres = initial_centres(points, names, k)
        previous: list[list[float]] | None = None
        for _ in range(max_rounds):
            projected = points.select(
                *cols,
                "contracts",
                assign(cols, centres).alias("_c"),
                (assign(cols, previous) if previous is not None else F.lit(-1)).alias("_p"),
            )
            stats = (
                projected.groupBy("_c")
                .agg(
                    F.count_if(F.col("_c") != F.col("_p")).alias("_changed"),
                    *[(F.sum(F.col(n) * F.col("contracts")) / F.sum("contracts")).alias(n) for n in names],
                )
                .collect()
            )
            if previous is not None and sum(r["_changed"] for r in stats) == 0:
                break
            moved = [list(c) for c in centres]
            for r in stats:
                moved[r["_c"]] = [float(r[n]) for n in names]
            previous, centres = centres, moved
        final = assign(cols, previous if previous is not None else centres)
        out = data.withColumn("cluster", final.cast("int"))
        dist = None
        for i, c in enumerate(centres):
            d = F.sqrt(_sq_dist(cols, c))
            dist = F.when(F.col("cluster") == i, d) if dist is None else dist.when(F.col("cluster") == i, d)
        result = materialize(out.select("Contract", "cluster", dist.alias("distance")), "kmeans-result")
    finally:
        points.unpersist()
    return result

"""Risk that a subscriber stops watching, by a logistic model of recency, frequency and viewing time."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.session import materialize
from viewsight.spec import SECONDS_PER_DAY

FEATURES = ["x1", "x2", "x3"]


def with_features(rfm: DataFrame, days: int) -> DataFrame:
    """Recency, Frequency and Monetary as shares of a period of `days` days."""
    share = [F.col("Recency") / days, F.col("Frequency") / days, F.col("Monetary") / (SECONDS_PER_DAY * days)]
    return rfm.withColumns({name: F.coalesce(x, F.lit(0.0)) for name, x in zip(FEATURES, share)})


def _linear(weights: list[float], features: list[str]) -> Column:
    total = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:], features):
        total = total + F.lit(float(weight)) * F.col(name)
    return total


def risk(weights: list[float], features: list[str] = FEATURES) -> Column:
    """Likelihood of label 1 by weights of `fit_logistic`."""
    return 1 / (1 + F.exp(-_linear(weights, features)))


def fit_logistic(
    rows: DataFrame, label: str, features: list[str] = FEATURES, penalty: float = 0.001, tolerance: float = 1e-10, max_steps: int = 200
) -> list[float]:
    """Intercept and weights that minimise the mean log loss plus `penalty` times the sum of squared weights.

    Newton's method: each step is one aggregate of a gradient and a matrix as large as the number of weights,
    however many rows there are. The intercept is infinite if all rows have the same label, and minus infinity without rows.
    """
    n, mean = rows.agg(F.count("*"), F.avg(F.col(label).cast("double"))).first()
    if not n or mean in (0.0, 1.0):
        return [math.inf if n and mean else -math.inf] + [0.0] * len(features)
    x = [F.lit(1.0), *map(F.col, features)]
    at = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    ridge = np.diag([0.0] + [2 * penalty] * len(features))

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z, y = _linear(weights, features), F.col(label).cast("double")
        p = 1 / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
        sums = [F.avg(loss), *[F.avg((p - y) * a) for a in x], *[F.avg(p * (1 - p) * x[i] * x[j]) for i, j in at]]
        found = np.array(rows.agg(*sums).first(), float)
        curve = np.zeros((len(x), len(x)))
        for (i, j), value in zip(at, found[1 + len(x) :]):
            curve[i, j] = curve[j, i] = value
        return found[0] + weights @ ridge @ weights / 2, found[1 : 1 + len(x)] + ridge @ weights, curve + ridge

    weights = np.array([math.log(mean / (1 - mean))] + [0.0] * len(features))
    loss, gradient, curve = evaluate(weights)
    for _ in range(max_steps):
        step = np.linalg.lstsq(curve, gradient, rcond=None)[0]
        after = evaluate(weights - step)
        # A step that goes too far is halved; differences in the last digits are noise.
        while after[0] > loss + 1e-13 and abs(step).max() > tolerance:
            step = step / 2
            after = evaluate(weights - step)
        weights, (loss, gradient, curve) = weights - step, after
        if abs(step).max() <= tolerance * (1 + abs(weights).max()):
            return weights.tolist()
    raise RuntimeError(f"no minimum found in {max_steps} steps")


def churn_risk(before: DataFrame, after: DataFrame, before_days: int, after_days: int) -> DataFrame:
    """Risk of leaving of each contract of the later period.

    `before` and `after` hold Contract, Recency, Frequency and Monetary of two periods. The model learns from
    the first which contracts have no row in the second.
    """
    after = materialize(after.select("Contract", "Recency", "Frequency", "Monetary"), "churn-after")
    stayed = after.select("Contract", F.lit(0).alias("churned"))
    known = with_features(before, before_days).join(stayed, "Contract", "left").select(*FEATURES, F.coalesce("churned", F.lit(1)).alias("churned"))
    weights = fit_logistic(materialize(known, "churn-before"), "churned")
    scored = with_features(after, after_days).withColumn("churn_risk", risk(weights))
    return scored.select("Contract", "Recency", "Frequency", "Monetary", "churn_risk")

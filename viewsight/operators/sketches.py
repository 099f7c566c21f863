"""Approximate counts and key-quality checks over contract keys.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles use
Spark's mergeable quantile summaries (`percentile_approx`): both are combined
map-side, so a group of any size costs one fixed-size sketch per task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation of the HyperLogLog++ estimate (2%: well inside
# a 15% error budget even at four standard deviations).
DISTINCT_RSD = 0.02
# percentile_approx accuracy: relative rank error 1/accuracy (0.1%), ten
# times inside a 1 % rank band. Sketch size grows with accuracy, and a
# group's sketches are merged in one reducer, so no more is asked for.
PERCENTILE_ACCURACY = 1_000


def approx_distinct_per_group(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd=DISTINCT_RSD).alias(name))


def approx_percentiles(
    df: DataFrame,
    keys: list[str],
    column: str,
    probabilities: dict[str, float],
    count_name: str | None = None,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate percentiles (actual data values) per group, one column per name."""
    names = list(probabilities)
    sketch = F.percentile_approx(column, [probabilities[n] for n in names], accuracy)
    aggs = [sketch.alias("_q")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys] + ([count_name] if count_name else [])
    return out.select(*cols, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float, count_name: str = "approx_rows") -> DataFrame:
    """Keys whose row share is at least `share`.

    Per-key counts are an ordinary map-side-combined aggregate (a hot key
    costs one partial row per task); the total is a scalar subquery over the
    same counts, whose exchange Spark reuses, so the input is scanned once
    and no join or driver round trip is needed.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    return counts.filter(F.col(count_name).cast("double") >= total.cast("double") * F.lit(share))


@F.pandas_udf(T.StringType())
def canonical_contract(texts: pd.Series) -> pd.Series:
    """NFKC normalisation, then trimming of white space, then upper case."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().upper())


def contract_key_variants(clean: DataFrame) -> DataFrame:
    """Raw contract texts whose canonical form differs from them.

    Normalisation runs once per distinct raw text (after a map-side-combined
    count), not per record. `canonical_seen` checks whether the canonical text
    itself occurs as a raw contract, with a semi-join keyed on that text.
    """
    per_text = clean.groupBy(F.col("Contract").alias("raw_contract")).agg(F.count(F.lit(1)).alias("rows"))
    canon = per_text.withColumn("canonical", canonical_contract("raw_contract"))
    variants = canon.filter(F.col("canonical") != F.col("raw_contract"))
    seen = per_text.select(F.col("raw_contract").alias("canonical")).withColumn("canonical_seen", F.lit(True))
    return variants.join(seen, "canonical", "left").select(
        "raw_contract",
        "canonical",
        "rows",
        F.coalesce(F.col("canonical_seen"), F.lit(False)).alias("canonical_seen"),
    )


@F.pandas_udf(T.StringType())
def canonical_contract_cached(texts: pd.Series) -> pd.Series:
    """`canonical_contract` normalising each distinct text of an Arrow batch once."""
    uniques = texts.dropna().unique()
    mapping = {s: unicodedata.normalize("NFKC", s).strip().upper() for s in uniques}
    return texts.map(mapping)

"""Combining two daily tables: history assembly, reconciliation, upsert, comparisons.

Comparisons of two sources keyed by contract are written as a tagged union
followed by ONE aggregation per key (instead of a join of two aggregates):
one shuffle, and a contract present on only one side needs no outer-join
NULL handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.functions.categories import labels_text, row_seconds, taste
from viewsight.functions.scoring import band_score, monetary_score, segment
from viewsight.spec import DEFAULT_RFM, DEFAULT_USAGE, RfmSpec, UsageSpec, duration_column

SAME = "same"
DIFFERENT = "different"
ONLY_STORED = "only_stored"
ONLY_REBUILT = "only_rebuilt"
NO_SEGMENT = "None"


def in_dates(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return daily.filter(F.col("Date").between(F.lit(start), F.lit(end)))


def union_history(stored: DataFrame, rebuilt: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Stored rows followed by rebuilt rows, matched by column name, copies kept."""
    cols = ["Contract", "Date", *spec.daily_columns()]
    return stored.select(*cols).unionByName(rebuilt.select(*cols))


def upsert(stored: DataFrame, fresh: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Every fresh row, plus each distinct stored row whose (Contract, Date) has no fresh row.

    One shuffle keyed by (Contract, Date) over both tables: per key, the
    fresh rows win, otherwise the distinct stored rows (a set bounded by the
    copies of one key) are kept. Idempotent: merging the result again with
    the same fresh rows gives the same table.
    """
    row = F.struct(*[F.col(c) for c in spec.daily_columns()])
    tagged = stored.select("Contract", "Date", row.alias("_r"), F.lit(0).alias("_side")).unionByName(
        fresh.select("Contract", "Date", row.alias("_r"), F.lit(1).alias("_side"))
    )
    per_key = tagged.groupBy("Contract", "Date").agg(
        F.collect_set(F.when(F.col("_side") == 0, F.col("_r"))).alias("_stored"),
        F.collect_list(F.when(F.col("_side") == 1, F.col("_r"))).alias("_fresh"),
    )
    kept = F.when(F.size("_fresh") > 0, F.col("_fresh")).otherwise(F.col("_stored"))
    return per_key.select("Contract", "Date", F.explode(kept).alias("_r")).select("Contract", "Date", "_r.*")


def _row_struct(spec: UsageSpec) -> Column:
    return F.struct(*[F.col(c) for c in spec.daily_columns()])


def reconcile(stored: DataFrame, rebuilt: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Status and seconds difference per (Contract, Date) between a stored and a rebuilt load.

    Stored copies are collapsed; a key with several distinct stored rows is
    'same' only when every one equals the rebuilt row (NULL matching NULL).
    """
    seconds = row_seconds([F.col(c) for c in spec.daily_columns()])
    entry = F.struct(_row_struct(spec).alias("_row"), seconds.alias("_s"))
    tagged = stored.select("Contract", "Date", entry.alias("_e"), F.lit(0).alias("_side")).unionByName(
        rebuilt.select("Contract", "Date", entry.alias("_e"), F.lit(1).alias("_side"))
    )
    # One shuffle keyed by (Contract, Date); stored copies collapse in the set.
    per_key = tagged.groupBy("Contract", "Date").agg(
        F.collect_set(F.when(F.col("_side") == 0, F.col("_e"))).alias("_stored_e"),
        F.max(F.when(F.col("_side") == 1, F.col("_e._row"))).alias("_rebuilt"),
        F.count_if(F.col("_side") == 1).alias("_n_rebuilt"),
        F.coalesce(F.sum(F.when(F.col("_side") == 1, F.col("_e._s"))), F.lit(0).cast("bigint")).alias("_s1"),
    )
    per_key = per_key.withColumn("_stored", F.transform("_stored_e", lambda e: e["_row"])).withColumn(
        "_s0",
        F.aggregate("_stored_e", F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["_s"], F.lit(0).cast("bigint"))),
    )
    has_stored = F.size("_stored") > 0
    has_rebuilt = F.col("_n_rebuilt") > 0
    all_same = F.forall("_stored", lambda r: r.eqNullSafe(F.col("_rebuilt")))
    status = (
        F.when(~has_rebuilt, F.lit(ONLY_STORED))
        .when(~has_stored, F.lit(ONLY_REBUILT))
        .when(all_same, F.lit(SAME))
        .otherwise(F.lit(DIFFERENT))
    )
    return per_key.select("Contract", "Date", status.alias("status"), (F.col("_s1") - F.col("_s0")).alias("diff_seconds"))


def tag(daily: DataFrame, side: int) -> DataFrame:
    return daily.withColumn("_side", F.lit(side))


def two_period_measures(first: DataFrame, second: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Per contract, for each of two periods: rows present, last date, active days, seconds and category totals."""
    union = tag(first, 0).unionByName(tag(second, 1))
    seconds = row_seconds([F.col(c) for c in spec.daily_columns()])
    aggs = []
    for side in (0, 1):
        on = F.col("_side") == side
        aggs += [
            F.count_if(on).alias(f"rows_{side}"),
            F.max(F.when(on, F.col("Date"))).alias(f"last_{side}"),
            F.size(F.collect_set(F.when(on, F.col("Date")))).alias(f"days_{side}"),
            F.sum(F.when(on, seconds)).alias(f"seconds_{side}"),
        ]
        aggs += [F.sum(F.when(on, F.col(duration_column(c)))).alias(f"{c}_{side}") for c in spec.categories]
    return union.groupBy("Contract").agg(*aggs)


def side_taste(side: int, spec: UsageSpec = DEFAULT_USAGE) -> Column:
    return taste({c: F.col(f"{c}_{side}") for c in spec.categories}, spec)


def taste_changes(measured: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Contracts in both periods whose taste differs, with added and dropped labels."""
    both = measured.filter((F.col("rows_0") > 0) & (F.col("rows_1") > 0))
    used0 = {c: F.col(f"{c}_0").isNotNull() for c in spec.categories}
    used1 = {c: F.col(f"{c}_1").isNotNull() for c in spec.categories}
    out = both.select(
        "Contract",
        side_taste(0, spec).alias("march_taste"),
        side_taste(1, spec).alias("april_taste"),
        labels_text({c: used1[c] & ~used0[c] for c in spec.categories}, spec).alias("added"),
        labels_text({c: used0[c] & ~used1[c] for c in spec.categories}, spec).alias("dropped"),
    )
    return out.filter(F.col("march_taste") != F.col("april_taste"))


def side_segment(side: int, end: dt.date, days: int, rfm: RfmSpec = DEFAULT_RFM) -> Column:
    """Segment of one period from its measures; 'None' when the contract has no row there."""
    recency = F.datediff(F.lit(end), F.col(f"last_{side}"))
    r = band_score(recency, rfm.recency_bands)
    f = band_score(F.col(f"days_{side}"), rfm.frequency_bands)
    m = monetary_score(F.col(f"seconds_{side}"), F.lit(days), rfm)
    return F.when(F.col(f"rows_{side}") > 0, segment(r + f + m, rfm)).otherwise(F.lit(NO_SEGMENT))

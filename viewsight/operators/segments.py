"""Segment reports and checks built on RFM rows and the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.functions.categories import taste
from viewsight.functions.scoring import segment
from viewsight.operators import rfm as R
from viewsight.operators.distribution import exact_ranked_values
from viewsight.session import materialize
from viewsight.spec import DEFAULT_RFM, DEFAULT_USAGE, RfmSpec, UsageSpec, duration_column

REPEATED_ROW = "repeated_row"
CONFLICTING_ROWS = "conflicting_rows"
ALL_NULL = "all_null"
OUT_OF_RANGE = "out_of_range"


def stratified_sample(rows: DataFrame, stratum: str, fraction: float, seed: int, rfm: RfmSpec = DEFAULT_RFM) -> DataFrame:
    """Keep each row independently with probability `fraction`, the same in every stratum."""
    return rows.sampleBy(stratum, {s: fraction for s in rfm.segment_order}, seed)


def taste_by_segment(daily: DataFrame, month: str, spec: UsageSpec = DEFAULT_USAGE, rfm: RfmSpec = DEFAULT_RFM) -> DataFrame:
    """Contracts per (Segment, Taste) in one month.

    Taste and the RFM measures come from the same per-contract aggregate, so
    no join is needed to bring them together.
    """
    start, end = R.month_period(month)
    in_month = daily.filter(F.col("Date").between(F.lit(start), F.lit(end)))
    measured = R.measures(in_month, ["Contract"], spec, with_categories=True)
    scored = R.score(measured, F.lit(end), F.lit((end - start).days + 1), rfm)
    tasted = scored.withColumn("Taste", taste({c: F.col(duration_column(c)) for c in spec.categories}, spec))
    return tasted.groupBy("Segment", "Taste").agg(F.count(F.lit(1)).alias("contracts"))


def tertile_scores(rfm_rows: DataFrame, rfm: RfmSpec = DEFAULT_RFM) -> DataFrame:
    """Scores 1 + floor(3b/n), b = contracts strictly worse on the measure.

    Score >= 2 exactly when a value beats the ceil(n/3)-th worst value and
    score 3 when it beats the ceil(2n/3)-th, so two exact order statistics per
    measure decide every score. They are found by distributed rank selection
    (no global sort and no single-partition window); only those six numbers
    reach the driver.
    """
    rows = rfm_rows.select(
        "Contract",
        F.col("Recency").cast("double").alias("R"),
        F.col("Frequency").cast("double").alias("F"),
        F.coalesce(F.col("Monetary"), F.lit(0)).cast("double").alias("M"),
    )
    rows = materialize(rows, "tertile-rows")
    # Larger recency is worse: negate it so that "better" is always "larger".
    values = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("R").alias("measure"), (-F.col("R")).alias("value")),
                F.struct(F.lit("F").alias("measure"), F.col("F").alias("value")),
                F.struct(F.lit("M").alias("measure"), F.col("M").alias("value")),
            )
        ).alias("_m")
    ).select("_m.*")
    cuts = exact_ranked_values(
        values,
        ["measure"],
        "value",
        {
            "t1": lambda n: F.ceil(n.cast("double") / 3) - 1,
            "t2": lambda n: F.ceil(2 * n.cast("double") / 3) - 1,
        },
    ).collect()
    t = {r["measure"]: (r["t1"], r["t2"]) for r in cuts}

    def score_of(value, measure):
        if measure not in t:
            return F.lit(None).cast("int")
        t1, t2 = t[measure]
        return (F.lit(1) + (value > F.lit(t1)).cast("int") + (value > F.lit(t2)).cast("int")).cast("int")

    r = score_of(-F.col("R"), "R")
    f = score_of(F.col("F"), "F")
    m = score_of(F.col("M"), "M")
    scored = rows.select("Contract", r.alias("R_Score"), f.alias("F_Score"), m.alias("M_Score"))
    total = F.col("R_Score") + F.col("F_Score") + F.col("M_Score")
    return scored.withColumn("Segment", segment(total, rfm))


def daily_table_problems(daily: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Problems of a stored daily table per (Contract, Date).

    Identical rows are first collapsed with their copy count (NULL matching
    NULL), then each key's distinct rows are summarised: two aggregations and
    no join or window.
    """
    cols = spec.daily_columns()
    copies = daily.groupBy("Contract", "Date", *cols).agg(F.count(F.lit(1)).alias("_c"))
    all_null = None
    out_of_range = None
    for c in cols:
        v = F.col(c)
        all_null = v.isNull() if all_null is None else all_null & v.isNull()
        bad = (v < F.lit(spec.min_daily_seconds)) | (v > F.lit(spec.max_daily_seconds))
        out_of_range = bad if out_of_range is None else out_of_range | bad
    per_key = copies.groupBy("Contract", "Date").agg(
        F.sum(F.when(F.col("_c") >= 2, F.col("_c"))).alias(REPEATED_ROW),
        F.when(F.count(F.lit(1)) >= 2, F.sum("_c")).alias(CONFLICTING_ROWS),
        F.sum(F.when(all_null, F.col("_c"))).alias(ALL_NULL),
        F.sum(F.when(F.coalesce(out_of_range, F.lit(False)), F.col("_c"))).alias(OUT_OF_RANGE),
    )
    long = per_key.unpivot(
        ["Contract", "Date"], [REPEATED_ROW, CONFLICTING_ROWS, ALL_NULL, OUT_OF_RANGE], "problem", "rows"
    )
    return long.filter(F.col("rows").isNotNull() & (F.col("rows") > 0))

"""Golden cases: a 21-row log and band edges with hand-worked results.

The contracts and app names below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewsight.functions.scoring import band_score, monetary_score, segment
from viewsight.operators import daily as D
from viewsight.operators import profile as P
from viewsight.operators import quality as Q
from viewsight.operators import rfm as R
from viewsight.sources.tables import VIEW_LOG_SCHEMA
from viewsight.spec import DEFAULT_RFM

# (day of April 2022, Contract, AppName, TotalDuration)
GOLDEN_LOG = [
    (1, "A", "KPLUS", "100"),
    (1, "A", "KPLUS", "100"),
    (1, "A", "CHANNEL", "50"),
    (1, "A", "VOD", "250"),
    (1, "B", "SPORT", "86400"),
    (1, "B", "RELAX", "86401"),
    (1, "C", "CHILD", "50000"),
    (1, "C", "CHILD", "40000"),
    (1, "D", "FIMS", "-10"),
    (1, "D", "BHD", "30"),
    (1, "D", "RELAX", "-1"),
    (1, None, "KPLUS", "1"),
    (1, "", "KPLUS", "1"),
    (1, "xNoney", "KPLUS", "1"),
    (1, "NaN", "KPLUS", "1"),
    (1, "A", None, "1"),
    (1, "A", "VOD", None),
    (1, "A", "vod", "1"),
    (1, "none", "SPORT", "7"),
    (16, "D", "CHILD", "0"),
    (25, "B", "SPORT", "1"),
]


def golden_log(spark):
    rows = [
        (f"202204{day:02d}.json", "idx", "doc", f"id{i:018d}", 1, (c, "AABBCCDDEEFF", d, a))
        for i, (day, c, a, d) in enumerate(GOLDEN_LOG)
    ]
    return spark.createDataFrame(rows, VIEW_LOG_SCHEMA)


def test_golden_stage_counts(spark):
    log = golden_log(spark)
    clean = Q.clean_records(log)
    assert clean.count() == 15
    assert D.mapped(clean).count() == 14
    cells = D.category_totals(clean)
    assert cells.count() == 10
    assert D.bounded_totals(cells).count() == 7
    assert D.daily_wide(clean).count() == 6


def test_golden_daily_table(spark):
    daily = D.daily_wide(Q.clean_records(golden_log(spark)))
    got = {(r["Contract"], r["Date"].day): tuple(r)[2:] for r in daily.collect()}
    # Relax, Movie, Child, Sport, TV
    assert got == {
        ("A", 1): (None, 250, None, None, 250),
        ("B", 1): (None, None, None, 86400, None),
        ("B", 25): (None, None, None, 1, None),
        ("D", 1): (None, 20, None, None, None),
        ("D", 16): (None, None, 0, None, None),
        ("none", 1): (None, None, None, 7, None),
    }
    assert "Relax_Duration" in daily.columns


def test_golden_profile_and_rfm(spark):
    daily = D.daily_wide(Q.clean_records(golden_log(spark)))
    profile = P.monthly_profile(daily).collect()
    favourites = sorted((r["Contract"], r["Most_watch"]) for r in profile)
    assert favourites == [("A", "Movie"), ("A", "TV"), ("B", "Sport"), ("D", "Movie"), ("none", "Sport")]
    tastes = {r["Contract"]: r["Taste"] for r in profile}
    assert tastes == {"A": "Movie-TV", "B": "Sport", "D": "Child-Movie", "none": "Sport"}
    rfm = {r["Contract"]: r for r in R.rfm_segments(daily, dt.date(2022, 4, 1), dt.date(2022, 4, 30)).collect()}
    expect = {
        "A": (29, 1, 500, "1,1,1", "1.00", "Low"),
        "B": (5, 2, 86401, "3,1,1", "1.67", "Mid"),
        "D": (14, 2, 20, "2,1,1", "1.33", "Low"),
        "none": (29, 1, 7, "1,1,1", "1.00", "Low"),
    }
    for c, (rec, freq, mon, cell, score, seg) in expect.items():
        r = rfm[c]
        assert (r["Recency"], r["Frequency"], r["Monetary"], r["RFM_CELL"], r["RFM_SCORE"], r["Segment"]) == (
            rec,
            freq,
            mon,
            cell,
            score,
            seg,
        )


def test_band_edges(spark):
    df = spark.range(0, 40).select(F.col("id").cast("int").alias("v"))
    rows = df.select(
        "v",
        band_score(F.col("v"), DEFAULT_RFM.recency_bands).alias("r"),
        band_score(F.col("v"), DEFAULT_RFM.frequency_bands).alias("f"),
    ).collect()
    r = {x["v"]: x["r"] for x in rows}
    f = {x["v"]: x["f"] for x in rows}
    assert (r[0], r[5], r[6], r[14], r[15], r[30], r[31]) == (3, 3, 2, 2, 1, 1, 1)
    assert (f[1], f[5], f[6], f[14], f[15], f[30], f[31]) == (1, 1, 2, 2, 3, 3, 3)
    m = spark.createDataFrame([(None,), (0,), (777599,), (777600,), (1555199,), (1555200,)], "m bigint")
    scores = [x[0] for x in m.select(monetary_score(F.col("m"), F.lit(30))).collect()]
    assert scores == [1, 1, 1, 2, 2, 3]
    s = spark.createDataFrame([(i,) for i in range(3, 10)], "s int")
    assert [x[0] for x in s.select(segment(F.col("s"))).collect()] == ["Low", "Low", "Mid"] + ["High"] * 4


def test_thirty_one_day_month_thresholds(spark):
    m = spark.createDataFrame([(803519,), (803520,), (1607039,), (1607040,)], "m bigint")
    assert [x[0] for x in m.select(monetary_score(F.col("m"), F.lit(31))).collect()] == [1, 2, 2, 3]


def test_cleaning_is_idempotent_and_partitions_input(spark, odd_dir):
    from viewsight.sources import tables

    log = tables.view_log(spark, odd_dir)
    clean = Q.clean_records(log)
    rejected = Q.rejected_records(log)
    assert clean.count() + rejected.count() == log.count()
    # Re-validating only the kept records rejects nothing.
    kept = Q.validate(log).filter(F.col("reason").isNull())
    again = kept.select("file_name", F.struct("Contract", "Mac", "TotalDuration", "AppName").alias("_source"))
    again = again.select("file_name", F.lit("i").alias("_index"), F.lit("t").alias("_type"), F.lit("x").alias("_id"),
                         F.lit(0).cast("bigint").alias("_score"), "_source")
    assert Q.rejected_records(again).count() == 0


def test_daily_and_monetary_totals_agree(spark, odd_dir):
    from viewsight.sources import tables

    daily = D.daily_wide(Q.clean_records(tables.view_log(spark, odd_dir)))
    cols = [c for c in daily.columns if c.endswith("_Duration")]
    total = daily.select(sum(F.coalesce(F.sum(c), F.lit(0)) for c in cols)).first()[0]
    monetary = R.measures(daily, ["Contract"]).select(F.sum("Monetary")).first()[0]
    assert total == monetary

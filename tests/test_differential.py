"""Profile and RFM jobs equal sums worked out in plain Python; set operations equal the filters used instead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewsight.operators import profile as P
from viewsight.operators import quality as Q
from viewsight.operators import rfm as R
from viewsight.sources import tables
from viewsight.spec import DEFAULT_USAGE, duration_column


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def seconds_by_category(days, key):
    """Per key of a daily row, the seconds of each category that was used."""
    out = {}
    for day in days:
        totals = out.setdefault(key(day), {})
        for category in DEFAULT_USAGE.categories:
            if (seconds := day[duration_column(category)]) is not None:
                totals[category] = totals.get(category, 0) + seconds
    return out


def test_profile_equals_plain_python(spark, odd_dir):
    daily = tables.usage_daily(spark, odd_dir)
    expected = []
    for (month, contract), totals in seconds_by_category(daily.collect(), lambda d: (f"{d.Date:%Y-%m}", d.Contract)).items():
        favourites = [c for c, seconds in totals.items() if seconds == max(totals.values())]
        expected += [(month, contract, "-".join(sorted(totals)), favourite, sum(totals.values())) for favourite in favourites]
    got = [
        (r.Month, r.Contract, r.Taste, r.Most_watch, sum(r[c] or 0 for c in DEFAULT_USAGE.duration_columns()))
        for r in P.monthly_profile(daily).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_rfm_equals_plain_python(spark, odd_dir):
    start, end = dt.date(2022, 3, 1), dt.date(2022, 3, 31)
    daily = tables.usage_daily(spark, odd_dir).filter(F.col("Date").between(start, end))
    active = {}
    days = daily.collect()
    for day in days:
        active.setdefault(day.Contract, set()).add(day.Date)
    spent = seconds_by_category(days, lambda d: d.Contract)
    expected = {c: ((end - max(dates)).days, len(dates), sum(spent[c].values())) for c, dates in active.items()}
    got = {r.Contract: (r.Recency, r.Frequency, r.Monetary or 0) for r in R.rfm_segments(daily, start, end).collect()}
    assert got == expected


def test_filter_equals_multiset_difference(spark, odd_dir):
    log = tables.view_log(spark, odd_dir)
    flat = Q.validate(log)
    cols = ["file_name", "Contract", "AppName", "TotalDuration"]
    difference = flat.select(*cols).exceptAll(flat.filter(F.col("reason").isNotNull()).select(*cols))
    kept = flat.filter(F.col("reason").isNull()).select(*cols)
    assert rows(difference) == rows(kept)


def test_union_keeps_duplicates(spark, odd_dir):
    daily = tables.usage_daily(spark, odd_dir)
    assert daily.unionByName(daily).count() == 2 * daily.count()

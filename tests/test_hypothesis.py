"""Property-based checks of validation and the daily table against a plain-Python version.

The generated records (contracts, apps, durations, file names) are made up
for the test and deliberately include malformed values.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewsight.operators import daily as D
from viewsight.operators import quality as Q
from viewsight.sources.tables import VIEW_LOG_SCHEMA
from viewsight.spec import APP_CATEGORIES

FILE_NAMES = ["20220401.json", "20220402.json", "20220430.json", "20220431.json", "2022-04-16.json", "20220415_retry.json"]
CONTRACTS = ["A1", "B2", " A1", "a1", "C3" + unicodedata.lookup("FULLWIDTH DIGIT ONE"), "", "None", "xNULLx", " nan ", "NaN", None]
APPS = ["VOD", "KPLUS", "CHANNEL", "SPORT", "RELAX", "CHILD", "FIMS", "BHD", "vod", "VOD ", "GAME", "", None, "NULL"]
DURATIONS = ["0", "10", "-5", " 125", "+60", "1e3", "abc", "", None, "86400", "86401", "99999999999999999999", "-0", "NaN"]

records = st.lists(
    st.tuples(
        st.sampled_from(FILE_NAMES),
        st.booleans(),
        st.sampled_from(CONTRACTS),
        st.sampled_from(APPS),
        st.sampled_from(DURATIONS),
    ),
    min_size=0,
    max_size=40,
)


def _missing(v):
    return v is None or v == "" or "None" in v or "NULL" in v or v.strip(" \t\n\r\f\v").lower() == "nan"


def _integer(v):
    t = v.strip(" \t\n\r\f\v")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def _file_date(name):
    if len(name) != 13 or not name.endswith(".json") or not all("0" <= ch <= "9" for ch in name[:8]):
        return None
    try:
        return dt.date(int(name[:4]), int(name[4:6]), int(name[6:8]))
    except ValueError:
        return None


def python_daily(rows):
    cells = {}
    clean = 0
    for name, has_source, contract, app, duration in rows:
        day = _file_date(name)
        if not has_source or day is None or _missing(contract) or _missing(app) or _missing(duration):
            continue
        value = _integer(duration)
        if value is None:
            continue
        clean += 1
        category = APP_CATEGORIES.get(app)
        if category is None:
            continue
        key = (contract, day, category)
        cells[key] = cells.get(key, 0) + value
    daily = {}
    for (contract, day, category), total in cells.items():
        if 0 <= total <= 86400:
            daily.setdefault((contract, day), {})[category] = total
    return clean, daily


def spark_log(spark, rows, partitions):
    data = [
        (name, "i", "t", f"id{i}", 1, (contract, None, duration, app) if has_source else None)
        for i, (name, has_source, contract, app, duration) in enumerate(rows)
    ]
    return spark.createDataFrame(data, VIEW_LOG_SCHEMA).repartition(partitions)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, partitions=st.integers(min_value=1, max_value=4))
def test_daily_table_matches_plain_python(spark, rows, partitions):
    log = spark_log(spark, rows, partitions)
    clean = Q.clean_records(log)
    want_clean, want_daily = python_daily(rows)
    assert clean.count() == want_clean
    assert clean.count() + Q.rejected_records(log).count() == len(rows)
    got = {}
    for r in D.daily_wide(clean).collect():
        got[(r["Contract"], r["Date"])] = {
            c: r[f"{c}_Duration"] for c in ("Relax", "Movie", "Child", "Sport", "TV") if r[f"{c}_Duration"] is not None
        }
    assert got == want_daily

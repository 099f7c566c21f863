"""Operational jobs: daily file loads, reruns, CSV export, committed merges, incremental loads.

All viewing records here are made up for the test.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sql_check import compare
from viewsight.operators import daily as D
from viewsight.operators import quality as Q
from viewsight.plans import history, jobs, raw_log, stored_daily, stored_loads
from viewsight.sources import files, tables
from viewsight.sources.json_logs import read_log_directory
from viewsight.sources.tables import DAILY_USAGE_SCHEMA


def _rec(contract, app, duration):
    return json.dumps({"_index": "i", "_id": "x", "_source": {"Contract": contract, "AppName": app, "TotalDuration": duration}})


def write_logs(folder, day_files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in day_files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


BASE_FILES = {
    "20220401.json": [
        _rec("A", "VOD", 100),
        _rec("A", "VOD", "200"),
        _rec("A", "KPLUS", " 50"),
        _rec("B", "SPORT", "NULL"),
        "{not json",
        json.dumps({"_index": "i", "_id": "y"}),
        _rec("C", "CHILD", 90000),
    ],
    "20220402.json": [_rec("A", "RELAX", 10), _rec("B", "CHANNEL", "abc"), _rec("B", "CHANNEL", 20)],
    "20220431.json": [_rec("A", "VOD", 5)],
    "notes.txt": ["not a log"],
}


def rows_of(df):
    return {(r["Contract"], str(r["Date"])): tuple(r)[2:] for r in df.collect()}


def test_load_daily_usage_end_to_end(spark, scratch):
    log_dir = f"{scratch}/logs"
    write_logs(log_dir, BASE_FILES)
    written = jobs.load_daily_usage(spark, log_dir, f"{scratch}/daily", f"{scratch}/quarantine", f"{scratch}/csv")
    assert rows_of(written) == {
        ("A", "2022-04-01"): (None, 300, None, None, 50),
        ("A", "2022-04-02"): (10, None, None, None, None),
        ("B", "2022-04-02"): (None, None, None, None, 20),
    }
    reasons = {(r["file_name"], r["reason"]) for r in jobs.read_quarantine(spark, f"{scratch}/quarantine").collect()}
    assert reasons == {
        ("20220401.json", "bad_duration"),
        ("20220401.json", "no_source"),
        ("20220402.json", "bad_duration"),
        ("20220431.json", "bad_file_name"),
    }
    exported = files.read_csv(spark, f"{scratch}/csv", DAILY_USAGE_SCHEMA)
    assert rows_of(exported) == rows_of(written)
    # An existing CSV target is refused before anything is written.
    write_logs(log_dir, {"20220402.json": [_rec("A", "RELAX", 11)]})
    with pytest.raises(FileExistsError):
        jobs.load_daily_usage(spark, log_dir, f"{scratch}/daily", f"{scratch}/quarantine", f"{scratch}/csv")
    assert rows_of(files.read_partitioned_by_date(spark, f"{scratch}/daily", DAILY_USAGE_SCHEMA))[
        ("A", "2022-04-02")
    ] == (10, None, None, None, None)


def test_rerun_replaces_only_its_dates(spark, scratch):
    first = f"{scratch}/first"
    write_logs(first, {k: v for k, v in BASE_FILES.items() if k.endswith(".json")})
    jobs.load_daily_usage(spark, first, f"{scratch}/daily", f"{scratch}/q")
    second = f"{scratch}/second"
    write_logs(second, {"20220402.json": [_rec("Z", "VOD", 7)]})
    jobs.load_daily_usage(spark, second, f"{scratch}/daily", f"{scratch}/q")
    got = rows_of(files.read_partitioned_by_date(spark, f"{scratch}/daily", DAILY_USAGE_SCHEMA))
    assert got == {
        ("A", "2022-04-01"): (None, 300, None, None, 50),
        ("Z", "2022-04-02"): (None, 7, None, None, None),
    }


def test_corrected_files_replace_their_dates_and_rejects(spark, scratch):
    def load(name, day_files):
        write_logs(f"{scratch}/{name}", day_files)
        written = jobs.load_daily_usage(spark, f"{scratch}/{name}", f"{scratch}/daily", f"{scratch}/q")
        return rows_of(written), {(r["file_name"], r["reason"]) for r in jobs.read_quarantine(spark, f"{scratch}/q").collect()}

    load("first", {k: v for k, v in BASE_FILES.items() if k.endswith(".json")})
    # Now the first file has no usable record, and the second no rejected one.
    daily, rejects = load("second", {"20220401.json": [_rec("A", "VOD", "NULL")], "20220402.json": [_rec("A", "RELAX", 10)]})
    assert daily == {("A", "2022-04-02"): (10, None, None, None, None)}
    assert rejects == {("20220401.json", "bad_duration"), ("20220431.json", "bad_file_name")}
    os.makedirs(f"{scratch}/third")
    open(f"{scratch}/third/20220402.json", "w").close()
    assert load("third", {})[0] == {}
    # Readers that know nothing of this library see the same rows.
    assert spark.read.parquet(f"{scratch}/daily").count() == 0
    assert spark.read.parquet(f"{scratch}/q").count() == 2


def test_odd_names_of_emptied_partitions(spark, scratch):
    names = ["a b%20/c=é.json", "2022:04.json"]
    rows = spark.createDataFrame([(i, name) for i, name in enumerate([*names, "other"])], "i long, name string")
    files.replace_partitions(rows, f"{scratch}/t", rows, "name")
    assert spark.read.parquet(f"{scratch}/t").count() == 3
    files.replace_partitions(rows.filter("i = 1"), f"{scratch}/t", rows.filter("i < 2"), "name")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == [(1, names[1]), (2, "other")]


def test_new_files_are_loaded_once_over_several_runs(spark, small_dir, scratch):
    log = tables.view_log(spark, small_dir)
    part = jobs.load_new_files(log, f"{scratch}/work", max_files=5)
    assert part.select("Date").distinct().count() <= 5
    result = jobs.load_new_files(log, f"{scratch}/work")
    assert not compare(result, small_dir, raw_log.DAILY_USAGE_LOAD_SQL)
    finished = [r[0] for r in spark.read.parquet(f"{scratch}/work/finished").collect()]
    assert sorted(finished) == sorted(r[0] for r in log.select("file_name").dropna().distinct().collect())
    jobs.load_new_files(log, f"{scratch}/work")
    assert spark.read.parquet(f"{scratch}/work/finished").count() == len(finished)


@pytest.mark.parametrize(
    "load, sql",
    [
        (stored_loads.daily_usage_load, raw_log.DAILY_USAGE_LOAD_SQL),
        (stored_loads.monthly_profile, stored_daily.MONTHLY_PROFILE_SQL),
        (stored_loads.daily_usage_upsert, history.DAILY_USAGE_UPSERT_SQL),
    ],
)
def test_stored_tables_match_their_sql(spark, small_dir, odd_dir, load, sql):
    for folder in (small_dir, odd_dir):
        assert not compare(load(spark, folder), folder, sql)


def test_sums_that_overflow_on_the_way_are_exact(spark):
    huge = 2**63 - 1
    rows = [("A", "VOD", x) for x in (huge, huge, -huge, 100 - huge)]
    clean = spark.createDataFrame(rows, "Contract string, AppName string, TotalDuration long").withColumn("Date", F.lit("2022-04-01").cast("date"))
    assert rows_of(D.daily_wide(clean)) == {("A", "2022-04-01"): (None, 100, None, None, None)}
    assert [r["TotalDuration"] for r in D.category_totals(clean).collect()] == [100]


def test_empty_directory_gives_empty_table(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    log = read_log_directory(spark, f"{scratch}/empty")
    assert log.count() == 0
    daily = D.daily_wide(Q.clean_records(log))
    assert daily.columns == DAILY_USAGE_SCHEMA.fieldNames()
    assert daily.count() == 0


def test_merge_is_idempotent_and_failed_run_keeps_previous(spark, scratch):
    root = f"{scratch}/table"
    stored = spark.createDataFrame(
        [("A", "2022-04-01", 1, None, None, None, None), ("A", "2022-04-01", 1, None, None, None, None),
         ("B", "2022-04-01", 2, None, None, None, None), ("C", "2022-04-02", 3, None, None, None, None)],
        "Contract string, Date string, Relax_Duration bigint, Movie_Duration bigint, Child_Duration bigint, "
        "Sport_Duration bigint, TV_Duration bigint",
    ).withColumn("Date", F.to_date("Date"))
    fresh = spark.createDataFrame(
        [("A", "2022-04-01", 9, None, None, None, None)],
        "Contract string, Date string, Relax_Duration bigint, Movie_Duration bigint, Child_Duration bigint, "
        "Sport_Duration bigint, TV_Duration bigint",
    ).withColumn("Date", F.to_date("Date"))
    jobs.merge_daily_table(spark, root, fresh, initial=stored)
    first = sorted(tuple(r) for r in files.read_snapshot(spark, root, DAILY_USAGE_SCHEMA).collect())
    assert [(r[0], r[2]) for r in first] == [("A", 9), ("B", 2), ("C", 3)]
    jobs.merge_daily_table(spark, root, fresh)
    again = sorted(tuple(r) for r in files.read_snapshot(spark, root, DAILY_USAGE_SCHEMA).collect())
    assert again == first
    broken = fresh.withColumn("Relax_Duration", F.raise_error(F.lit("load failed")).cast("bigint"))
    with pytest.raises(Exception):
        jobs.merge_daily_table(spark, root, broken)
    after = sorted(tuple(r) for r in files.read_snapshot(spark, root, DAILY_USAGE_SCHEMA).collect())
    assert after == first


def test_merge_writes_only_the_days_of_the_load(spark, scratch):
    root = f"{scratch}/days"
    columns = ", ".join(f"{name} bigint" for name in DAILY_USAGE_SCHEMA.fieldNames()[2:])

    def daily(*rows):
        table = spark.createDataFrame([(c, d, n, None, None, None, None) for c, d, n in rows], f"Contract string, Date string, {columns}")
        return table.withColumn("Date", F.to_date("Date"))

    def stored():
        return sorted((r[0], str(r[1]), r[2]) for r in files.read_snapshot(spark, root, DAILY_USAGE_SCHEMA).collect())

    first = jobs.merge_daily_table(spark, root, daily(("A", "2022-04-01", 1)), initial=daily(("B", "2022-04-02", 2), ("B", "2022-04-02", 2), ("C", None, 3)))
    assert stored() == [("A", "2022-04-01", 1), ("B", "2022-04-02", 2), ("C", "None", 3)]
    second = jobs.merge_daily_table(spark, root, daily(("D", "2022-04-02", 4), ("E", "2022-04-03", 5)))
    assert stored() == [("A", "2022-04-01", 1), ("B", "2022-04-02", 2), ("C", "None", 3), ("D", "2022-04-02", 4), ("E", "2022-04-03", 5)]
    days = files.committed_days(spark, root)
    assert (days["2022-04-01"], days["2022-04-02"], days["2022-04-03"]) == (first, second, second)
    jobs.merge_daily_table(spark, root, daily().limit(0))
    assert len(stored()) == 5


def test_incremental_load_resumes_without_double_counting(spark, scratch):
    arrivals = f"{scratch}/arrivals"
    names = ["20220401.json", "20220402.json", "20220431.json"]
    write_logs(arrivals, {names[0]: BASE_FILES[names[0]]})
    jobs.incremental_load(spark, arrivals, f"{scratch}/work")
    write_logs(arrivals, {n: BASE_FILES[n] for n in names[1:]})
    jobs.incremental_load(spark, arrivals, f"{scratch}/work")
    jobs.incremental_load(spark, arrivals, f"{scratch}/work")
    got = rows_of(jobs.read_incremental_table(spark, f"{scratch}/work"))
    full = rows_of(D.daily_wide(Q.clean_records(read_log_directory(spark, arrivals))))
    assert got == full
    assert got[("A", "2022-04-01")] == (None, 300, None, None, 50)


def test_build_monthly_profile_writes_table_and_csv(spark, scratch, odd_dir):
    daily = tables.usage_daily(spark, odd_dir)
    written = jobs.build_monthly_profile(spark, daily, f"{scratch}/profile", f"{scratch}/profile_csv")
    expected = stored_daily.monthly_profile(spark, odd_dir)
    def key(df):
        return sorted((r["Month"], r["Contract"], r["Most_watch"]) for r in df.collect())

    assert key(written) == key(expected)
    header = spark.read.text(f"{scratch}/profile_csv").first()[0]
    assert header.split(",")[:3] == ["Month", "Contract", "Child_Duration"]
    # A rerun with only March replaces March and keeps April.
    march = daily.filter(F.col("Date") < "2022-04-01")
    jobs.build_monthly_profile(spark, march, f"{scratch}/profile")
    months = {r[0] for r in spark.read.parquet(f"{scratch}/profile").select("Month").distinct().collect()}
    assert months == {"2022-03", "2022-04"}
    with pytest.raises(FileExistsError):
        jobs.build_monthly_profile(spark, daily, f"{scratch}/profile", f"{scratch}/profile_csv")


def test_csv_round_trip_keeps_nulls_empty_text_and_spaces(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("Contract", T.StringType()), T.StructField("n", T.LongType())])
    rows = [(" A1 ", 1), ("", 2), (None, 3), ("B,2", None)]
    files.write_csv(spark.createDataFrame(rows, schema), f"{scratch}/csv", single_file=True)
    parts = [p for p in os.listdir(f"{scratch}/csv") if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(f"{scratch}/csv", parts[0]), encoding="utf-8").read().splitlines()
    # NULL is an empty field; empty text is a quoted empty string; spaces stay.
    assert lines[0] == "Contract,n"
    assert set(lines[1:]) == {" A1 ,1", '"",2', ",3", '"B,2",'}
    back = Counter((r["Contract"], r["n"]) for r in files.read_csv(spark, f"{scratch}/csv", schema).collect())
    # Reading back, Spark's CSV reader turns both empty forms into NULL.
    assert back == Counter([(" A1 ", 1), (None, 2), (None, 3), ("B,2", None)])

"""Feed streams: restart from the checkpoint without loss or double counting."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sql_check import compare
from viewsight.plans import feed as feed_plans
from viewsight.sources import tables
from viewsight.streaming import messages as M


def stage_feed(small_dir, folder, parts=3):
    """Split the feed table into `parts` files by arrival order; returns their paths."""
    table = pq.read_table(tables.table_path(small_dir, "log_feed")).sort_by("seq")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"feed-{i:03d}.parquet.staged")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def arrive(path):
    os.rename(path, path[: -len(".staged")])


@pytest.fixture()
def staged(small_dir, scratch):
    folder = f"{scratch}/feed"
    return folder, stage_feed(small_dir, folder)


def test_hourly_distinct_is_within_error(spark, mid_dir):
    got = {r["window_start"]: r["approx_contracts"] for r in feed_plans.feed_approx_distinct_hourly(spark, mid_dir).collect()}
    parsed = M.on_time(M.parse(tables.log_feed(spark, mid_dir)))
    exact = {
        r["h"]: r["n"]
        for r in parsed.groupBy(F.window("event_time", "1 hour").start.alias("h"))
        .agg(F.countDistinct("Contract").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= (2 if n < 20 else 0.15 * n)


def test_feed_days_do_not_depend_on_session_time_zone(spark, small_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job in ("feed_daily_usage", "feed_late_messages"):
            result = getattr(feed_plans, job)(spark, small_dir)
            assert not compare(result, small_dir, getattr(feed_plans, job.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_impossible_dates_and_trailing_text_are_rejected(spark):
    """Payloads made up for the test."""
    source = '"_source": {"Contract": "ABC0000001", "AppName": "VOD", "TotalDuration": 5}}'
    texts = ['{"@timestamp": "2022-02-31T10:00:00Z", ' + source, '{"@timestamp": "2022-05-01T10:00:00Z", ' + source + " junk", '{"@timestamp": "2022-05-01T10:00:00Z", ' + source]
    rows = spark.createDataFrame(list(enumerate(texts)), "seq long, payload string").withColumn("ingest_ts", F.lit("2022-05-01 10:00:01").cast("timestamp"))
    assert [r.reason for r in M.parse(rows).orderBy("seq").collect()] == [M.BAD_TIMESTAMP, M.NOT_JSON, None]

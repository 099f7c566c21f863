"""Loads that write their tables and exports, and return what was stored.

Each takes the session and the folder holding the tables, and writes to a new folder under the
shared work folder. The functions of `viewsight.plans.jobs` behind them take locations of your own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewsight.operators import overview, profile
from viewsight.operators.activity import returning
from viewsight.operators.profile import month_of
from viewsight.operators.rfm import month_period
from viewsight.plans import jobs
from viewsight.plans import segment_history as segments
from viewsight.plans.feed import feed_latest_activity, feed_stream
from viewsight.plans.history import REBUILT_MONTH, STORED_MONTH, rebuilt_daily, union_daily_history
from viewsight.plans.raw_log import devices_per_contract
from viewsight.session import fresh_path, materialize
from viewsight.sources import files, tables
from viewsight.streaming.feed import first_viewings, run_first_viewings


def daily_usage_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily usage table of the raw log, stored with its rejected records and a CSV export."""
    work = fresh_path(spark, "daily_usage")
    return jobs.store_daily_usage(tables.view_log(spark, base_dir), f"{work}/daily", f"{work}/quarantine", f"{work}/csv")


def monthly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly profile of the stored daily table, stored with a CSV export."""
    work = fresh_path(spark, "monthly_profile")
    return jobs.build_monthly_profile(spark, tables.usage_daily(spark, base_dir), f"{work}/profile", f"{work}/csv")


def monthly_profile_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly profile of the stored daily table, loaded month by month, each with its own CSV export."""
    work, daily = fresh_path(spark, "monthly_profile_load"), tables.usage_daily(spark, base_dir)
    for row in daily.select(month_of("Date").alias("month")).distinct().orderBy("month").collect():
        jobs.load_profile_month(daily, row["month"], f"{work}/profile", f"{work}/csv")
    return jobs.read_profile(spark, f"{work}/profile", profile.monthly_profile(daily).schema)


def subscriber_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per subscriber from the stored table, the raw log and the live feed, stored as a table that reruns replace."""
    months = {"march_segment": month_period(STORED_MONTH), "april_segment": month_period(REBUILT_MONTH)}
    rows = overview.subscriber_overview(
        union_daily_history(spark, base_dir), devices_per_contract(spark, base_dir), feed_latest_activity(spark, base_dir), months
    )
    root = fresh_path(spark, "subscriber_overview")
    files.replace_table(rows, root)
    return files.read_replaced(spark, root, rows.schema)


def segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment of every subscriber on each day from 30 March to 30 April 2022; the last day is added as in daily use."""
    root, last = fresh_path(spark, "segment_history"), month_period(REBUILT_MONTH)[1]
    daily = materialize(union_daily_history(spark, base_dir), "daily-history")
    segments.start(daily, root, month_period(STORED_MONTH)[0] + dt.timedelta(segments.PERIOD_DAYS - 1), last - dt.timedelta(1))
    segments.add_day(daily, root, last)
    return segments.read(spark, root)


def feed_returning_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers who came back to the live feed 15 days or more after their last viewing, stored as a table that reruns replace."""
    work = fresh_path(spark, "feed_returns")
    run_first_viewings(feed_stream(spark, base_dir), f"{work}/first", f"{work}/checkpoint")
    returns = returning(first_viewings(spark, f"{work}/first"), union_daily_history(spark, base_dir))
    files.replace_table(returns, f"{work}/returns")
    return files.read_replaced(spark, f"{work}/returns", returns.schema)


def daily_usage_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily table after a fresh load of the raw log was merged into it."""
    root = fresh_path(spark, "daily_merged")
    jobs.merge_daily_table(spark, root, rebuilt_daily(spark, base_dir), initial=tables.usage_daily(spark, base_dir))
    return files.read_snapshot(spark, root, tables.DAILY_USAGE_SCHEMA)


def incremental_log_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily usage table of the raw log, loaded some files at a time in the order of their names."""
    return jobs.load_new_files(tables.view_log(spark, base_dir), fresh_path(spark, "incremental_load"))

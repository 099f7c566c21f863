"""Plan shape: single-exchange aggregates, pruning and pushdown at the scan, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io

import pytest

from viewsight.plans import history, raw_log, stored_daily


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan_text(df) -> str:
    """The physical plan as printed by explain()."""
    return _explain(df, "simple")


def formatted(df) -> str:
    return _explain(df, "formatted")


def test_daily_load_is_one_exchange_with_pruned_scan(spark, small_dir):
    df = raw_log.daily_usage_load(spark, small_dir)
    text = formatted(df)
    assert plan_text(df).count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<file_name:string,_source:struct<Contract:string,TotalDuration:string,AppName:string>>" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize(
    "job",
    [stored_daily.monthly_profile, stored_daily.rfm_segments, stored_daily.rfm_by_month, stored_daily.taste_by_segment],
)
def test_profile_and_rfm_need_no_join(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "Join" not in text
    assert text.count("Exchange hashpartitioning") <= 2


def test_period_filter_reaches_the_scan(spark, small_dir):
    text = formatted(stored_daily.rfm_segments(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,2022-03-01), LessThanOrEqual(Date,2022-03-31)]" in text


def test_only_daily_files_of_the_month_are_read(spark, small_dir):
    for job in (history.heavy_viewers_top_k, history.log_to_segments):
        text = formatted(job(spark, small_dir))
        assert "GreaterThanOrEqual(file_name,20220401.json), LessThanOrEqual(file_name,20220430.json)" in text


def test_two_month_comparisons_are_one_aggregate(spark, small_dir):
    for job in (history.taste_changes, history.month_over_month_change, history.segment_migration):
        assert "Join" not in plan_text(job(spark, small_dir))


def test_building_plans_starts_no_job(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building plans")
    try:
        for job in (raw_log.daily_usage_load, raw_log.log_quality_report, stored_daily.monthly_profile,
                    stored_daily.rfm_by_month, history.daily_usage_upsert):
            job(spark, small_dir)
        assert list(tracker.getJobIdsForGroup("plan-only")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_no_python_udf_except_key_normalisation(spark, small_dir):
    for job in (raw_log.clean_log, raw_log.daily_usage_load, stored_daily.box_outliers, history.top_contracts_per_category):
        text = plan_text(job(spark, small_dir))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "ArrowEvalPython" in plan_text(raw_log.contract_key_variants(spark, small_dir))


def test_upsert_and_reconciliation_shuffle_once_per_key(spark, small_dir):
    # The rebuilt daily table has its own aggregate exchange; merging adds one more.
    for job in (history.daily_usage_upsert, history.daily_load_reconciliation):
        text = plan_text(job(spark, small_dir))
        assert "Join" not in text
        assert text.count("Exchange hashpartitioning") == 2

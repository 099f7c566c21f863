"""Properties promised by the jobs: idempotence, partitions of the input, conserved totals."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from viewsight.operators import history as H
from viewsight.plans import feed, history, raw_log, stored_daily
from viewsight.sources import tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedup_is_idempotent(spark, odd_dir):
    once = stored_daily.daily_rows_dedup(spark, odd_dir)
    assert rows(once.distinct()) == rows(once)


def test_upsert_is_idempotent(spark, odd_dir):
    fresh = history.rebuilt_daily(spark, odd_dir)
    merged = history.daily_usage_upsert(spark, odd_dir)
    assert rows(H.upsert(merged, fresh)) == rows(merged)


def test_kept_and_removed_cells_partition_all_cells(spark, odd_dir):
    all_cells = raw_log.daily_category_totals(spark, odd_dir)
    kept = raw_log.daily_usage_long(spark, odd_dir)
    removed = raw_log.cells_out_of_range(spark, odd_dir).drop("side")
    assert rows(kept.unionByName(removed)) == rows(all_cells)


def test_rejections_and_clean_rows_cover_the_log(spark, odd_dir):
    total = tables.view_log(spark, odd_dir).count()
    rejected = raw_log.count_missing(spark, odd_dir).agg(F.sum("rows")).first()[0]
    assert rejected + raw_log.clean_log(spark, odd_dir).count() == total
    report = raw_log.log_quality_report(spark, odd_dir).agg(F.sum("records"), F.sum("cells_kept")).first()
    assert report[0] == total
    assert report[1] == raw_log.daily_usage_long(spark, odd_dir).count()


def test_monetary_totals_are_conserved(spark, odd_dir):
    daily = tables.usage_daily(spark, odd_dir)
    cols = [c for c in daily.columns if c.endswith("_Duration")]
    total = daily.select(sum(F.coalesce(F.sum(c), F.lit(0)) for c in cols)).first()[0]
    assert stored_daily.contract_totals(spark, odd_dir).agg(F.sum("Monetary")).first()[0] == total


def test_history_is_both_parts(spark, odd_dir):
    stored = tables.usage_daily(spark, odd_dir).filter(F.col("Date") < "2022-04-01").count()
    rebuilt = history.rebuilt_month(spark, odd_dir).count()
    assert history.union_daily_history(spark, odd_dir).count() == stored + rebuilt


def test_every_feed_message_is_ingested_or_rejected_once(spark, odd_dir):
    messages = tables.log_feed(spark, odd_dir).count()
    ingested = feed.feed_ingest(spark, odd_dir)
    rejected = feed.feed_rejected_messages(spark, odd_dir)
    assert ingested.count() + rejected.count() == messages
    assert ingested.join(rejected, "seq").count() == 0

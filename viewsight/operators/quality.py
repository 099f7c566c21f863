"""Validation of raw viewing records.

Records are validated in one narrow pass: no shuffle, no job while the plan is
built. Removal is a filter, so every copy of a valid record stays and every
copy of a rejected one goes (removal is not de-duplication).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.functions.validation import date_from_file_name, parse_integer, rejection_reason
from viewsight.session import materialize
from viewsight.spec import DEFAULT_USAGE, UsageSpec

SOURCE_FIELDS = ("Contract", "Mac", "TotalDuration", "AppName")


def flatten_envelope(log: DataFrame) -> DataFrame:
    """Lift the `_source` fields to top-level columns, text unchanged."""
    return log.select("file_name", *[F.col(f"_source.{f}").alias(f) for f in SOURCE_FIELDS])


def validate(log: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Flattened records with `Date` (from the file name), parsed `Duration` and `reason`.

    `reason` is NULL for a usable record, otherwise the first failing test.
    """
    flat = log.select(
        "file_name",
        F.col("_source").isNotNull().alias("_has_source"),
        *[F.col(f"_source.{f}").alias(f) for f in SOURCE_FIELDS],
    )
    dated = flat.select(
        "*",
        date_from_file_name("file_name").alias("Date"),
        parse_integer("TotalDuration").alias("Duration"),
    )
    return dated.withColumn(
        "reason",
        rejection_reason(
            F.col("_has_source"),
            F.col("Date"),
            F.col("Contract"),
            F.col("AppName"),
            F.col("TotalDuration"),
            F.col("Duration"),
            spec,
        ),
    ).drop("_has_source")


def clean_records(log: DataFrame, spec: UsageSpec = DEFAULT_USAGE, keep_mac: bool = False) -> DataFrame:
    """Valid records: Date, Contract, AppName (raw text) and the parsed TotalDuration."""
    cols = ["Date", "Contract", "AppName", F.col("Duration").alias("TotalDuration")]
    if keep_mac:
        cols.append("Mac")
    return validate(log, spec).filter(F.col("reason").isNull()).select(*cols)


def rejected_records(log: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Rejected records with their raw text and the first reason."""
    return (
        validate(log, spec)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "Contract", "AppName", "TotalDuration", "reason")
    )


def count_rejections(log: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Rejected records per reason (one aggregate, combined map-side)."""
    return rejected_records(log, spec).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def file_dates(log: DataFrame) -> DataFrame:
    """One row per file name: its day (NULL when undatable) and record count."""
    return (
        log.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("file_name", date_from_file_name("file_name").alias("Date"), "records")
    )


def duplicate_records(log: DataFrame) -> DataFrame:
    """Records exported two or more times (all columns equal, NULL matching NULL).

    Record hashes are counted first, so that only records with a repeated hash
    are compared in full. The repeated hashes are stored: their size is then
    known, and a short list is sent to the scan instead of shuffling the log.
    """
    cols = log.columns
    record = F.xxhash64(*cols).alias("_hash")
    repeated = log.groupBy(record).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") >= 2).select("_hash")
    suspects = log.select("*", record).join(materialize(repeated, "repeated-records"), "_hash", "left_semi")
    return (
        suspects.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("file_name", "_id", F.col("_source.Contract").alias("Contract"), "copies")
    )

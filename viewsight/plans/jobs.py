"""Operational jobs: load daily files, build the monthly profile, merge loads, load incrementally.

These jobs own their outputs: they write tables and exports to locations the
caller names. Run them from the command line with
``python -m viewsight.plans.jobs <command> ...`` (see `main`).
"""

from __future__ import annotations

import argparse
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewsight.functions.validation import date_from_file_name
from viewsight.operators import daily as D
from viewsight.operators import history as H
from viewsight.operators import profile as P
from viewsight.operators import quality as Q
from viewsight.operators.rfm import month_period
from viewsight.session import configure, materialize
from viewsight.sources import files
from viewsight.sources.json_logs import ENVELOPE_SCHEMA, read_log_directory
from viewsight.sources.tables import DAILY_USAGE_SCHEMA, SOURCE_SCHEMA
from viewsight.spec import DEFAULT_USAGE, UsageSpec
from viewsight.streaming.sinks import run_available, write_batch

QUARANTINE_COLUMNS = ["file_name", "Contract", "AppName", "TotalDuration", "reason"]


def load_daily_usage(
    spark: SparkSession,
    log_dir: str,
    table_path: str,
    quarantine_path: str,
    csv_path: str | None = None,
    overwrite_csv: bool = False,
    glob: str = "*.json",
    spec: UsageSpec = DEFAULT_USAGE,
) -> DataFrame:
    """Turn a directory of daily JSON files into the stored daily usage table, as `store_daily_usage` does.

    A file that has become empty counts as loaded too.
    """
    log = read_log_directory(spark, log_dir, glob)
    # Files without a record have no row, so the names come from the listing.
    names = spark.createDataFrame([(unquote(path.rsplit("/", 1)[-1]),) for path in log.inputFiles()], "file_name string")
    return store_daily_usage(log, table_path, quarantine_path, csv_path, overwrite_csv, names, spec)


def store_daily_usage(
    log: DataFrame,
    table_path: str,
    quarantine_path: str,
    csv_path: str | None = None,
    overwrite_csv: bool = False,
    file_names: DataFrame | None = None,
    spec: UsageSpec = DEFAULT_USAGE,
) -> DataFrame:
    """Write the daily usage table, the rejected records and a CSV export of a raw log.

    * rejected records go to `quarantine_path` with their reason, partitioned by file name;
    * the daily table is written partitioned by Date;
    * a rerun replaces all dates and files that the log carries (`file_names`, or those of its
      records), also those that have no usable or no rejected record any more;
    * optionally a CSV export (header, NULL as an empty field); an existing
      CSV target is refused before anything is written unless
      `overwrite_csv` is set.

    Returns the stored daily table.
    """
    spark = log.sparkSession
    if csv_path and not overwrite_csv and files.path_exists(spark, csv_path):
        raise FileExistsError(f"CSV target exists: {csv_path} (pass overwrite_csv=True to replace it)")
    names = (log if file_names is None else file_names).select("file_name").distinct()
    days = names.select(date_from_file_name("file_name").alias("Date")).filter(F.col("Date").isNotNull())
    # Two column-pruned scans (rejects, then daily rows) instead of caching
    # the whole validated log: rejects are a small share, and a cache of the
    # full raw log would not fit at scale.
    validated = Q.validate(log, spec)
    rejects = validated.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    files.replace_partitions(rejects, quarantine_path, names, "file_name")
    clean = validated.filter(F.col("reason").isNull()).select(
        "Date", "Contract", "AppName", F.col("Duration").alias("TotalDuration")
    )
    files.replace_partitions(D.daily_wide(clean, spec), table_path, days)
    written = files.read_partitioned_by_date(spark, table_path, DAILY_USAGE_SCHEMA)
    if csv_path:
        files.write_csv(written, csv_path, overwrite=overwrite_csv)
    return written


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected records stored by `store_daily_usage`."""
    schema = ", ".join(f"{name} string" for name in QUARANTINE_COLUMNS)
    return spark.read.schema(schema).parquet(quarantine_path).select(*QUARANTINE_COLUMNS)


def load_new_files(
    log: DataFrame, work_dir: str, files_per_batch: int = 8, max_files: int | None = None, spec: UsageSpec = DEFAULT_USAGE
) -> DataFrame:
    """Load the files of a stored log that are not loaded yet, in the order of their names.

    Each batch of files is stored as by `store_daily_usage` and then recorded in
    `work_dir/finished`. A day comes from one file only, so a batch that was stopped before
    it was recorded is stored again with the same result. `max_files` ends a run early; the
    next one goes on from there. Returns the stored daily table.
    """
    spark = log.sparkSession
    names = log.select("file_name").filter(F.col("file_name").isNotNull()).distinct()
    finished = f"{work_dir}/finished"
    if files.path_exists(spark, finished):
        names = names.join(spark.read.schema("file_name string").parquet(finished), "file_name", "left_anti")
    # One name for each daily file.
    waiting = sorted(row["file_name"] for row in names.collect())[:max_files]
    for i in range(0, len(waiting), files_per_batch):
        batch = waiting[i : i + files_per_batch]
        store_daily_usage(log.filter(F.col("file_name").isin(batch)), f"{work_dir}/daily", f"{work_dir}/quarantine", spec=spec)
        spark.createDataFrame([(name,) for name in batch], "file_name string").coalesce(1).write.mode("append").parquet(finished)
    return read_incremental_table(spark, work_dir)


def build_monthly_profile(
    spark: SparkSession,
    daily: DataFrame,
    table_path: str,
    csv_path: str | None = None,
    overwrite_csv: bool = False,
    spec: UsageSpec = DEFAULT_USAGE,
) -> DataFrame:
    """Write the monthly profile partitioned by Month (a rerun replaces its months) and export CSV."""
    if csv_path and not overwrite_csv and files.path_exists(spark, csv_path):
        raise FileExistsError(f"CSV target exists: {csv_path}")
    profile = P.monthly_profile(daily, spec)
    (
        profile.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Month")
        .parquet(table_path)
    )
    written = spark.read.schema(profile.schema).parquet(table_path).select(*profile.columns)
    if csv_path:
        files.write_csv(written, csv_path, overwrite=overwrite_csv)
    return written


def load_profile_month(daily: DataFrame, month: str, table_path: str, csv_path: str, spec: UsageSpec = DEFAULT_USAGE) -> None:
    """Store the profile of one 'yyyy-MM' month of a daily table, and export it as CSV to its own folder.

    The table is partitioned by Month. Loading a month again replaces its rows and its export and leaves other
    months alone; both end up empty if the daily table has no rows of that month any more.
    """
    spark = daily.sparkSession
    target = f"{table_path}/Month={month}"
    rows = daily.filter(F.col("Date").between(*map(F.lit, month_period(month))))
    profile = P.monthly_profile(rows, spec)
    if rows.isEmpty():
        profile.drop("Month").write.mode("overwrite").parquet(target)
    else:
        profile.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Month").parquet(table_path)
    written = read_profile(spark, table_path, profile.schema).filter(F.col("Month") == month)
    files.write_csv(written, f"{csv_path}/{month}", overwrite=True)


def read_profile(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The stored profile table, in the order of `schema`."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def merge_daily_table(spark: SparkSession, table_root: str, fresh: DataFrame, initial: DataFrame | None = None) -> str:
    """Merge a fresh daily load into a committed table of days; returns the id of the commit.

    Only the days of the load are read and written again. They become current
    when their commit record is written: a failed run leaves the table as it
    was, and rerunning with the same fresh rows gives the same content.
    `initial` seeds a table that has no commit yet.
    """
    fresh = materialize(fresh, "daily-load")
    if initial is not None and not files.committed_days(spark, table_root):
        return files.write_snapshot(H.upsert(initial, fresh), table_root)
    days = [row["Date"] for row in fresh.select("Date").distinct().collect()]
    touched = F.col("Date").isin(days) | F.col("Date").isNull()
    current = files.read_snapshot(spark, table_root, DAILY_USAGE_SCHEMA).filter(touched)
    return files.write_snapshot(H.upsert(current, fresh), table_root)


def incremental_load(
    spark: SparkSession,
    arrivals_dir: str,
    work_dir: str,
    files_per_batch: int = 1,
    glob: str = "*.json",
    spec: UsageSpec = DEFAULT_USAGE,
) -> None:
    """Load daily files as they arrive; resumable, each file counted exactly once.

    A Structured Streaming file source records which files are done in its
    checkpoint (`work_dir/checkpoint`) and resumes from the first unprocessed
    file after a stop. Each micro-batch appends its clean records to a
    staging table keyed by batch id (a replayed batch overwrites its own
    folder), then rebuilds the daily rows of the dates that batch touched
    from all staged records of those dates, replacing those date partitions
    of `work_dir/daily`.
    """
    stream = (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .json(arrivals_dir)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            "_index",
            "_type",
            "_id",
            "_score",
            F.col("_source").cast(SOURCE_SCHEMA).alias("_source"),
        )
    )
    staging = f"{work_dir}/staging"
    quarantine = f"{work_dir}/quarantine"
    daily_path = f"{work_dir}/daily"

    def sink(batch: DataFrame, batch_id: int) -> None:
        validated = Q.validate(batch, spec).persist()
        try:
            write_batch(validated.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine, batch_id)
            clean = validated.filter(F.col("reason").isNull()).select(
                "Date", "Contract", "AppName", F.col("Duration").alias("TotalDuration")
            )
            # Staged by batch, then by day: a replayed batch whose staging was
            # committed is not written again, and rebuilding a day reads only
            # that day's folders.
            target = f"{staging}/batch_id={batch_id}"
            if not files.committed(spark, target):
                clean.write.mode("overwrite").partitionBy("Date").parquet(target)
            touched = [r["Date"] for r in clean.select("Date").distinct().collect()]
        finally:
            validated.unpersist()
        if not touched:
            return
        staged = spark.read.option("basePath", staging).parquet(staging).filter(F.col("Date").isin(touched))
        files.write_partitions(D.daily_wide(staged.drop("batch_id"), spec), daily_path)

    run_available(stream, sink, f"{work_dir}/checkpoint", "append")


def read_incremental_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The daily table maintained by `incremental_load` (empty before the first file)."""
    try:
        return files.read_partitioned_by_date(spark, f"{work_dir}/daily", DAILY_USAGE_SCHEMA)
    except AnalysisException:
        return spark.createDataFrame([], DAILY_USAGE_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewsight.plans.jobs", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("daily-load", help="daily JSON files -> daily usage table (+ quarantine, CSV)")
    load.add_argument("--input", required=True, help="folder of daily YYYYMMDD.json files")
    load.add_argument("--table", required=True, help="output folder of the daily table (partitioned by Date)")
    load.add_argument("--quarantine", required=True, help="output folder of rejected records")
    load.add_argument("--csv", help="optional CSV export folder")
    load.add_argument("--overwrite-csv", action="store_true")
    prof = sub.add_parser("monthly-profile", help="daily table -> monthly profile table (+ CSV)")
    prof.add_argument("--daily", required=True, help="folder of the daily table (Parquet)")
    prof.add_argument("--table", required=True)
    prof.add_argument("--csv")
    prof.add_argument("--overwrite-csv", action="store_true")
    prof.add_argument("--month", help="load only this yyyy-MM month; its CSV goes to a folder of its own and is replaced (needs --csv)")
    inc = sub.add_parser("incremental-load", help="load daily files as they arrive (resumable)")
    inc.add_argument("--input", required=True)
    inc.add_argument("--work", required=True, help="folder for checkpoint, staging and the daily table")
    inc.add_argument("--files-per-batch", type=int, default=1)
    args = parser.parse_args(argv)
    if args.command == "monthly-profile" and args.month and not args.csv:
        parser.error("--month needs --csv")

    spark = configure(SparkSession.builder.appName(f"viewsight {args.command}").getOrCreate())
    if args.command == "daily-load":
        load_daily_usage(spark, args.input, args.table, args.quarantine, args.csv, args.overwrite_csv)
    elif args.command == "monthly-profile":
        daily = files.read_partitioned_by_date(spark, args.daily, DAILY_USAGE_SCHEMA)
        if args.month:
            load_profile_month(daily, args.month, args.table, args.csv)
        else:
            build_monthly_profile(spark, daily, args.table, args.csv, args.overwrite_csv)
    else:
        incremental_load(spark, args.input, args.work, args.files_per_batch)


if __name__ == "__main__":
    main()

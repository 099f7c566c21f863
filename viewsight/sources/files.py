"""File sinks: CSV export, date-partitioned daily tables and committed snapshots.

Every writer is a distributed Spark write; none funnels rows through the
driver. Single-file CSV output is opt-in because it serialises the write into
one task.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.session import materialize


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a listing, no data read)."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to `folder` completed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def write_csv(df: DataFrame, path: str, overwrite: bool = False, single_file: bool = False) -> None:
    """Write CSV with a header line; NULL becomes an empty field.

    An existing target is an error unless `overwrite` is asked. `single_file`
    writes one part file (one writing task, after a shuffle that keeps the
    upstream stage parallel) for small hand-off extracts only.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export back with a declared schema.

    Empty fields are NULL; Spark's reader also returns NULL for a quoted
    empty string, so empty text does not survive a round trip as text.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_partitions(df: DataFrame, path: str, column: str = "Date") -> None:
    """Write a table partitioned by `column`; a rerun replaces only the partitions it carries.

    Dynamic partition overwrite keeps days that are absent from `df`, so
    reloading one day's files never touches the rest of the table. Adaptive execution
    splits large partitions over tasks of even size and puts small ones together.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, loaded: DataFrame, column: str = "Date") -> None:
    """Replace every partition named in `loaded` by its rows in `df`, also those that have none any more.

    The rows are computed before the table is touched. An emptied partition keeps its folder, without rows.
    """
    spark = df.sparkSession
    rows = materialize(df, "load")
    write_partitions(rows, path, column)
    gone = loaded.select(column).distinct().join(rows.select(column).distinct(), column, "left_anti")
    stored = spark.read.schema(df.schema).parquet(path)
    stale = stored.filter(F.col(column).isin([row[0] for row in gone.collect()])).select(F.col("_metadata.file_path").alias("file"))
    for folder in {unquote(row["file"].rsplit("/", 1)[0]) for row in stale.distinct().collect()}:
        spark.createDataFrame([], df.drop(column).schema).write.mode("overwrite").parquet(folder)


def read_partitioned_by_date(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a date-partitioned table back in the declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# A committed table of days: a write puts the days it carries under snapshots/snapshot=<id>,
# and its commit record lists which snapshot holds each day of the table. Nothing written is
# visible before that record is, so a failed run leaves the table as it was.

NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _commit_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, root: str) -> str:
    """Replace the days that `df` carries in the table at `root`; all others stay where they are."""
    spark = df.sparkSession
    days = committed_days(spark, root)
    commit = _commit_id()
    target = f"{root}/snapshots/snapshot={commit}"
    write_partitions(df, target)
    day = F.coalesce(F.col("Date").cast("string"), F.lit(NO_DAY)).alias("day")
    written = spark.read.schema(df.schema).parquet(target).select(day).distinct().collect()
    days |= {row["day"]: commit for row in written}
    record = spark.createDataFrame(list(days.items()), "day string, snapshot string")
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/commits/commit={commit}")
    return commit


def committed_days(spark: SparkSession, root: str) -> dict[str, str]:
    """The snapshot that holds each day of the table, by its newest commit (none before the first)."""
    try:
        commits = spark.read.schema("day string, snapshot string, commit string").json(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a table that cannot be read is not an empty one
        return {}
    newest = commits.agg(F.max("commit")).first()[0]
    return {row["day"]: row["snapshot"] for row in commits.filter(F.col("commit") == newest).collect()}


def read_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The committed current content of a table of days (empty when none)."""
    folders = [f"{root}/snapshots/snapshot={commit}/Date={day}" for day, commit in committed_days(spark, root).items()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/snapshots").parquet(*folders).select(*schema.fieldNames())


# A table that is replaced as a whole: each write is a new version, current once its commit record is written.


def replace_table(df: DataFrame, root: str) -> str:
    """Make `df` the content of the table at `root`; readers see the old content until it is complete."""
    version = _commit_id()
    df.write.parquet(f"{root}/versions/version={version}")
    record = df.sparkSession.createDataFrame([(version,)], "version string")
    record.coalesce(1).write.mode("append").json(f"{root}/commits")
    return version


def read_replaced(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current content of a table written by `replace_table`."""
    version = spark.read.schema("version string").json(f"{root}/commits").agg(F.max("version")).first()[0]
    return spark.read.schema(schema).parquet(f"{root}/versions/version={version}")

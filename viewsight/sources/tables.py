"""Readers of the stored tables: raw view log, live feed, daily usage, app catalog.

Each reader takes the folder that holds the tables and declares the schema it
expects, so a scan never infers types and only the projected columns are read
(Parquet column pruning and filter pushdown happen at the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewsight.spec import DEFAULT_USAGE

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("TotalDuration", T.StringType()),
        T.StructField("AppName", T.StringType()),
    ]
)

# Raw records as exported from the search index, with the daily file's name.
VIEW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_score", T.LongType()),
        T.StructField("_source", SOURCE_SCHEMA),
    ]
)

LOG_FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

DAILY_USAGE_SCHEMA = T.StructType(
    [T.StructField("Contract", T.StringType()), T.StructField("Date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in DEFAULT_USAGE.daily_columns()]
)

APP_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("app_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_mapped", T.BooleanType()),
    ]
)

SCHEMAS = {
    "view_log": VIEW_LOG_SCHEMA,
    "log_feed": LOG_FEED_SCHEMA,
    "usage_daily": DAILY_USAGE_SCHEMA,
    "app_catalog": APP_CATALOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def view_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "view_log")


def log_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_feed")


def usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "usage_daily")


def app_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_catalog")

"""Parsing and validation of live-feed messages.

A message's payload is JSON text with `@timestamp` (UTC, yyyy-MM-ddTHH:mm:ssZ)
and a `_source` object holding the same record fields as the daily files.
Parsing uses a declared schema in which every leaf is text, so a JSON number
keeps its text and never fails the record; the usual record tests then
apply. All of this is built-in expressions, shared by the streaming and the
batch jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsight.functions.categories import category_of
from viewsight.functions.validation import is_missing_text, parse_integer
from viewsight.spec import DEFAULT_USAGE, UsageSpec

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("@timestamp", T.StringType()),
        T.StructField(
            "_source",
            T.StructType(
                [
                    T.StructField("Contract", T.StringType()),
                    T.StructField("Mac", T.StringType()),
                    T.StructField("TotalDuration", T.StringType()),
                    T.StructField("AppName", T.StringType()),
                ]
            ),
        ),
    ]
)

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

NOT_JSON = "not_json"
NO_SOURCE = "no_source"
BAD_TIMESTAMP = "bad_timestamp"
BAD_CONTRACT = "bad_contract"
BAD_APP = "bad_app"
BAD_DURATION = "bad_duration"

# A message is late when it arrives more than this long after its event.
LATE_AFTER_SECONDS = 24 * 3600


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object; parsing alone would accept an object followed by other text."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.json_object_keys(text).isNotNull() & alone & text.rlike(r"\}\s*$")


def parse(feed: DataFrame, spec: UsageSpec = DEFAULT_USAGE) -> DataFrame:
    """Feed rows with parsed fields, `reason` (NULL when valid) and lateness.

    Added columns: event_time (timestamp), event_date (UTC date), Contract,
    Mac, AppName, TotalDuration (text), Duration (parsed integer), Category,
    reason and is_late.
    """
    payload = F.col("payload")
    # Parse once into its own column; the fields below read the parsed
    # document instead of re-parsing the text for every field.
    docs = feed.select(
        "*",
        is_json_object(payload).alias("_is_object"),
        F.from_json(payload, PAYLOAD_SCHEMA).alias("_doc"),
    )
    stamp = F.col("_doc")["@timestamp"]
    src = F.col("_doc")["_source"]
    fields = docs.select(
        *feed.columns,
        "_is_object",
        src.isNotNull().alias("_has_source"),
        stamp.alias("_stamp"),
        src["Contract"].alias("Contract"),
        src["Mac"].alias("Mac"),
        src["AppName"].alias("AppName"),
        src["TotalDuration"].alias("TotalDuration"),
    )
    stamp_ok = F.col("_stamp").rlike(TIMESTAMP_PATTERN)
    parsed = fields.select(
        "*",
        F.when(stamp_ok, F.try_to_timestamp(F.col("_stamp"), F.lit(TIMESTAMP_FORMAT))).alias("event_time"),
        F.when(stamp_ok, F.try_to_date(F.substring(F.col("_stamp"), 1, 10))).alias("event_date"),
    )
    duration = parse_integer("TotalDuration")
    reason = (
        F.when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit(NOT_JSON))
        .when(~F.col("_has_source"), F.lit(NO_SOURCE))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(is_missing_text(F.col("Contract"), spec), F.lit(BAD_CONTRACT))
        .when(is_missing_text(F.col("AppName"), spec), F.lit(BAD_APP))
        .when(is_missing_text(F.col("TotalDuration"), spec) | duration.isNull(), F.lit(BAD_DURATION))
    )
    return (
        parsed.withColumn("Duration", duration)
        .withColumn("Category", category_of("AppName", spec))
        .withColumn("reason", reason)
        .withColumn("is_late", late(F.col("ingest_ts"), F.col("event_time")))
        .drop("_is_object", "_has_source", "_stamp")
    )


def late(ingest_ts: Column, event_time: Column) -> Column:
    """True when the arrival is more than the lateness limit after the event."""
    return ingest_ts > event_time + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")


def delay_seconds(ingest_ts: Column, event_time: Column) -> Column:
    """Whole seconds from event to arrival, truncated."""
    return ((F.unix_micros(ingest_ts) - F.unix_micros(event_time)) / F.lit(1_000_000)).cast("bigint")


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def on_time(parsed: DataFrame) -> DataFrame:
    """Valid messages that arrived within the lateness limit."""
    return valid(parsed).filter(~F.col("is_late"))


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Batch form of redelivery removal: per payload text, the delivery with the smallest seq."""
    first = F.min_by(F.struct(*[F.col(c) for c in parsed.columns]), F.col("seq"))
    return parsed.groupBy("payload").agg(first.alias("_m")).select("_m.*")

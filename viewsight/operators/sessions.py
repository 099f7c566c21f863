"""Gap-based sessions per key, safe for keys that hold a large share of events.

A plain session window groups all of a key's events in one task. Here the
events are first cut into fixed time chunks and sessionised per (key,
chunk) with Spark's `session_window`, so a hot key is spread over as many
tasks as it has chunks. The partial sessions (a handful per key and chunk)
are then stitched in time order: consecutive partial sessions belong
together when the gap between them is at most the session gap. Because
partial sessions never overlap, this reproduces the single-pass result
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(
    events: DataFrame,
    key: str,
    time: str,
    value: str,
    gap_minutes: int = 30,
    chunk: str = "hour",
) -> DataFrame:
    """One row per session: key, session_start, session_end, messages and summed `value`.

    A new session starts where the gap to the previous event is more than
    `gap_minutes`; events at equal times stay together. `chunk` is a
    `date_trunc` unit; any chunking gives the same sessions.
    """
    gap = f"{gap_minutes} minutes"
    partial = events.groupBy(
        F.col(key),
        F.date_trunc(chunk, F.col(time)).alias("_chunk"),
        F.session_window(time, gap).alias("_sw"),
    ).agg(
        F.min(time).alias("_start"),
        F.max(time).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(value).cast("decimal(20,0)")).alias("_v"),
    )
    w = Window.partitionBy(key).orderBy("_start")
    prev_end = F.lag("_end").over(w)
    gap_micros = gap_minutes * 60 * 1_000_000
    starts = prev_end.isNull() | ((F.unix_micros(F.col("_start")) - F.unix_micros(prev_end)) > F.lit(gap_micros))
    numbered = partial.withColumn("_new", starts.cast("int")).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(key, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").alias("messages"),
        F.sum("_v").try_cast("bigint").alias("seconds"),
    ).drop("_sid")

"""Reader of a directory of daily JSON-lines viewing files.

One scan reads every ``*.json`` file of the directory with a declared
envelope schema (no inference job, no driver-side loop over files) and keeps
each row's file name from Spark's hidden ``_metadata`` column, so the day can
be derived from the name. A malformed line becomes a row with a NULL
``_source`` and is rejected downstream instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsight.sources.tables import SOURCE_SCHEMA, VIEW_LOG_SCHEMA

ENVELOPE_SCHEMA = T.StructType([f for f in VIEW_LOG_SCHEMA.fields if f.name != "file_name"])


def read_log_directory(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """All daily files of `path` as one table with the view-log columns.

    Files not matching `glob` (such as notes.txt) are skipped; an empty
    directory gives an empty table with the full schema.
    """
    raw = (
        spark.read.schema(ENVELOPE_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", glob)
        .json(path)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        "_index",
        "_type",
        "_id",
        "_score",
        F.col("_source").cast(SOURCE_SCHEMA).alias("_source"),
    )


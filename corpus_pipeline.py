"""From raw documents to token ids: quality, repeated lines, near copies, benchmark passages, encoding.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame; all but the last return the
columns of `documents`. `run` writes what a stage returns and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.llm.byte_bpe import encode
from viewsight.llm.decontamination import drop_contaminated
from viewsight.llm.line_dedup import drop_repeated_lines
from viewsight.llm.queries import LIKELY_GOOD, with_quality
from viewsight.llm.simhash import near_duplicates
from viewsight.session import materialize


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not hold for junk."""
    return with_quality(spark, docs, folder).where(F.col("score") >= LIKELY_GOOD).select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that an earlier one has; `n_chars` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest `doc_id`; rows without a `doc_id` stay."""
    copies = near_duplicates(docs, shingle=4, max_distance=4).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with token ids in place of their text."""
    return encode(docs).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", quality),
    ("repeated_lines", repeated_lines),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs

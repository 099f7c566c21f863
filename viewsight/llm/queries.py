"""Corpus jobs over a folder of tables: each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsight.llm.byte_bpe import decode, encode
from viewsight.llm.decontamination import benchmark_overlaps
from viewsight.llm.embedding_dedup import near_duplicate_vectors
from viewsight.llm.html_text import extract_text
from viewsight.llm.license_scan import PHRASES, find_licenses
from viewsight.llm.line_dedup import drop_repeated_lines
from viewsight.llm.quality import score, train
from viewsight.llm.sharding import assign_shards
from viewsight.llm.simhash import near_duplicates
from viewsight.llm.substring_dedup import drop_repeated_passages


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document before and after removing those that an earlier document has, with a digest of the rest."""
    kept = drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = near_duplicates(_documents(spark, folder), shingle=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    tokens = decode(encode(_documents(spark, folder).select("doc_id", "text"), offsets=True))
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document before and after removing 13-word passages that an earlier document has, with a digest of the rest."""
    kept = drop_repeated_passages(_documents(spark, folder), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


LIKELY_GOOD = 0.3


def with_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with `held_out` and `score`, by a model learned from the labels of documents not held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    weights = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, weights).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that each document is of good quality, with a fifth of the documents held out from learning."""
    scored = with_quality(spark, _documents(spark, folder).select("doc_id", "text"), folder)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LIKELY_GOOD).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each vector to others of its label with a cosine of 0.98 or more, and its group."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.98)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each with the one of 64 shards that it is written to."""
    return assign_shards(_documents(spark, folder), [f"shard-{i:02}" for i in range(64)])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, replaced words allowed for."""
    return benchmark_overlaps(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


SURE = 12


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Places where each document names a license, its license labels, and how sure they are.

    The score is the largest number of license words in one place out of 12, at most 1.
    """
    found = find_licenses(_documents(spark, folder))
    named = F.filter("licenses", lambda x: x["template"].isin(list(PHRASES)))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.get("named", F.lit(0))["start"].alias("first_word"), F.get("named", F.size("named") - 1)["start"].alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform("licenses", lambda x: x["n_found"])), F.lit(0)) / SURE, F.lit(1.0)).alias("score"),
    )

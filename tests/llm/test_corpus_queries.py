"""What the corpus jobs return, digests included, and each stage of the pipeline, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import SPLIT, lower, split
from viewsight.llm import byte_bpe, queries
from viewsight.llm.decontamination import benchmark_overlaps

SPACE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir) -> dict[int, str]:
    """Whole texts of the odd documents, by id."""
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def without_repeated_lines(texts: dict[int, str]) -> dict[int, tuple[int, int, str]]:
    """Lines, dropped lines and the rest of each text, given in the order of ids."""
    def key(line: str) -> str:
        return lower(line.strip(SPACE))

    first: dict[str, int] = {}
    out = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if first.setdefault(key(x), i) == i or len(key(x)) < 10]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_digests_of_texts_without_repeated_lines(spark, odd_dir, texts):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.line_dedup(spark, odd_dir).collect()}
    assert got == {i: (n, dropped, sha(rest)) for i, (n, dropped, rest) in without_repeated_lines(texts).items()}


def test_digests_of_texts_without_repeated_passages(spark, odd_dir, texts):
    expected, first = {}, {}
    for i, text in texts.items():
        words = split(text)
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {j + k for j, x in enumerate(windows) if first.setdefault(x, i) < i for k in range(13)}
        expected[i] = len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.substring_dedup(spark, odd_dir).collect()}
    assert got == expected


def test_digests_of_token_ids(spark, odd_dir, texts):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_vocabulary()), special_tokens={})
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.bpe_round_trip(spark, odd_dir).collect()}
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        assert got.pop(i) == (len(ids), sha(" ".join(map(str, ids))), sha(text))
    assert not got


def test_scores_are_split_by_document_and_cut_at_the_threshold(spark, odd_dir, texts):
    rows = queries.quality_scores(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)


def test_page_texts_are_counted_in_code_points(spark, odd_dir):
    rows = queries.page_texts(spark, odd_dir).collect()
    assert rows and all(r.n_chars == len(r.text) for r in rows)


def test_quality_stage_drops_junk_and_keeps_good_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    kept = corpus_pipeline.quality(spark, docs, mid_dir)
    assert kept.schema == docs.schema
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality is not null")
    held_out = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).join(docs.select("doc_id"), "doc_id")
    good = {(r.quality, r.kept): r["count"] for r in held_out.join(kept.select("doc_id", F.lit(True).alias("kept")), "doc_id", "left").groupBy("quality", "kept").count().collect()}
    assert good[1, True] > 20 * good.get((1, None), 0) and good[0, None] > 20 * good.get((0, True), 0)


def test_line_stage_shortens_texts_and_their_length(spark, odd_dir, texts):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    left = corpus_pipeline.repeated_lines(spark, docs, odd_dir)
    assert left.columns == docs.columns
    got = {r.doc_id: (r.text or "", r.n_chars or 0) for r in left.collect()}
    assert got == {i: (rest, len(rest)) for i, (_, _, rest) in without_repeated_lines(texts).items()}


def test_copy_stage_keeps_the_first_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text), (5, text + " more"), (4, text.upper()), (9, "something else entirely in here"), (None, text), (12, None), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()} == {3, 9, None, 11}


def test_copy_stage_keeps_many_different_documents_without_a_large_broadcast(spark, small_broadcasts):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.sha2((F.col("id") % 4000).cast("string"), 256).alias("text"))
    assert sorted(r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == list(range(4000))


def test_copy_stage_broadcasts_nothing_with_a_row_for_each_document(spark, small_broadcasts):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert sorted(r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == list(range(300))


def test_benchmark_stage_drops_documents_by_their_text(spark, scratch):
    passage = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"a {passage} b", 0), (1, "clean", 1), (None, passage.upper(), 2), (None, "also clean", 3), (2, None, 4), (3, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    left = corpus_pipeline.benchmark_passages(spark, docs, scratch)
    assert left.schema == docs.schema and sorted(r.digest for r in left.collect()) == [1, 3, 4, 5]


def test_encoding_stage_puts_ids_in_place_of_texts(spark):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_vocabulary()), special_tokens={})
    docs = spark.createDataFrame([(1, "Größe  of it's\n"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: (list(r.token_ids), r.n_tokens) for r in corpus_pipeline.token_ids(spark, docs, "").collect()}
    ids = library.encode_ordinary("Größe  of it's\n")
    assert got == {1: (ids, len(ids)), 2: ([], 0), 3: ([], 0)}


def test_overlaps_equal_brute_force(spark):
    """Made-up items of 1 to 30 words, some with a common opening, and texts that hold parts of them with replaced words."""
    pick = random.Random(8)
    opening = [f"o{i}" for i in range(9)]
    items = [(opening if i % 4 == 0 else []) + [f"i{i}x{j}" for j in range(pick.randrange(1, 22))] for i in range(60)]
    docs = []
    for _ in range(300):
        words = [f"d{pick.randrange(10**6)}" for _ in range(pick.randrange(0, 10))]
        for item in pick.sample(items, 2):
            first = pick.randrange(len(item))
            words += [w if pick.random() > 0.15 else "other" for w in item[first if pick.random() < 0.4 else 0 :]]
            words += ["\n"] * pick.randrange(2)
        docs.append(" ".join(words))

    def best(text: str, item: list[str]) -> float:
        if len(item) < 5:
            return float(item in [re.findall(r"\w+", x) for x in [text, *text.split("\n")]])
        words = text.split()  # line breaks are no words
        span = min(13, len(item))
        need = span if span < 8 else -(-4 * span // 5)
        most = 0
        for shift in range(-len(item), len(words)):
            equal = [0 <= shift + j < len(words) and words[shift + j] == w for j, w in enumerate(item)]
            most = max([most, *(sum(equal[j : j + span]) for j in range(len(item) - span + 1))])
        return most / span if most >= need else 0

    found = benchmark_overlaps(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string").repartition(2),
    ).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found}
    assert len(got) == len(found)
    assert got == {(i, j): round(s, 9) for i, text in enumerate(docs) for j, item in enumerate(items) if (s := best(text, item))}

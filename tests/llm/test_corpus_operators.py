"""Corpus operators against brute force on small made-up rows, with nulls, repeats and empty tables among them."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from viewsight.llm import byte_bpe, decontamination, embedding_dedup, html_text, line_dedup, quality, queries, secret_scan, sharding, simhash, substring_dedup
from viewsight.operators.components import connected_components

DOCS = "doc_id long, text string, n_lines string, source string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def corpus() -> list[tuple]:
    """Texts of few different words, so that lines and passages repeat; with copies, nulls and one long text."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Größe", "　x", "A,"]
    passages = [" ".join(pick.choices(words, k=20)) for _ in range(6)]
    rows = []
    for i in range(120):
        lines = [" ".join(pick.choices(words, k=pick.randrange(0, 25))) for _ in range(pick.randrange(1, 6))]
        if i % 3 == 0:
            lines.insert(1, pick.choice(passages) + pick.choice(["", " tail", " \t"]))
        rows.append((1000 - i, pick.choice(["\n", "\n", "\r\n"]).join(lines), "x", "src"))
    rows += [(5, rows[0][1], "x", "src"), (6, rows[1][1].upper(), "x", "src"), (7, None, None, None), (8, "", "", ""), (9, " \n ", "", "")]
    return rows + [(10, "same " * 30_000, "x", "src"), (None, rows[0][1], "x", "src")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lower(text: str) -> str:
    return text.translate({i: i + 32 for i in range(65, 91)})


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_lines_stay_in_their_first_document(docs, none):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    first: dict[str, int] = {}
    rows = sorted((r for r in corpus() if r[0] is not None))
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs.withColumn("repeated", F.lit(1))).collect()}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[None].n_dropped == 0 and line_dedup.drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize("block_bytes", [400, 8 << 20])
def test_repeated_passages_are_cut_from_later_documents(docs, none, monkeypatch, block_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    for i, text, *_ in sorted(r for r in corpus() if r[0] is not None):
        words = split(text)
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {j + k for j, x in enumerate(windows) if first.get(x, i) < i for k in range(13)}
        for x in windows:
            first.setdefault(x, i)
        assert got[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
    assert got[None].n_removed == 0 and substring_dedup.drop_repeated_passages(none).count() == 0


def test_texts_that_sums_of_powers_confuse(spark):
    """A Thue-Morse word of two letters and its opposite are different lines and different words."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    lines = spark.createDataFrame([(1, one), (2, f"{one}\n{other}")], "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(lines).orderBy("doc_id").collect()] == [one, other]
    twelve = " ".join(f"w{i}" for i in range(12))
    words = spark.createDataFrame([(1, f"{twelve} {one}"), (2, f"{twelve} {other}")], "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.drop_repeated_passages(words).collect()] == [0, 0]


def test_simhash_fingerprints_and_groups(docs, none):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text, *_ in corpus():
        words = split(lower(text or ""))
        shingles = [" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint & (1 << 64) - 1 == prints[i]
    assert rows[7].component_id == rows[8].component_id == rows[9].component_id == 7
    assert rows[5].component_id == rows[1000].component_id == 5 and simhash.near_duplicates(none).count() == 0


def test_simhash_links_equal_brute_force(spark):
    pick = random.Random(3)
    base = [pick.getrandbits(64) for _ in range(40)]
    near = {b ^ sum(1 << x for x in pick.sample(range(64), pick.randrange(0, 7))) for b in base for _ in range(8)}
    prints = sorted(x - (1 << 64) if x >> 63 else x for x in near)
    table = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    for distance in (0, 3, 4):
        expected = {(i, j) for j in range(len(prints)) for i in range(j) if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= distance}
        got = [tuple(r) for r in simhash.links(table, distance).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_variants_of_fingerprints_are_not_broadcast(spark, small_broadcasts):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert all(r.component_id == r.doc_id for r in simhash.near_duplicates(docs).collect())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (101, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 64))
    vectors = np.concatenate([base + s * rng.standard_normal((30, 64)) for s in (0, 0, 0.05, 0.1, 0.15, 0.2, 0.25)])
    rows = [(i, v.astype(np.float32).tolist(), i % 30 % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63]
    rows += [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, rows[0][1], None)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:210]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(210)[:, None] % 30 % 3 == np.arange(210) % 30 % 3)
    assert [got[i].n_links for i in range(210)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, 950))
    assert got[30].component_id == 0 and not got[30].kept


def test_bpe_equals_reference_library_and_round_trips(spark, docs):
    ranks = byte_bpe.read_ranks(byte_bpe.default_vocabulary())
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(2)
    marks = ["'s", "'re", "'", "l", " ", "  ", "\n", "　", "1", "é", "中", "😀", "!", "abc", "\x85", "<|endoftext|>"]
    texts = ["".join(pick.choices(marks, k=pick.randrange(30))) for _ in range(2000)] + [None, "", "a" * 5000, " " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in byte_bpe.decode(byte_bpe.encode(rows, offsets=True)).collect():
        text = texts[r.doc_id] or ""
        assert list(r.token_ids) == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        ends = [*r.token_starts, len(text.encode())]
        assert [text.encode()[s:e] for s, e in zip(ends, ends[1:])] == library.decode_tokens_bytes(r.token_ids)
    odd = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text UNION ALL SELECT 'c' WHERE false")
    assert [bytes(r.decoded).decode() for r in byte_bpe.decode(byte_bpe.encode(odd)).collect()] == ["a\ufffdb"]
    part = byte_bpe.encode(rows.where("doc_id = 0"), offsets=True).selectExpr(
        "slice(token_ids, 3, 4) AS token_ids", "transform(slice(token_starts, 3, 4), x -> x - token_starts[2]) AS token_starts"
    )
    assert bytes(byte_bpe.decode(part).first().decoded) == b"".join(library.decode_tokens_bytes(part.first().token_ids))


def test_classifier_tells_held_out_junk(spark, mid_dir):
    docs, labels = (spark.read.parquet(os.path.join(mid_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    weights = quality.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = quality.score(docs, weights).join(labels.where(held_out), "doc_id").where("quality is not null")
    assert scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_classifier_without_labels_or_text(docs, none):
    weights = quality.train(docs, none.select("doc_id", F.lit(1).alias("label")))
    assert {r.score for r in quality.score(docs, weights).collect()} == {0.5}


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a == b for a, b in zip(table, fewer) if a != 9]) > 0.7
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_shards_follow_the_key(docs):
    named = docs.withColumns({"shard": F.lit("old"), "Slot": F.lit(-1), "shard_name": F.lit("kept")})
    got = sharding.assign_shards(named, ["a", "b"]).collect()
    assert len(got) == len(corpus()) and {r.shard for r in got} == {"a", "b"}
    assert {(r.Slot, r.shard_name) for r in got} == {(-1, "kept")}


def test_benchmark_passages_with_replaced_words(spark):
    words = [f"q{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(words)]
    spoiled = [w if i % 3 else "other" for i, w in enumerate(words)]
    texts = ["before " + " ".join(words).upper() + " after", " ".join(changed), " ".join(spoiled), " ".join(words[:12]), " ".join(words[4:17]), None, "", "one two three four five", "one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "One, two three four five."), (3, "two three"), (4, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, items).collect()} == {(0, 1), (1, 1), (3, 1), (4, 1), (7, 2)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 5, 6, 8}
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_whole_documents_are_placed_on_shards(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    placed = queries.shard_assignment(spark, small_dir)
    assert placed.columns == [*docs.columns, "shard"]
    assert placed.drop("shard").exceptAll(docs).isEmpty() and placed.count() == docs.count()


def test_short_items_and_scripts_without_spaces_are_found(spark):
    chinese = "水在标准大气压下加热到一百摄氏度时会沸腾，并且变成水蒸气升到空中去。"
    thai = "น้ำเดือดที่อุณหภูมิหนึ่งร้อยองศาเซลเซียสที่ความดันบรรยากาศมาตรฐาน"
    items = spark.createDataFrame([(1, chinese), (2, thai), (3, "What is gravity?"), (4, "什么是重力"), (5, "")], "item_id long, text string")
    texts = [
        f"老师说{chinese.replace('，', '')}大家都记住了", f"ครูบอกว่า{thai}แล้ว", "Questions\nwhat is gravity\nand more", "What is gravity? A force.", "什么是重力？",
        "他问什么是重力以及别的事情", "水在标准大气压下很好喝", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, items).collect()) == [(0, 1), (1, 2), (2, 3), (4, 4)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 5, 6, 7, 8}


def test_every_candidate_of_a_word_is_found_with_its_own_surroundings(spark):
    # Keys made up for the test.
    key, other = "0f" * 20, "a1B2" * 8
    texts = [
        f'{{"id":"1234567890123456","token":"{key}","ref":{other}}} Then',
        f"say {key},{key};configuration_value {other}",
        None,
        "no_candidate_without_digits",
    ]
    docs = spark.createDataFrame([(i, x, "x", "src") for i, x in enumerate(texts)], DOCS)
    rows = secret_scan.candidates(docs).orderBy("doc_id", "position", "place").collect()
    got = [(r.doc_id, r.position, r.place, r.value, r.named, r.quoted, r.followed) for r in rows]
    assert got == [
        (0, 0, 0, "1234567890123456", 0, 1, 0), (0, 0, 1, key, 1, 1, 0), (0, 0, 2, other, 0, 0, 1),
        (1, 1, 0, key, 0, 0, 0), (1, 1, 1, key, 0, 0, 0), (1, 2, 0, other, 0, 0, 0),
    ]
    assert [r.place for r in secret_scan.find_secrets(docs, None).orderBy("doc_id", "position", "place").collect()] == [0, 1, 2, 0, 1, 0]


def test_secrets_are_kept_and_serial_numbers_dropped(spark):
    """All keys and numbers here are made up for the test."""
    pick = random.Random(4)
    rows, labels = [], {}
    for i in range(200):
        secret = i % 2 == 0
        value = "".join(pick.choices("0123456789abcdef", k=40)) if secret else "".join(pick.choices("0123456789", k=20))
        rows.append((i, f'some text token = "{value}" here' if secret else f"order number {value} of today", "src/app"))
        labels[i] = int(secret)
    docs = spark.createDataFrame(rows + [(999, None, None), (998, "", "")], "doc_id long, text string, source string")
    reviewed = secret_scan.candidates(docs.where("doc_id < 100")).withColumn("is_secret", (F.col("doc_id") % 2 == 0).cast("int"))
    found = {r.doc_id for r in secret_scan.find_secrets(docs, secret_scan.train(reviewed)).collect()}
    assert found == {i for i, secret in labels.items() if secret}
    assert secret_scan.train(reviewed.limit(0)) is None


def test_article_text(spark):
    page = """<html><body class="has-sidebar"><header><p>Site, name, and motto</p></header><div id="main-nav"><a href=x>Home</a></div>
      <div><div class="content"><h2>Title &amp; more</h2><p>First paragraph, with <b>bold
      text</b>, long enough.</p><ul><li>one<li>two</ul><div class="cookie-notice">We use cookies.</div><script>var a = "</p>";</script>
      <p>Last.</div><div class="sidebar"><p>Side, text, and, more.</p></div></div><section id="comments"><p>Nice, I, like, it!</p></section></body>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "just text"), (5, "<p>cut off &am")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert got[1] == "Title & more\nFirst paragraph, with bold text, long enough.\none\ntwo\nLast."
    assert (got[2], got[3], got[4], got[5]) == ("", "", "just text", "cut off &am")


def test_headings_and_paragraphs_beside_the_article_stay():
    body = "".join(f"<p>Paragraph {i} of the body, with commas, and some more words to read.</p>" for i in range(20))
    page = f"""<body><div><h1>Title</h1><p>A lead, {"rather long, " * 20}indeed.</p><div><h2>Under title</h2><p>By one.</p></div>Loose text.
        <p><a href=x>Another page</a></p><div class="body">{body}</div><ul><li><a href=x>One</a><li><a href=x>Two</a></ul><p>End.</p></div></body>"""
    lines = html_text.Page(page).article().split("\n")
    assert lines[0] == "Title" and lines[1].startswith("A lead") and lines[2:4] == ["Under title", "By one."]
    assert lines.pop(4) == "Loose text."
    assert lines[4].startswith("Paragraph 0") and lines[23].startswith("Paragraph 19") and lines[24:] == ["End."]


@pytest.mark.parametrize("name", ["content no-sidebar", "has-sidebar", "page-with-banner", "nav-open", "bg-navy", "layout sidebar-left", "widget"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_of_the_layout_do_not_hide_the_article(name, tag):
    comments = "".join(f"<article class=comment-body><p>Reader {i} says, at some length, what they think of it.</p></article>" for i in range(9))
    page = f"""<body><div class="{name}"><div class="main-menu">Menu</div><{tag}><p>One, two, three and more of the text.</p><p>Four, five.</p></{tag}>
        <div class="sidebar">Beside, it</div></div><div class="share-with-friends">Tell, all, friends</div><div id="comments">{comments}</div></body>"""
    assert html_text.Page(page).article() == "One, two, three and more of the text.\nFour, five."


BODY = "".join(f"<p>Paragraph {i}, with commas, and some more words to read.</p>" for i in range(9))


@pytest.mark.parametrize(
    "page, around",
    [
        (f"<html><head><title>No end of the head</title><meta charset=utf-8><body><h1>Title</h1><div>{BODY}</div>", ["Title"]),
        (f"<body><form><input><label>Find</label><select><option>All</select><div><h1>Title</h1>{BODY}</div><button>Go</button></form>", ["Title"]),
        (f"<body><div class=top><h1>Title</h1></div><div><div class=text>{BODY}</div></div>", ["Title"]),
        (f"<body><h1>Title</h1><div><article>{BODY}</article></div>", ["Title"]),
        (f"<body><div><ul><li>One<li>Two</ul><div>{BODY}</div><blockquote>Quoted.</blockquote></div>", ["One", "Two", "Quoted."]),
        (f"<body><section>{BODY}</section><section><div>More of it.</div></section><ul><li><a href=x>Menu</a></ul>", ["More of it."]),
        (f"<body><article>{BODY}<form>Your mail: <input></form></article><form>Search</form>", []),
    ],
)
def test_whole_article_of_common_layouts(page, around):
    lines = html_text.Page(page).article().split("\n")
    assert [x for x in lines if not x.startswith("Paragraph")] == around and len(lines) == 9 + len(around)


@pytest.mark.parametrize("tag", ["div", "blockquote", "span", "font", "section", "li", "table"])
def test_thousands_of_elements_that_never_end(tag):
    start = time.process_time()
    assert html_text.Page(f"<{tag}>text<hr>" * 10_000).article().count("text") == 10_000
    assert time.process_time() - start < 3


def test_an_advert_longer_than_the_article_is_left_out():
    assert html_text.Page(f"<div class=ad>{'Buy this. ' * 9}</div><article><p>Short.</p></article>").article() == "Short."

"""Benchmark passages in training documents, found with spaced seeds.

A seed is a mask of word positions: it hashes the words under the mask and ignores
those between, so a replaced word spoils only some of the hashes around it. The
three masks together hit every overlap in which four words of five agree. The seed
hashes of the benchmark and of the documents are joined; every hash carries the words around it,
so that each hit is checked word by word without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsight.llm.bytetext import Chunk, as_long, chunks, mix, span_hashes
from viewsight.session import materialize

SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 7), (0, 1, 4, 5, 6))
OVERLAP_WORDS = 13
SIMILARITY = 0.8
SHORTEST_ITEM = 5
LONGEST_WHOLE = 4 * SHORTEST_ITEM
ROWS = 50_000
ITEM_BYTES = 1 << 20

# The filter of seed hashes: bits for each hash, bits set by each, and its greatest size (64 MB).
BITS_A_KEY = 32
PROBES = 4
MOST_BITS = 1 << 29


# Scripts without spaces, by the first two bytes of a character: how many of their characters make about one word.
CHARS_A_WORD = np.zeros(1 << 16, np.uint8)
for first, last, chars in (("\u0e00", "\u0eff", 4), ("\u1000", "\u109f", 4), ("\u1780", "\u17ff", 4), ("\u3000", "\u30ff", 2), ("\u3400", "\u9fff", 2),
                           ("\uf900", "\ufaff", 2), ("\uff00", "\uff3f", 2), ("\U00020000", "\U0003ffff", 2)):
    CHARS_A_WORD[int.from_bytes(first.encode()[:2]) : int.from_bytes(last.encode()[:2]) + 1] = chars
MARKS = np.array([int.from_bytes(x.encode()) for x in "\u3000、。〈〉《》「」『』【】〔〕・！（），．：；？"])


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document, first byte and characters a word of every word, without regard to case (A-Z) and punctuation.

    In scripts without spaces every character is a word; elsewhere the last number is 1.
    """
    starts, ends = chunk.word_spans(alphanumeric=True)
    data = chunk.data
    at = np.flatnonzero(data >= 0xE0)
    at = at[CHARS_A_WORD[data[at].astype(np.int64) << 8 | data[at + 1]] > 0]
    width = np.ones(len(starts), np.uint8)
    if len(at):
        edges = np.union1d(at, at + np.where(data[at] >= 0xF0, 4, 3))
        edges = edges[~np.isin(edges, starts) & ~np.isin(edges, ends)]
        starts, ends = np.sort(np.append(starts, edges)), np.sort(np.append(ends, edges))
        width = np.ones(len(starts), np.uint8)
        width[np.searchsorted(starts, at)] = CHARS_A_WORD[data[at].astype(np.int64) << 8 | data[at + 1]]
        marks = at[np.isin(data[at].astype(np.int64) << 16 | data[at + 1].astype(np.int64) << 8 | data[at + 2], MARKS)]
        kept = ~np.isin(starts, marks)
        starts, ends, width = starts[kept], ends[kept], width[kept]
    return span_hashes(chunk.lower(), starts, ends), chunk.owner(starts), starts, width


def _whole_hashes(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of all words of each group of neighbours with at most LONGEST_WHOLE of them, and the place of its first word."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    size = np.diff(np.append(first, len(group)))
    first, size = first[size <= LONGEST_WHOLE], size[size <= LONGEST_WHOLE]
    out = size.astype(np.uint64)
    for i in range(LONGEST_WHOLE):
        more = np.flatnonzero(size > i)
        out[more] = out[more] * np.uint64(0x9E3779B97F4A7C15) + words[first[more] + i]
    return mix(out), first


def _seed_hashes(words: np.ndarray, owner: np.ndarray, seed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of one mask at every position where it fits into a text, and those positions."""
    count = max(0, len(words) - seed[-1])
    out = np.full(count, sum(1 << i for i in seed), np.uint64)
    for i in seed:
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    at = np.flatnonzero(owner[:count] == owner[seed[-1] :][:count])
    return mix(out[at]), at


def _words_around(words: np.ndarray, owner: np.ndarray, at: np.ndarray, reach: int, outside: int) -> pa.Array:
    """For each position, 32 bits of the hash of the word there and of `reach` - 1 words on both sides, as bytes.

    Places beyond the text are `outside`, which is no word's value.
    """
    place = at[:, None] + np.arange(1 - reach, reach)
    inside = (place >= 0) & (place < len(words))
    place[~inside] = 0
    inside &= owner[place] == owner[at][:, None]
    around = np.where(inside, (words[place] >> np.uint64(32)).astype(np.uint32) | np.uint32(2), np.uint32(outside))
    return _binary(around)


def _binary(rows: np.ndarray) -> pa.Array:
    """The bytes of each row of a matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _item_sizes(chunk: Chunk, owner: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each item the words of a passage, how many of them must be equal, and whether it only counts as a whole line or document."""
    size = np.bincount(owner, minlength=len(chunk))
    # In scripts without spaces, as many characters as make that many words.
    chars = np.bincount(owner, width, len(chunk)) / np.maximum(size, 1)
    span = np.minimum(size, np.ceil(OVERLAP_WORDS * chars)).astype(np.int32)
    need = np.where(span < 8, span, np.ceil(SIMILARITY * span)).astype(np.int32)
    return span, need, size < SHORTEST_ITEM * chars


def _longest_passage(benchmark: DataFrame) -> int:
    """Words of the longest passage that any item asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            _, owner, _, width = _words(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(_item_sizes(chunk, owner, width)[0], pa.int32())], names=["span"])

    return benchmark.select("text").mapInArrow(run, "span int").agg(F.max("span")).first()[0] or 0


def _item_seeds(benchmark: DataFrame, reach: int) -> DataFrame:
    """The seeds of all items with the words around them; a short item has one hash of all its words, and a `span` of 0."""
    schema = T.StructType([
        T.StructField("key", T.LongType()), T.StructField("item_id", benchmark.schema["item_id"].dataType), T.StructField("span", T.IntegerType()),
        T.StructField("need", T.IntegerType()), T.StructField("item_words", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=ITEM_BYTES):
            words, owner, _, width = _words(chunk)
            span, need, short = _item_sizes(chunk, owner, width)
            span, need = np.where(short, 0, span), np.where(short, 0, need)
            whole, first = _whole_hashes(words, owner)
            found = [(whole[short[owner[first]]], first[short[owner[first]]])]
            for seed in SEEDS:
                keys, at = _seed_hashes(words, owner, seed)
                found.append((keys[~short[owner[at]]], at[~short[owner[at]]]))
            for keys, at in found:
                for i in range(0, len(keys), ROWS):
                    part = at[i : i + ROWS]
                    item = owner[part]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(as_long(keys[i : i + ROWS])), chunk.rows.column(0).take(pa.array(item)), pa.array(span[item], pa.int32()),
                        pa.array(need[item], pa.int32()), _words_around(words, owner, part, reach, 1),
                    ], names=schema.names)

    return benchmark.select("item_id", "text").mapInArrow(run, schema)


class KeyFilter:
    """A Bloom filter of the keys of a table, of at most MOST_BITS bits: it passes every key and few other values.

    Spark sets the bits; with more than MOST_BITS / BITS_A_KEY keys it passes more other values, which the join then drops.
    """

    def __init__(self, keys: DataFrame):
        self.bits = min(MOST_BITS, max(1 << 15, 1 << int(keys.count() * BITS_A_KEY).bit_length()))
        low, high = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("key", 32)

        def bit(probe: int) -> Column:
            return (low + high * F.lit(probe)).bitwiseAND(F.lit(self.bits - 1)) + 1

        places = keys.select(F.explode(F.array(*map(bit, range(PROBES)))).alias("bit"))
        parts = places.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("set"))
        self.set = np.zeros(self.bits >> 3, np.uint8)
        for part, found in parts.toLocalIterator():
            self.set[(part - 1) << 12 : part << 12] = np.frombuffer(found, np.uint8)

    def passed(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the values that may be keys."""
        at = np.arange(len(keys))
        for probe in range(PROBES):
            bit = ((keys & np.uint64(0xFFFFFFFF)) + (keys >> np.uint64(32)) * np.uint64(probe)) & np.uint64(self.bits - 1)
            hit = (self.set[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
            keys, at = keys[hit], at[hit]
        return at


def _document_seeds(docs: DataFrame, items: DataFrame, reach: int) -> DataFrame:
    """The seeds of documents, and their whole lines and texts, that pass the filter of the items' keys; `docs` has an id and `text`."""
    known = docs.sparkSession.sparkContext.broadcast(KeyFilter(items.select("key")))
    schema = T.StructType([T.StructField("key", T.LongType()), docs.schema[0], T.StructField("doc_words", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, owner, starts, _ = _words(chunk)
            line = np.searchsorted(np.flatnonzero(chunk.data == 10), starts) + owner
            for find, *more in [(_seed_hashes, owner, seed) for seed in SEEDS] + [(_whole_hashes, owner), (_whole_hashes, line)]:
                keys, at = find(words, *more)
                maybe = known.value.passed(keys)
                keys, at = keys[maybe], at[maybe]
                for i in range(0, len(keys), ROWS):
                    part = at[i : i + ROWS]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(as_long(keys[i : i + ROWS])), chunk.rows.column(0).take(pa.array(owner[part])), _words_around(words, owner, part, reach, 0),
                    ], names=schema.names)

    return docs.mapInArrow(run, schema)


def _best_shares(own: np.ndarray, other: np.ndarray, span: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Share of equal words in the best passage around each hit, or 0 if too few are equal. A span of 0 needs no words.

    A passage that runs over the end of an item has no more equal words than one moved back into it.
    """
    reach = (own.shape[1] + 1) // 2
    sums = np.zeros((len(own), own.shape[1] + 1), np.int32)
    np.cumsum(own == other, axis=1, out=sums[:, 1:])
    row, best = np.arange(len(own)), np.zeros(len(own), np.int32)
    for before in range(int(span.max(initial=0))):
        fits = before < span
        first = reach - 1 - before
        best = np.maximum(best, np.where(fits, sums[row, np.where(fits, first + span, 0)] - sums[:, first], 0))
    return np.where(span == 0, 1.0, np.where(best >= need, best / np.maximum(span, 1), 0.0))


def _overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(id, item_id, similarity) of the overlaps around each hit, pairs repeated; `docs` has an id and `text`."""
    reach = max(1, _longest_passage(benchmark))
    items = materialize(_item_seeds(benchmark, reach), "benchmark-seeds")
    hits = _document_seeds(docs, items, reach).join(items, "key").drop("key")
    schema = T.StructType([docs.schema[0], items.schema["item_id"], T.StructField("similarity", T.DoubleType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own, other = (_matrix(batch.column(batch.schema.get_field_index(name)), 2 * reach - 1) for name in ("item_words", "doc_words"))
            span, need = (np.asarray(batch.column(batch.schema.get_field_index(name))) for name in ("span", "need"))
            share = _best_shares(own, other, span, need)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(batch.schema.get_field_index("item_id")), pa.array(share)], names=schema.names
            ).filter(pa.array(share > 0))

    return hits.mapInArrow(check, schema)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """What `_binary` made of a matrix of 32-bit values."""
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.uint32, len(column) * width, int(first)).reshape(len(column), width)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity) of every document that holds a passage of a benchmark item.

    A passage is a stretch of 13 words, or the whole of a shorter item, in which at least four
    words of five stand in the document too, in the same places. Case and punctuation do
    not count. Items of 5 to 7 words must be there unchanged. Shorter ones are ordinary phrases
    within a text, and count where they are a whole line or document. In scripts without spaces
    words are counted by characters: 2 make a word in Chinese and Japanese, 4 in Thai, Lao, Khmer
    and Burmese. Null texts overlap with nothing. Each pair of ids is one row with its best overlap,
    also where several rows of a table have the same id or none.
    """
    return _overlaps(docs.select("doc_id", "text"), benchmark).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, as `benchmark_overlaps` defines it, unchanged.

    Rows are told apart by their text, so repeated and missing ids do no harm. The digests of the texts found are
    stored first: while they are few, Spark broadcasts them and the documents are not shuffled.
    """
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    found = materialize(_overlaps(docs.select(digest.alias("digest"), "text"), benchmark).select("digest").distinct(), "benchmark-leaks")
    return docs.join(found, digest == found["digest"], "left_anti")

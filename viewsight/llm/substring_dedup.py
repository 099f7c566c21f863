"""Removal of passages that an earlier document already has, by relative Lempel-Ziv parsing.

The corpus is cut into blocks of documents, and every block is indexed by seeds:
short word sequences chosen so that any two equal windows of words have the same
seed at the same offset. The index names the earliest document with each seed
and where it stands there. A document is then parsed greedily into factors:
stretches of seeds that follow each other in one earlier document just as they
do here. Neighbouring seeds touch, so all words of a factor are equal there, and
every window inside it is a repeated passage. A window that crosses the boundary of a
factor, where the earliest document goes on differently, may still be repeated from
another document; those windows alone are compared by their own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewsight.llm.bytetext import Chunk, as_long, gram_hashes, spaced, span_hashes
from viewsight.llm.frames import strings

BLOCK_BYTES = 8 << 20
INDEX = "key long, first long, place long, several boolean"


class Block:
    """Words, windows and seeds of a block's documents, in the order of their ids."""

    def __init__(self, table: pa.Table, window: int):
        self.window, self.seed = window, window // 2 + 1
        self.chunk = Chunk(table.sort_by("doc_id"))
        ids = self.chunk.rows.column("doc_id")
        known = np.asarray(ids.is_valid())
        ids = np.asarray(ids.fill_null(0), np.int64)
        self.starts, self.ends = self.chunk.word_spans()
        words = span_hashes(self.chunk.data, self.starts, self.ends)
        self.owner = self.chunk.owner(self.starts)
        seeds = gram_hashes(words, self.seed)
        count = max(0, len(words) - window + 1)
        best, offset = seeds[:count].copy(), np.zeros(count, np.int64)
        for i in range(1, window - self.seed + 1):
            lower = seeds[i : i + count] < best
            best[lower] = seeds[i : i + count][lower]
            offset[lower] = i
        own = (self.owner[:count] == self.owner[window - 1 :]) & known[self.owner[:count]]
        self.at = np.flatnonzero(own)
        self.seed_at = (self.at + offset[own])
        self.seed_key = as_long(best[own])
        self.doc = ids[self.owner[self.at]]
        self.window_key = as_long(gram_hashes(words, window)[own])

    def index(self) -> pa.Table:
        """The block's seeds: first document, place there, and whether the block has several documents with it."""
        keys, first = np.unique(self.seed_key, return_index=True)
        last = len(self.doc) - 1 - np.unique(self.seed_key[::-1], return_index=True)[1]
        return _index(keys, self.doc[first], self._place(self.seed_at[first]), self.doc[first] != self.doc[last])

    def _place(self, at: np.ndarray) -> np.ndarray:
        """Word positions with a gap between documents, so that no stretch runs over from one to the next."""
        return at + self.owner[at] * self.window

    def parse(self, seeds: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window: repeated within a factor, undecided at a boundary, or the first to have its seed."""
        found, first, place = _look_up(seeds, self.seed_key)
        earlier = found & (first < self.doc)
        if not earlier.any():
            return earlier, earlier, found & (first == self.doc)
        at, one = np.unique(self.seed_at, return_index=True)
        shift = place[one] - self._place(at)
        follows = np.zeros(len(at), bool)
        follows[1:] = (
            earlier[one][1:] & earlier[one][:-1] & (first[one][1:] == first[one][:-1])
            & (shift[1:] == shift[:-1]) & (self.owner[at][1:] == self.owner[at][:-1])
        )
        begins = np.flatnonzero(~follows)
        factor = np.cumsum(~follows) - 1
        begin, end = at[begins], at[np.append(begins[1:], len(at)) - 1] + self.seed
        factor = factor[np.searchsorted(at, self.seed_at)]
        inside = earlier & (self.at >= begin[factor]) & (self.at + self.window <= end[factor])
        return inside, earlier & ~inside, found & (first == self.doc)

    def cut(self, repeated: np.ndarray) -> pa.Table:
        """The documents without the words of repeated windows."""
        edges = np.zeros(len(self.starts) + 1, np.int64)
        edges[self.at[repeated]] += 1
        np.subtract.at(edges, self.at[repeated] + self.window, 1)
        keep = np.cumsum(edges[:-1]) == 0
        text, at = spaced(self.chunk.data, self.starts[keep], self.ends[keep])
        words = np.bincount(self.owner, minlength=len(self.chunk))
        kept = np.bincount(self.owner[keep], minlength=len(self.chunk))
        bounds, raw = at[np.concatenate([[0], np.cumsum(kept)])].tolist(), text.tobytes()
        return pa.table({
            "doc_id": self.chunk.rows.column("doc_id"),
            "text": strings([raw[s : max(s, e - 1)] for s, e in zip(bounds, bounds[1:])]),
            "n_words": pa.array(words, pa.int64()),
            "n_removed": pa.array(words - kept, pa.int64()),
        })


def _index(key: np.ndarray, first: np.ndarray, place: np.ndarray, several: np.ndarray) -> pa.Table:
    return pa.table({"key": key, "first": first, "place": place, "several": several})


def _look_up(answers: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each key is among the answers, with its first document and place."""
    if not len(answers):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    order = np.argsort(known := np.asarray(answers.column("key")))
    at = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
    return known[at] == keys, np.asarray(answers.column("first"))[at], np.asarray(answers.column("place"))[at]


def _first_of_all(index: DataFrame) -> DataFrame:
    """For every block that has a key, the first document of all blocks with it; keys of one document are left out.

    A block has each key once, so a key that every document has is still only one row for each block.
    """
    same = Window.partitionBy("key")
    best = F.min(F.struct("first", "place")).over(same)
    shared = (F.count("*").over(same) > 1) | F.col("several")
    return index.select("block", "key", best.alias("best"), shared.alias("shared")).where("shared").select("block", "key", "best.*")


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a `window`-word sequence that a document with a smaller `doc_id` has too.

    Words are runs between ASCII white space, compared as they are. Windows are judged
    on the input, not on what is left of it. Returns `doc_id` (long), `text` (the
    kept words joined by one space; empty for null), `n_words` and `n_removed`.
    Texts shorter than a window stay whole. Rows without a `doc_id` stay whole and
    are not compared; rows with the same `doc_id` do not count as earlier than each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.pmod(F.xxhash64(doc_id), F.lit(blocks)).alias("block"), doc_id.alias("doc_id"), "text")
    by_block = texts.groupBy("block")

    def index(key: tuple, table: pa.Table) -> pa.Table:
        found = Block(table, window).index()
        return found.add_column(0, "block", pa.array(np.full(len(found), key[0].as_py())))

    seeds = _first_of_all(by_block.applyInArrow(index, f"block long, {INDEX}"))

    def boundaries(key: tuple, table: pa.Table, seeds: pa.Table) -> pa.Table:
        block = Block(table, window)
        _, undecided, source = block.parse(seeds)
        at = np.flatnonzero(undecided | source)
        keys, first = np.unique(block.window_key[at], return_index=True)
        last = len(at) - 1 - np.unique(block.window_key[at][::-1], return_index=True)[1]
        found = _index(keys, block.doc[at[first]], np.zeros(len(keys), np.int64), block.doc[at[first]] != block.doc[at[last]])
        return found.add_column(0, "block", pa.array(np.full(len(found), key[0].as_py())))

    crossing = _first_of_all(by_block.cogroup(seeds.groupBy("block")).applyInArrow(boundaries, f"block long, {INDEX}"))

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, window)
        whole = np.asarray(answers.column("whole"))
        inside, undecided, _ = block.parse(answers.filter(pa.array(~whole)))
        found, first, _ = _look_up(answers.filter(pa.array(whole)), block.window_key)
        return block.cut(inside | (undecided & found & (first < block.doc)))

    answers = seeds.withColumn("whole", F.lit(False)).union(crossing.withColumn("whole", F.lit(True)))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long")

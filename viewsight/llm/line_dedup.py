"""Removal of lines that repeat across documents.

A first pass notes the hash of every line in two Bloom filters, one for lines
seen once and one for lines seen again. Each task fills a pair of its own; the
pairs merge piece by piece: what is set in two "once" filters was seen twice.
Only lines found in the merged "twice" filter are shuffled, as 128-bit
digests, to be counted exactly and to find the first document of each. A
false positive of the filter costs a shuffled digest and never a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsight.llm.bytetext import Chunk, as_long, chunks, span_hashes
from viewsight.llm.frames import strings, unused_name, with_columns, with_fields
from viewsight.session import materialize

PROBES = 3
PIECE_BITS = 1 << 20


class Lines:
    """The lines of a chunk: bounds, document, and the key that decides whether two lines are the same."""

    def __init__(self, chunk: Chunk, min_chars: int):
        data, offsets = chunk.data, chunk.offsets
        breaks = np.flatnonzero(data == 10)
        self.per_doc = np.bincount(chunk.owner(breaks), minlength=len(chunk)) + 1 if len(chunk) else np.zeros(0, np.int64)
        self.doc = np.repeat(np.arange(len(chunk)), self.per_doc)
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, offsets[1:]]))
        word_starts, word_ends = chunk.word_spans()
        first = np.searchsorted(word_starts, starts)
        last = np.searchsorted(word_ends, ends, side="right")
        blank = last <= first
        self.lower = chunk.lower()
        self.start = np.where(blank, starts, np.append(word_starts, 0)[first])
        self.end = np.where(blank, starts, np.append(0, word_ends)[last])
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.long_enough = chars[self.end] - chars[self.start] >= min_chars
        self.key = span_hashes(self.lower, self.start, self.end)

    def once_per_doc(self, chosen: np.ndarray) -> np.ndarray:
        """Of the chosen lines, the first of each key in each document."""
        at = np.flatnonzero(chosen)
        order = at[np.lexsort((at, self.key[at], self.doc[at]))]
        new = np.ones(len(order), bool)
        new[1:] = (self.key[order[1:]] != self.key[order[:-1]]) | (self.doc[order[1:]] != self.doc[order[:-1]])
        return order[new]


def _slots(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return [((keys + np.uint64(i) * step) % np.uint64(bits)).astype(np.int64) for i in range(PROBES)]


def _contains(filter_: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    found = np.ones(len(slots[0]), bool)
    for at in slots:
        found &= (filter_[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return found


def repeated_line_filter(docs: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """The Bloom filter of lines that occur in two documents or more, as `filter_bits` packed bits."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(filter_bits, bool), np.zeros(filter_bits, bool)
        for chunk in chunks(batches):
            lines = Lines(chunk, min_chars)
            keys, counts = np.unique(lines.key[lines.once_per_doc(lines.long_enough)], return_counts=True)
            slots = _slots(keys, filter_bits)
            again = (counts > 1) | np.logical_and.reduce([once[at] for at in slots])
            for at in slots:
                once[at] = True
                twice[at[again]] = True
        for piece in range(0, filter_bits, PIECE_BITS):
            part = slice(piece, piece + PIECE_BITS)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array([piece // PIECE_BITS], pa.int32()),
                    "once": [np.packbits(once[part]).tobytes()],
                    "twice": [np.packbits(twice[part]).tobytes()],
                })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, *pair in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = (np.frombuffer(x, np.uint8) for x in pair)
                if piece in merged:
                    before, again = merged[piece]
                    once, twice = before | once, again | twice | (before & once)
                merged[piece] = once, twice
        for piece, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "twice": [twice.tobytes()]})

    filled = docs.select("text").mapInArrow(fill, "piece int, once binary, twice binary")
    out = np.zeros(filter_bits // 8, np.uint8)
    for piece, twice in filled.repartition("piece").mapInArrow(merge, "piece int, twice binary").collect():
        out[piece * PIECE_BITS // 8 :][: len(twice)] = np.frombuffer(twice, np.uint8)
    return out


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, filter_bits: int = 1 << 26) -> DataFrame:
    """Keep a line that several documents share only in the document with the smallest `doc_id`.

    Lines are compared without outer ASCII white space and without regard to
    the case of A-Z; those under `min_chars` characters always stay. Returns
    the table with the kept lines as `text` (a null text counts as one empty
    line and becomes an empty text), `n_lines` (before) and `n_dropped`.
    Lines repeated within one document only stay. Rows without a `doc_id` are
    neither changed nor compared; rows with the same `doc_id` count as one
    document. Input columns named like a new column are replaced.

    `filter_bits` (a multiple of 2**20) bounds what is sent to each task: at
    the default 8 MB. Ten bits for each distinct line keep the shuffle small;
    with fewer, more lines are shuffled for the same result.
    """
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(repeated_line_filter(docs.where("doc_id is not null"), min_chars, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lines = Lines(chunk, min_chars)
            at = lines.once_per_doc(lines.long_enough)
            at = at[_contains(twice.value, _slots(lines.key[at], filter_bits))]
            raw = lines.lower.tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column(0).take(pa.array(lines.doc[at])),
                "key": as_long(lines.key[at]),
                "digest": pa.array([xxhash.xxh3_128_digest(raw[s:e]) for s, e in zip(lines.start[at].tolist(), lines.end[at].tolist())], pa.binary()),
            })

    ids = docs.schema["doc_id"].dataType.simpleString()
    suspected = materialize(
        docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(suspects, f"doc_id {ids}, key long, digest binary"),
        "suspected-lines",
    )
    span = suspected.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = materialize(span.where("first < last"), "repeated-lines")  # a table of its own, so that the join can split a very common line
    keys_name = unused_name(docs, "repeated")
    dropped = suspected.join(repeated, "digest").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("key").alias(keys_name))

    schema = with_fields(docs, T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lines = Lines(chunk, min_chars)
            gone = np.zeros(len(lines.doc), bool)
            texts = chunk.texts()
            first = np.concatenate([[0], np.cumsum(lines.per_doc)])
            keys = chunk.rows.column(chunk.rows.schema.get_field_index(keys_name))
            for doc in np.flatnonzero(np.asarray(keys.is_valid())).tolist():
                own = slice(first[doc], first[doc + 1])
                gone[own] = lines.long_enough[own] & np.isin(as_long(lines.key[own]), keys[doc].values.to_numpy())
                texts[doc] = b"\n".join(line for line, x in zip(texts[doc].split(b"\n"), gone[own].tolist()) if not x)
            yield with_columns(
                chunk.rows, schema, text=strings(texts), n_lines=pa.array(lines.per_doc, pa.int64()),
                n_dropped=pa.array(np.bincount(lines.doc[gone], minlength=len(chunk)), pa.int64()),
            )

    return docs.join(dropped, "doc_id", "left").mapInArrow(cut, schema)

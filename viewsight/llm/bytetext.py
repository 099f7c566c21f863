"""Vectorised word, line and n-gram helpers over the UTF-8 bytes of Arrow text columns.

A chunk is a few megabytes of documents laid end to end in one byte array.
Words are runs of bytes other than ASCII white space (space, \\t to \\r); these
bytes never occur inside a multi-byte UTF-8 character, so byte and character
views agree. Hashes are 64-bit: two different words or n-grams share one with
a chance of about 5e-20 per compared pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
HASH_BYTES = 1 << 20
LONG_SPAN = 32

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.ones(256, bool)
_NOT_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Chunk:
    """Documents of one chunk: `data` holds their bytes, document i spans offsets[i]:offsets[i+1]."""

    def __init__(self, table: pa.Table | pa.RecordBatch, text: str = "text"):
        column = table.column(text)
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
            if isinstance(column, pa.ChunkedArray):
                column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
        column = column.fill_null("").cast(pa.large_string())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.rows = table
        self.data = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
        self.offsets = at - at[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> np.ndarray:
        """The bytes with A-Z lower-cased."""
        return _LOWER[self.data]

    def texts(self) -> list[bytes]:
        raw, at = self.data.tobytes(), self.offsets.tolist()
        return [raw[s:e] for s, e in zip(at, at[1:])]

    def word_spans(self, alphanumeric: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word; words end with their document, and at ASCII punctuation if `alphanumeric`."""
        word = ~(_NOT_ALPHANUMERIC if alphanumeric else _IS_SPACE)[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], word[:-1]]) if len(word) else word
        after = np.concatenate([word[1:], [False]]) if len(word) else word
        return np.flatnonzero(word & (~before | edge[:-1])), np.flatnonzero(word & (~after | edge[1:])) + 1

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """Index of the document that holds each byte position."""
        return np.searchsorted(self.offsets, starts, side="right") - 1


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut Arrow batches into chunks of about `limit` bytes; a longer document is a chunk of its own."""
    for batch in batches:
        lengths = np.array([0]) if not len(batch) else np.asarray(
            pc.binary_length(batch.column(batch.schema.get_field_index(text))).fill_null(0), np.int64
        )
        bounds = np.cumsum(lengths)
        start = 0
        while start < len(batch):
            done = bounds[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(bounds, done + limit, side="right")))
            yield Chunk(batch.slice(start, end - start), text)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, HASH_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * HASH_BYTES:
            _powers[base] = have
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, equal for equal bytes wherever they lie.

    Spans come in order and do not overlap; about HASH_BYTES of them are hashed at a time. Spans over LONG_SPAN bytes are
    hashed one by one: sums of powers give some long texts of two letters the hash of their opposite.
    """
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + HASH_BYTES, side="right")))
        part = data[low : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(part)), out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[first]) * _powers_of(_BASE_INVERSE, len(part) + 1)[first]
        i = j
    view, long = memoryview(np.ascontiguousarray(data)), np.flatnonzero(ends - starts > LONG_SPAN)
    spans = zip(starts[long].tolist(), ends[long].tolist())
    out[long] = np.fromiter((xxhash.xxh3_64_intdigest(view[s:e]) for s, e in spans), np.uint64, len(long))
    return mix(out)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the n word hashes from every position that has n words left."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += words[i : i + count]
    return mix(out)


def as_long(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed ones of a LongType column."""
    return np.ascontiguousarray(x).view(np.int64)


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words, each followed by one space, and where each begins (plus the total length)."""
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    take = np.repeat(starts - at[:-1], np.diff(at)) + np.arange(at[-1])
    out = np.append(data, np.uint8(32))[take]
    out[at[1:] - 1] = 32
    return out, at

"""Byte-level BPE encoding and decoding of a text column.

Pre-tokenisation works on arrays, not with a regular expression. Every
character becomes a symbol from a table of Unicode classes, and every symbol is
a function from tokeniser state to state. Such functions compose associatively,
so the prefixes of many stretches of text are composed side by side, and the
state that each stretch starts in follows from the stretches before it. The
resulting pieces are merged pair by pair; the merges of a piece are cached.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsight.llm.bytetext import Chunk, chunks
from viewsight.llm.frames import with_columns, with_fields

# Symbols: what a character is, with what its followers make of it.
LETTER, NUMBER, OTHER, SUFFIX_1, SUFFIX_2, SPACE_BEFORE_TEXT, BREAK_BEFORE_TEXT, SPACE_RUN = range(8)
# States: which kind of piece the last character belongs to.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_SPACES, TWO_LEFT, ONE_LEFT = range(8)

WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

CACHED_PIECES = 200_000
ENCODED_BYTES = 1 << 20  # of text at a time: a piece takes many times its bytes in memory
DECODED_ROWS = 500
DECODED_TOKENS = 1 << 18
SHORT_PIECE = 64
NO_RANK = 1 << 30


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether the character begins a piece.

    Pieces are: an apostrophe with s, t, m, d, re, ve or ll; letters, numbers or
    other characters, each with a space before them if there is one; white space,
    which leaves its last character to a text that follows.
    """
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return CLOSED, False
    if symbol in (SUFFIX_1, SUFFIX_2) and state not in (IN_OTHERS, AFTER_SPACE):
        return (ONE_LEFT if symbol == SUFFIX_1 else TWO_LEFT), True
    if symbol == SPACE_BEFORE_TEXT:
        return AFTER_SPACE, True
    if symbol == BREAK_BEFORE_TEXT:
        return CLOSED, True
    if symbol == SPACE_RUN:
        return IN_SPACES, state != IN_SPACES
    kind = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return kind, state not in (kind, AFTER_SPACE)


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all composed functions as state tables, their composition table, piece begins by state and symbol).

    Symbol 8 + s is symbol s as the first character of a document.
    """
    symbols = [tuple(_step(state, s)[0] for state in range(8)) for s in range(8)]
    symbols += [(_step(CLOSED, s)[0],) * 8 for s in range(8)]
    functions = list(dict.fromkeys([tuple(range(8)), *symbols]))
    known = {f: i for i, f in enumerate(functions)}
    for f in functions:
        for g in symbols:
            if (fg := tuple(g[x] for x in f)) not in known:
                known[fg] = len(functions)
                functions.append(fg)
    compose = np.array([[known[tuple(g[x] for x in f)] for g in symbols] for f in functions], np.int32)
    begins = np.array([[_step(state, s)[1] for s in range(8)] + [True] * 8 for state in range(8)])
    return np.array(functions, np.uint8), compose, begins


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, other, or white space."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    out[WHITE_SPACE] = SPACE_RUN
    return out


def _symbols(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Symbol of every character; `first` marks the first character of each document."""
    out = _classes()[chars]
    last = np.append(first[1:], True)
    after = np.append(chars[1:], 0)
    text_follows = ~last & (np.append(out[1:], SPACE_RUN) != SPACE_RUN)
    space = (out == SPACE_RUN) & text_follows
    out[space] = np.where(chars[space] == 32, SPACE_BEFORE_TEXT, BREAK_BEFORE_TEXT)
    quotes = np.flatnonzero((chars == ord("'")) & ~last)
    one = after[quotes]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SUFFIX_1
    quotes = quotes[~last[quotes + 1]]
    one, two = after[quotes], after[quotes + 1]
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    out[quotes[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = SUFFIX_2
    return out + np.uint8(8) * first


def piece_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which characters begin a piece."""
    functions, compose, begins = _automaton()
    symbols = _symbols(chars, first)
    rows = max(1, int(len(symbols) ** 0.5))
    width = -(-len(symbols) // rows)
    grid = np.zeros(rows * width, np.uint8)
    grid[: len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    prefix = np.zeros((width + 1, rows), np.int32)
    for i in range(width):
        prefix[i + 1] = compose[prefix[i], grid[i]]
    entry = np.zeros(rows, np.uint8)
    for row in range(1, rows):
        entry[row] = functions[prefix[width, row - 1], entry[row - 1]]
    return begins[functions[prefix[:-1], entry], grid].T.ravel()[: len(symbols)]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of any length: the pair with the lowest rank is merged first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(len(piece) - 1) if (pair := piece[i : i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = ends[i]
        if middle <= i or middle == len(piece) or ends[middle] != end:
            continue  # one of its parts has been merged with another since
        ends[i], ends[middle] = end, 0
        if end < len(piece):
            before[end] = i
            if (rank := ranks.get(piece[i : ends[end]])) is not None:
                heappush(heap, (rank, i, ends[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heappush(heap, (rank, left, end))
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return out


class Vocabulary:
    """Tokens with their ranks, and the rank of what every mergeable pair of token ids becomes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs) + [1 << 62])
        self.merged = np.array([pairs[pair] for pair in self.pairs[:-1].tolist()] + [NO_RANK])
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], NO_RANK)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (int32 bytes) of many short pieces, one merge in every unfinished piece at a time."""
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        tokens = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(len(tokens), NO_RANK)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self.rank_of(tokens[inside], tokens[inside + 1])
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(tokens)), starts)
            done = best >> 32 == NO_RANK
            at = (best & 0xFFFFFFFF)[~done]
            tokens[at] = rank[at]
            keep = np.repeat(~done, np.diff(np.append(starts, len(tokens))))
            if done.any():
                ids, whose = tokens[~keep].astype(np.int32).tobytes(), owner[starts[done]].tolist()
                ends = np.cumsum(np.diff(np.append(starts, len(tokens)))[done]) * 4
                for piece, s, e in zip(whose, [0, *ends.tolist()], ends.tolist()):
                    out[piece] = ids[s:e]
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            tokens, owner, rank = tokens[keep], owner[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(tokens) - 1)
                together = (owner[left] == owner[right]) & (left < right)
                rank[left] = np.where(together, self.rank_of(tokens[left], tokens[right]), NO_RANK)
        return out


class Encoder:
    """Encodes chunks of documents; keeps the merges of the first CACHED_PIECES different pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cache: dict[bytes, bytes] = {}

    def _merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        short = [piece for piece in pieces if len(piece) <= SHORT_PIECE]
        found = dict(zip(short, self.vocabulary.merge_all(short)))
        for piece in pieces:
            if len(piece) > SHORT_PIECE:
                found[piece] = np.array(merge_pairs(piece, self.vocabulary.ranks), np.int32).tobytes()
        for piece in pieces[: max(0, CACHED_PIECES - len(self.cache))]:
            self.cache[piece] = found[piece]
        return found

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a chunk, and where each document's begin (plus the total)."""
        if not len(chunk.data):
            return np.zeros(0, np.int32), np.zeros(len(chunk) + 1, np.int64)
        raw = chunk.data.tobytes()
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((chunk.data & 0xC0) != 0x80)
        first = np.zeros(len(chars) + 1, bool)
        first[np.searchsorted(at, chunk.offsets)] = True
        starts = at[piece_starts(chars, first[:-1])]
        bounds = np.append(starts, len(raw)).tolist()
        pieces = [raw[s:e] for s, e in zip(bounds, bounds[1:])]
        ids = list(map(self.cache.get, pieces))
        new = list({piece: None for piece, found in zip(pieces, ids) if found is None})
        if new:
            merged = self._merge(new)
            ids = [found or merged[piece] for piece, found in zip(pieces, ids)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        before = np.concatenate([[0], np.cumsum(sizes)])
        return np.frombuffer(b"".join(ids), np.int32), before[np.searchsorted(starts, chunk.offsets)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file's tokens with their ranks: one base64 token and its number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(docs: DataFrame, vocabulary: str | None = None, offsets: bool = False) -> DataFrame:
    """The table with `token_ids` (array of int) in place of `text`.

    With `offsets`, `token_starts` (array of int) tells at which byte of the text each token begins; `decode` uses it.

    `vocabulary` is the path of a rank file, by default byte_bpe_50k.tiktoken in the folder
    TOKENIZER_DIR. There are no special tokens: their names in a text are ordinary
    text. A null or empty text has no tokens. Bytes that are no UTF-8 count as the character U+FFFD. Input
    columns `token_ids` and, with `offsets`, `token_starts` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(Vocabulary(read_ranks(vocabulary or default_vocabulary()))))
    numbers = T.ArrayType(T.IntegerType(), False)
    names = ["token_ids", "token_starts"] if offsets else ["token_ids"]
    schema = with_fields(docs, *[T.StructField(name, numbers) for name in names], without=("text",))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value  # one in each Python worker, which keeps its cache from task to task
        for chunk in chunks(batches, limit=ENCODED_BYTES):
            ids, at = encoder.encode(chunk)
            columns = {"token_ids": _lists(at, ids)}
            if offsets:
                ends = np.concatenate([[0], np.cumsum(encoder.vocabulary.sizes[ids])])
                columns["token_starts"] = _lists(at, ends[:-1] - np.repeat(ends[at[:-1]], np.diff(at)))
            yield with_columns(chunk.rows, schema, **columns)

    return docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(run, schema)


def _lists(at: np.ndarray, ids: np.ndarray) -> pa.Array:
    kind = pa.list_(pa.field("element", pa.int32(), nullable=False))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()), type=kind)


def decode(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The table with `decoded` (binary) added: the bytes of each row's `token_ids`, empty for null.

    If the table has `token_starts`, every token's bytes go to the place named there, so the starts of some tokens
    of a text, less the first one, decode just that part. Token ids outside the vocabulary are an error.
    """
    ranks = read_ranks(vocabulary or default_vocabulary())
    words = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        words[rank] = token
    ends = np.cumsum(list(map(len, words)))
    table = tokens.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(words), np.uint8), np.append(0, ends)))
    schema = with_fields(tokens, T.StructField("decoded", T.BinaryType()))

    def text(ids: pa.ListScalar, starts: pa.ListScalar | None) -> bytes:
        if not ids.is_valid or not len(ids):
            return b""
        data, bounds = table.value
        ids = ids.values.to_numpy()
        if ids.min() < 0:
            raise IndexError("negative token id")
        sizes = bounds[ids + 1] - bounds[ids]
        at = np.cumsum(sizes) - sizes if starts is None or not starts.is_valid else starts.values.to_numpy().astype(np.int64)
        out = np.zeros(int((at + sizes).max()), np.uint8)
        for part in (slice(i, i + DECODED_TOKENS) for i in range(0, len(ids), DECODED_TOKENS)):
            size = sizes[part]
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(at[part], size) + inside] = data[np.repeat(bounds[ids[part]], size) + inside]
        return out.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, DECODED_ROWS) for whole in batches for i in range(0, len(whole), DECODED_ROWS)):
            lists = batch.column(batch.schema.get_field_index("token_ids"))
            known = batch.schema.get_field_index("token_starts")
            starts = batch.column(known) if known >= 0 else [None] * len(lists)
            yield with_columns(batch, schema, decoded=pa.array(map(text, lists, starts), pa.binary()))

    return tokens.mapInArrow(run, schema)

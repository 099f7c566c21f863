"""Stretches of a text that repeat themselves, such as a phrase said over and over.

The documents of a chunk share one grammar. Re-Pair replaces frequent pairs of neighbouring words or
symbols by a new symbol, round after round; what is left is halved into pairs as it stands. Each run lies
across the middle of exactly one smallest symbol, so every symbol is searched once, where it first occurs,
for runs across its middle. They are then moved to all places that the symbol derives, and those that nothing
extends there are the runs of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from viewsight.llm.bytetext import Chunk, chunks, spaced
from viewsight.llm.frames import strings, with_columns, with_fields

STEP = 1 << 21  # pairs of words compared at a time
U = np.uint64
PRIME = (1 << 61) - 1
LOW = (1 << 31) - 1
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class Symbols(NamedTuple):
    """Places of grammar symbols: number of the symbol, first word, middle and end of each."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def word_ids(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Dense numbers for the words of a chunk, equal for equal words only."""
    raw, known = chunk.data.tobytes(), {}
    words = (raw[s:e] for s, e in zip(starts.tolist(), ends.tolist()))
    return np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(starts))


def _chosen(pair: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Pairs to replace in one round: those that occur at least twice and are more frequent than the pairs they overlap."""
    kind = np.full(len(pair), -1)
    kind[inside], kinds = pd.factorize(pair[inside])
    counts = np.bincount(kind[inside], minlength=len(kinds))
    # Equally frequent pairs take turns in an order drawn anew each time, else a repeated passage would shrink by one pair a round.
    rank = counts * len(kinds) + np.random.default_rng(len(kinds)).permutation(len(kinds))
    rank[counts < 2] = -1
    rank = np.where(inside, rank[kind], -1) if len(kinds) else kind
    padded = np.concatenate([[-1], rank, [-1]])
    best = (rank >= 0) & (rank >= padded[:-2]) & (rank >= padded[2:])
    # In a row of equal words pairs overlap their like: every other one is replaced.
    at = np.arange(len(pair))
    head = np.append(True, kind[1:] != kind[:-1])[: len(pair)]
    return best & ((at - np.maximum.accumulate(np.where(head, at, 0))) % 2 == 0)


def grammar(words: np.ndarray, doc: np.ndarray) -> Symbols:
    """All places of all symbols that derive two words or more; symbols never reach over two documents."""
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end = start + 1
    found: list[tuple[np.ndarray, ...]] = []
    count = int(words.max(initial=-1)) + 1
    frequent = True
    while len(symbol) > 1:
        inside = doc[start[1:]] == doc[start[:-1]]
        if not inside.any():
            break
        if frequent:
            pair = symbol[:-1] * count + symbol[1:]
            chosen = _chosen(pair, inside)
            left = np.flatnonzero(chosen)
            # Once few pairs repeat, further rounds would cost more than halving what is left.
            frequent = len(left) > len(symbol) >> 8
            if not len(left):
                continue
            rule = pd.factorize(pair[left])[0] + count
        else:
            at = np.arange(len(symbol))
            first = np.append(True, ~inside)
            even = (at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0
            left = np.flatnonzero(even[:-1] & inside)
            rule = np.arange(len(left)) + count
        found.append((rule, start[left], end[left], end[left + 1]))
        symbol[left], end[left] = rule, end[left + 1]
        count = int(rule.max()) + 1
        stays = np.ones(len(symbol), bool)
        stays[left + 1] = False
        symbol, start, end = symbol[stays], start[stays], end[stays]
    return Symbols(*(np.concatenate(x) for x in zip(*found))) if found else Symbols(*(np.zeros(0, np.int64) for _ in range(4)))


def _matches(words: np.ndarray, i: np.ndarray, q: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether words i and i + q are the same and both within low:high."""
    inside = (i >= low) & (i + q < high)
    i = np.where(inside, i, 0)
    return inside & (words[i] == words[np.where(inside, i + q, 0)])


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo PRIME, for values below it."""
    a_high, a_low, b_high, b_low = a >> U(31), a & U(LOW), b >> U(31), b & U(LOW)
    middle = a_low * b_high + a_high * b_low
    total = (a_high * b_high << U(1)) + (middle >> U(30)) + ((middle & U(LOW >> 1)) << U(31)) + a_low * b_low
    return _reduced(total)


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & U(PRIME)) + (x >> U(61))
    return np.where(x >= U(PRIME), x - U(PRIME), x)


class Extension:
    """How far two places of a text agree, by search over sums of powers modulo a prime.

    Stretches that differ have the same sum with a chance of about 4e-19.
    """

    def __init__(self, words: np.ndarray):
        pick = np.random.default_rng(7)
        values = pick.integers(1, PRIME, int(words.max(initial=0)) + 1, dtype=np.uint64)
        power, step = np.ones(1, np.uint64), pick.integers(PRIME >> 1, PRIME, 1, dtype=np.uint64)
        while len(power) <= len(words):
            power, step = np.concatenate([power, _times(power, step)]), _times(step, step)
        self.power = power[: len(words) + 1]
        terms = _times(values[words], self.power[:-1])
        # High and low halves are added up apart, as the sum of whole terms would overflow.
        high, low = _reduced(np.cumsum(terms >> U(31))), _reduced(np.cumsum(terms & U(LOW)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), _reduced(_times(high, np.full(1, 1 << 31, np.uint64)) + low)])

    def same(self, i: np.ndarray, q: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether `size` words from i on are those from i + q on."""
        here = _reduced(self.sums[i + size] + U(PRIME) - self.sums[i])
        return _times(here, self.power[q]) == _reduced(self.sums[i + q + size] + U(PRIME) - self.sums[i + q])

    def reach(self, i: np.ndarray, q: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """The largest number of words, `most` at most, that agree from i on, or before i."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) >> 1
            good = self.same(i - half if back else i, q, half)
            low, high = np.where(good, half, low), np.where(good, high, half - 1)
        return low


def _candidates(
    words: np.ndarray, s: np.ndarray, m: np.ndarray, e: np.ndarray, agreeing: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(symbol, word i, period q) where word i, next to a middle, lies in a row of at least `agreeing` words that recur q later."""
    half = (e - s) >> 1
    for right in (True, False):
        # A run has a full period on one side of the middle at least, so the word beyond the middle is repeated there.
        most = np.minimum(e - m if right else m - s, half)
        total = np.cumsum(most)
        first = 0
        while first < len(most):
            last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + STEP, side="right")))
            own = most[first:last]
            of = np.repeat(np.arange(first, last), own)
            q = np.arange(len(of)) - np.repeat(np.cumsum(own) - own, own) + 1
            i = m[of] - 1 if right else m[of] - q
            good = words[i] == words[i + q]
            of, q, i = of[good], q[good], i[good]
            agreed, going = np.ones(len(of), np.int64), [np.ones(len(of), bool), np.ones(len(of), bool)]
            for step in range(1, agreeing):
                for side, way in enumerate((-step, step)):
                    going[side] &= _matches(words, i + way, q, s[of], e[of])
                    agreed += going[side]
            good = agreed >= agreeing
            yield of[good], i[good], q[good]
            first = last


def middle_runs(words: np.ndarray, s: np.ndarray, m: np.ndarray, e: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """(symbol, start, end, period) of the runs across the middle m of each stretch s:e, as far as they reach within it."""
    # At least half the words of a run recur a period later.
    found = [np.concatenate(x) for x in zip(*_candidates(words, s, m, e, (min_length + 1) // 2))]
    if not found or not len(found[0]):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    of, i, q = found
    extension = Extension(words)
    begin = i - extension.reach(i, q, i - s[of], back=True)
    end = i + q + extension.reach(i, q, e[of] - i - q)
    good = end - begin >= np.maximum(min_length, 2 * q)
    of, i, q, begin, end = (x[good] for x in (of, i, q, begin, end))
    # The smallest period of each stretch; its multiples are found as well.
    order = np.lexsort((q, end, begin, of))
    of, i, q, begin, end = (x[order] for x in (of, i, q, begin, end))
    new = np.append(True, (of[1:] != of[:-1]) | (begin[1:] != begin[:-1]) | (end[1:] != end[:-1]))[: len(of)]
    of, i, q, begin, end = (x[new] for x in (of, i, q, begin, end))
    return of, begin, end, q


def find_runs(words: np.ndarray, doc: np.ndarray, bounds: np.ndarray, min_length: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run of the documents in a chunk, by start and period.

    `words` numbers the words, `doc` the document of each, and document d has the words from bounds[d] to bounds[d + 1].
    """
    places = grammar(words, doc)
    long = places.end - places.start >= min_length
    places = Symbols(*(x[long] for x in places))
    order = np.argsort(places.rule, kind="stable")
    places = Symbols(*(x[order] for x in places))
    first = np.flatnonzero(np.append(True, places.rule[1:] != places.rule[:-1])[: len(order)])
    counts = np.diff(np.append(first, len(order)))
    of, begin, end, period = middle_runs(words, places.start[first], places.middle[first], places.end[first], min_length)
    # To all places of the symbol.
    times = counts[of]
    place = np.repeat(first[of], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    moved = places.start[place] - np.repeat(places.start[first[of]], times)
    begin, end, period = np.repeat(begin, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)
    low, high = bounds[doc[begin]], bounds[doc[begin] + 1]
    maximal = ~_matches(words, begin - 1, period, low, high) & ~_matches(words, end - period, period, low, high)
    begin, end, period = begin[maximal], end[maximal], period[maximal]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def find_repeats(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add to every document its `runs`, its number of words and the text without the repeats.

    Words are stretches between ASCII white space, compared as they are. A run is a stretch of at least
    `min_length` words (2 or more), and of two periods, in which every word recurs one period later, and that no word next to
    it continues; its period is the smallest. `runs` lists (start, length, period) in words, by start and
    period. `collapsed` joins by one space the words that no run holds after its first period. A null text
    counts as empty. Columns named `runs`, `n_words` or `collapsed` are replaced. Every row is
    judged by itself, so rows with the same id or text give the same result.
    """
    schema = with_fields(
        docs, T.StructField("runs", T.ArrayType(RUN)), T.StructField("n_words", T.LongType()), T.StructField("collapsed", T.StringType())
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            starts, ends = chunk.word_spans()
            doc = chunk.owner(starts)
            bounds = np.searchsorted(doc, np.arange(len(chunk) + 1))
            begin, end, period = find_runs(word_ids(chunk, starts, ends), doc, bounds, min_length)
            rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (begin - bounds[doc[begin]], end - begin, period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[begin], np.arange(len(chunk) + 1)), pa.int32()), rows)
            repeats = np.zeros(len(starts) + 1, np.int64)
            np.add.at(repeats, begin + period, 1)
            np.add.at(repeats, end, -1)
            kept = np.cumsum(repeats)[:-1] == 0
            text, at = spaced(chunk.data, starts[kept], ends[kept])
            raw, at = text.tobytes(), at[np.searchsorted(doc[kept], np.arange(len(chunk) + 1))].tolist()
            collapsed = strings([raw[s : max(s, e - 1)] for s, e in zip(at, at[1:])])
            yield with_columns(chunk.rows, schema, runs=runs, n_words=pa.array(np.diff(bounds), pa.int64()), collapsed=collapsed)

    return docs.mapInArrow(search, schema)

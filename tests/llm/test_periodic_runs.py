"""Runs of small documents against a plain comparison with every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from viewsight.llm.periodic_runs import find_repeats, find_runs


def expected(words: list, min_length: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(min_length, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def text_of(pick: random.Random) -> list[int]:
    words = [pick.randrange(pick.choice([1, 2, 4])) for _ in range(pick.randrange(90))]
    if words and pick.random() < 0.5:
        a, p = pick.randrange(len(words)), pick.randrange(1, 12)
        for i in range(a + p, len(words)):
            words[i] = words[i - p]
    return words


@pytest.mark.parametrize("min_length", [3, 12])
def test_runs_of_random_words(min_length):
    pick = random.Random(min_length)
    for _ in range(150):
        docs = [text_of(pick) for _ in range(pick.randrange(6))]
        docs += docs[:2]
        doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        bounds = np.searchsorted(doc, np.arange(len(docs) + 1))
        start, end, q = find_runs(np.array([w for d in docs for w in d], np.int64), doc, bounds, min_length)
        got = sorted(zip(doc[start].tolist(), (start - bounds[doc[start]]).tolist(), (end - start).tolist(), q.tolist()))
        assert got == [(i, *run) for i, d in enumerate(docs) for run in expected(d, min_length)]


def test_words_that_sums_of_powers_confuse():
    """A Thue-Morse word and its opposite differ everywhere, though many hashes call them equal."""
    word = [i.bit_count() % 2 for i in range(2048)]
    words = np.array(word + [1 - w for w in word], np.int64)
    start, end, q = find_runs(words, np.zeros(len(words), np.int64), np.array([0, len(words)]), 12)
    assert list(zip(start.tolist(), (end - start).tolist(), q.tolist())) == expected(words.tolist(), 12)


def test_columns_and_odd_rows(spark):
    rows = [
        (1, "so  it goes " * 5 + "on", "x", 1), (1, "so  it goes " * 5 + "on", "x", 1), (None, None, None, None), (3, "", "x", 2),
        (4, " \n\t ", "x", 3), (5, "a " * 100_000, "x", 4), (6, "one two", "x", 5),
    ]
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs string, Collapsed int"))
    assert found.columns == ["doc_id", "text", "runs", "n_words", "collapsed"]
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.n_words, r.collapsed) for r in found.collect()]
    goes = (1, [(0, 15, 3)], 16, "so it goes on")
    assert got == [goes, goes, (None, [], 0, ""), (3, [], 0, ""), (4, [], 0, ""), (5, [(0, 100_000, 1)], 100_000, "a"), (6, [], 2, "one two")]


def test_no_documents(spark):
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []

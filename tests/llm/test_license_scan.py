"""License names and notices against plain Python, on all given documents and on small ones."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from viewsight.llm.license_scan import NOTICES, PHRASES, find_licenses
from viewsight.llm.queries import license_notices

MIT = next(text for text, label in NOTICES.items() if label == "mit")


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def named(text: str | None) -> tuple:
    words = words_of(text)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_names_in_all_documents(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    rows = license_notices(spark, folder).collect()
    assert sorted(tuple(r[:6]) for r in rows) == sorted((int(d), *named(None if pd.isna(t) else t)) for d, t in zip(docs.doc_id, docs.text))
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1
        assert (r.score > 0) == (r.labels != "")


def found_in(spark, *texts: str | None) -> list:
    rows = spark.createDataFrame([(i, text, i, "x") for i, text in enumerate(texts)], "doc_id long, text string, `row` long, licenses string")
    return [[(x.start, x.end, x.label, x.n_found) for x in r.licenses] for r in sorted(find_licenses(rows).collect())]


def test_changed_notices(spark):
    n = len(words_of(MIT))
    added = MIT.replace("free of charge", "totally free of charge")
    changed = MIT.replace("person", "human")
    half = " ".join(MIT.split()[: n // 2])
    found = found_in(spark, f"Read this. {MIT}", added, changed, half, f"{MIT} and {MIT}")
    assert found == [[(2, 2 + n, "mit", n)], [(0, n + 1, "mit", n)], [(0, n, "mit", n - 1)], [], [(0, n, "mit", n), (n + 1, 2 * n + 1, "mit", n)]]


def test_names_close_together_and_look_alikes(spark):
    found = found_in(spark, "MIT license, mit-License", "GNU Lesser General Public License", "mıt license", "general public", "CC BY-NC 4.0!")
    assert found == [[(0, 2, "mit", 2), (2, 4, "mit", 2)], [(0, 5, "lgpl", 5), (2, 5, "gpl", 3)], [], [], [(0, 5, "cc-by-nc", 5)]]


def test_odd_rows(spark):
    rows = [(None, "MIT license"), (None, None), (1, "Apache License"), (1, "Apache License"), (1, "x Apache License"), (2, ""), (3, "mit license " * 20_000)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, r.n_words, len(r.licenses), r.licenses[-1].start if r.licenses else None) for r in found)
    assert got == [(0, 0, 0, None), (0, 2, 1, 0), (1, 2, 1, 0), (1, 2, 1, 0), (1, 3, 1, 1), (2, 0, 0, None), (3, 40_000, 20_000, 39_998)]


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []

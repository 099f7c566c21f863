"""Text quality by logistic regression over hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates (FTRL-Proximal):
each weight has a learning rate of its own and stays exactly zero until its
n-gram has moved it past the L1 threshold, so a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsight.llm.bytetext import Chunk, chunks, gram_hashes, span_hashes
from viewsight.llm.frames import with_columns, with_fields


_MASK = np.arange(256, dtype=np.uint8)
_MASK[ord("a") : ord("z") + 1] = _MASK[128:] = ord("a")
_MASK[ord("A") : ord("Z") + 1] = ord("A")
_MASK[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class Settings:
    """`max_rows` bounds the labelled sample that is learned from; `slot_bits` the size of the model."""

    max_rows: int = 10_000
    slot_bits: int = 18
    longest_gram: int = 2
    passes: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def _features(chunk: Chunk, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, slot) of every word n-gram of a chunk, ordered by document, and n-grams per document.

    Each n-gram is taken twice: of the words themselves, and of their forms, which
    also tell about words never seen before. A form is how the word ends, letters and
    digits masked, and whether it repeats the word before it.
    """
    starts, ends = chunk.word_spans()
    words, owner = span_hashes(chunk.data, starts, ends), chunk.owner(starts)
    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    forms = span_hashes(_MASK[chunk.data], np.maximum(starts, ends - 3), ends) * np.uint64(3) + repeats
    docs, slots = [], []
    for sequence, n in product((words, forms), range(1, settings.longest_gram + 1)):
        grams = gram_hashes(sequence, n)
        inside = owner[: len(grams)] == owner[n - 1 :][: len(grams)]
        docs.append(owner[: len(grams)][inside])
        slots.append((grams[inside] >> np.uint64(64 - settings.slot_bits)).astype(np.int64))
    doc, slot = np.concatenate(docs), np.concatenate(slots)
    order = np.argsort(doc, kind="stable")
    return doc[order], slot[order], np.bincount(doc, minlength=len(chunk))


def _scale(counts: np.ndarray) -> np.ndarray:
    """Value of one n-gram, so that texts of any length weigh about the same."""
    return 10 / np.maximum(counts, 10)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Learner:
    """FTRL-Proximal state; the last slot is the bias."""

    def __init__(self, settings: Settings):
        self.s = settings
        self.z = np.zeros((1 << settings.slot_bits) + 1)
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, rate = self.z[at], (self.s.beta + np.sqrt(self.n[at])) / self.s.alpha + self.s.l2
        return np.where(np.abs(z) <= self.s.l1, 0, (np.sign(z) * self.s.l1 - z) / rate)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        slope = (_sigmoid(w @ values) - label) * values
        grown = self.n[slots] + slope**2
        self.z[slots] += slope - (np.sqrt(grown) - np.sqrt(self.n[slots])) / self.s.alpha * w
        self.n[slots] = grown


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Weights learned from documents (doc_id, text) and labels (doc_id, label: 0 or 1); the last one is the bias.

    At most `settings.max_rows` labels are used, chosen and ordered by a hash of `doc_id`, so the
    same tables always give the same model. Updates depend on each other, so one
    task makes them. Other labels and null are ignored; without any all weights are zero.
    """
    order = F.xxhash64("doc_id").alias("order")
    chosen = labels.where("label in (0, 1)").select(order, "doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy("order", "doc_id", "label").limit(settings.max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("order", "text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for chunk in chunks(batches):
            _, slots, counts = _features(chunk, settings)
            at = np.concatenate([[0], np.cumsum(counts)])
            for doc, (label, scale) in enumerate(zip(chunk.rows.column("label").to_pylist(), _scale(counts))):
                own, times = np.unique(slots[at[doc] : at[doc + 1]], return_counts=True)
                rows.append((np.append(own, -1).astype(np.int32), np.append(times * scale, 1).astype(np.float32), label))
        learner = Learner(settings)
        for _ in range(settings.passes):
            for row in rows:
                learner.learn(*row)
        yield pa.RecordBatch.from_pydict({"weights": [learner.weights(slice(None)).astype(np.float32).tobytes()]})

    found = sample.mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros((1 << settings.slot_bits) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, settings: Settings = Settings()) -> DataFrame:
    """The table with `score`: the likelihood that a text has label 1, from the whole text alone.

    An empty or null text gets the score of the bias. An input column `score` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    schema = with_fields(docs, T.StructField("score", T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for chunk in chunks(batches):
            doc, slots, counts = _features(chunk, settings)
            sums = np.bincount(doc, weights=w[slots], minlength=len(chunk))
            yield with_columns(chunk.rows, schema, score=pa.array(_sigmoid(sums * _scale(counts) + w[-1]), pa.float64()))

    return docs.mapInArrow(run, schema)

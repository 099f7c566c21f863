"""Near-duplicate embeddings by randomly rotated binary codes.

A rotated unit vector is reduced to the signs of its coordinates, with one stored
number: its inner product with its own code. Dividing by it makes the inner
product of the code and another rotated vector an unbiased estimate of the two vectors'
cosine, with a known error bound. Pairs that meet under a short code of one of several rotations
are estimated this way, and only those whose bound reaches the threshold are
computed exactly from both vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.operators.components import connected_components
from viewsight.session import materialize

TABLES = 8  # short codes of each vector; two vectors at the threshold share one with a chance over 0.999
KEY_BITS = 16
FLIPPED = 3  # least certain bits of a short code, looked up both ways
BOUND = 4.0  # standard errors within which an estimate must reach the threshold


@lru_cache(16)
def _rotation(size: int, table: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([size, table]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _unit(column: pa.Array, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        sizes = np.asarray(batch.column(batch.schema.get_field_index("size")))
        for size in np.unique(sizes).tolist():
            yield size, batch.filter(pa.array(sizes == size))


def _short_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, table, key, probe): the short codes of each vector, and their neighbours to look up as well."""
    for size, batch in _by_size(batches):
        unit = _unit(batch.column(1), size)
        bits = min(KEY_BITS, size)
        for table in range(TABLES):
            turned = (unit @ _rotation(size, table + 1))[:, :bits]
            key = (turned > 0) @ (1 << np.arange(bits))
            weak = 1 << np.argsort(np.abs(turned), axis=1)[:, :FLIPPED]
            for flips in range(1 << min(FLIPPED, bits)):
                other = key.copy()
                for i in range(weak.shape[1]):
                    other ^= weak[:, i] * (flips >> i & 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(key), table, np.int32)), pa.array(other.astype(np.int64)), pa.array(np.full(len(key), flips > 0))],
                    names=["id", "table", "key", "probe"],
                )


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, code, own): the signs of a rotated vector, and its inner product with them."""
    for size, batch in _by_size(batches):
        turned = _unit(batch.column(1), size) @ _rotation(size, 0)
        code = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(code, pa.binary()), pa.array(np.abs(turned).sum(axis=1) / size**0.5)], names=["id", "code", "own"])


def linked_pairs(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Pairs (a, b) of ids with one label and a cosine of at least `min_cosine`.

    `vectors` has distinct `id` (long), `label`, `size` and `embedding`, finite and not zero.
    """
    plain = vectors.select("id", "embedding", "size")
    keyed = plain.mapInArrow(_short_codes, "id long, table int, key long, probe boolean").join(vectors.select("id", "label", "size"), "id")
    same = ["label", "size", "table", "key"]
    stored = keyed.where("not probe").select(F.col("id").alias("y"), *same)
    met = keyed.select(F.col("id").alias("x"), *same).join(stored, same).where("x <> y")
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    codes = plain.mapInArrow(_codes, "id long, code binary, own double").withColumnRenamed("id", "a")
    second = plain.select(F.col("id").alias("b"), F.col("embedding").alias("second"), "size")

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            pair = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            turned = _unit(pair["second"], size) @ _rotation(size, 0)
            packed = np.frombuffer(b"".join(pair["code"].to_pylist()), np.uint8).reshape(len(batch), -1)
            signs = np.unpackbits(packed, axis=1, count=size) * 2.0 - 1
            own = np.asarray(pair["own"])
            cosine = (signs * turned).sum(axis=1) / size**0.5 / own
            error = np.sqrt(np.maximum(0, 1 - own**2)) / own / max(1, size - 1) ** 0.5
            yield batch.filter(pa.array(cosine + BOUND * error + 1e-9 >= min_cosine)).select(["a", "b", "second", "size"])

    likely = pairs.join(codes, "a").join(second, "b").select("a", "b", "code", "own", "second", "size")
    likely = likely.mapInArrow(estimate, "a long, b long, second array<float>, size int")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            cosine = (_unit(batch.column(2), size) * _unit(batch.column(3), size)).sum(axis=1)
            yield batch.filter(pa.array(cosine >= min_cosine)).select(["a", "b"])

    first = plain.select(F.col("id").alias("a"), F.col("embedding").alias("first"))
    return likely.join(first, "a").select("a", "b", "first", "second", "size").mapInArrow(exact, "a long, b long")


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector of (vec_id, embedding, label).

    Vectors are linked if their labels are equal and not null and their cosine is at
    least `min_cosine`. Vectors that are null, empty or zero, or that hold a null or a
    number that is not finite, are linked with none; neither are those without an id
    or of another length. `component_id` is the smallest `vec_id` reachable over links, and
    `kept` marks that vector. Equal vectors are compared as one and counted each.
    """
    v = F.col("embedding").cast("array<float>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("embedding"), "label")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    classes = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = materialize(classes.withColumn("size", F.size("embedding")), "vector-classes")
    links = materialize(linked_pairs(classes, min_cosine), "vector-links")
    sizes = classes.select(F.col("id").alias("other"), "copies")
    both = links.union(links.select("b", "a")).select(F.col("a").alias("id"), F.col("b").alias("other"))
    others = both.join(sizes, "other").groupBy("id").agg(F.sum("copies").alias("others"))
    parts = connected_components(links).select(F.col("node").alias("id"), "component")
    found = classes.join(others, "id", "left").join(parts, "id", "left").select(
        "label", "embedding",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.where(usable).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))

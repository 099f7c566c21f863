"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most four bits, cut into three segments,
differ in at most one bit in some segment. So every segment is indexed once
for each of its bits with that bit deleted: fingerprints that may be linked
meet in an equality join on one such variant, where their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsight.llm.bytetext import as_long, chunks, spaced
from viewsight.operators.components import connected_components
from viewsight.session import materialize

SEED = 42


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of the fewest segments, but two at least, of which one differs by one bit at most."""
    count = max(2, max_distance // 2 + 1)
    bounds = [64 * i // count for i in range(count + 1)]
    return [(s, e - s) for s, e in zip(bounds, bounds[1:])]


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint: long): each bit is set if more than half of the text's shingle hashes set it.

    Texts are taken in lower case (A-Z) as words between ASCII white space. A shingle is
    `shingle` words joined by a space, or all words of a shorter text; repeats
    count. A text without words (or null) has fingerprint zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            starts, ends = chunk.word_spans()
            text, at = spaced(chunk.lower(), starts, ends)
            raw = text.tobytes()
            words = np.bincount(chunk.owner(starts), minlength=len(chunk))
            counts = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
            first_word = np.cumsum(words) - words
            first = np.cumsum(counts) - counts
            begin = np.arange(counts.sum()) + np.repeat(first_word - first, counts)
            end = np.minimum(begin + shingle, np.repeat(first_word + words, counts))
            slices = map(slice, at[begin].tolist(), (at[end] - 1).tolist())
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(raw.__getitem__, slices), repeat(SEED)), np.uint64, len(begin))
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            out = np.zeros((len(chunk), 64), bool)
            for doc in np.flatnonzero(counts).tolist():
                out[doc] = 2 * bits[first[doc] : first[doc] + counts[doc]].sum(axis=0, dtype=np.int64) > counts[doc]
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column(0),
                "fingerprint": as_long(np.packbits(out, axis=1, bitorder="little").view("<u8").ravel()),
            })

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {ids}, fingerprint long")


def _variants(max_distance: int) -> Column:
    """All index keys of a fingerprint: its segments, each with one bit deleted."""
    keys = []
    for start, bits in segments(max_distance):
        segment = F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << bits) - 1)
        for i in range(bits):
            low, high = segment.bitwiseAND((1 << i) - 1), F.shiftright(segment, i + 1)
            rest = F.shiftleft(high, i).bitwiseOR(low)
            keys.append(rest.bitwiseOR(F.lit((start + i) << 56)))
    return F.array(*keys)


def _first_common_key(difference: Column, max_distance: int) -> Column:
    """Deleted bit of the first variant that two fingerprints with these differing bits share."""
    found = F.lit(None).cast("int")
    for start, bits in reversed(segments(max_distance)):
        part = F.shiftrightunsigned(difference, start).bitwiseAND((1 << bits) - 1)
        bit = F.when(part == 0, F.lit(start)).otherwise(F.lit(start) + F.bit_count(part - 1))
        found = F.when(F.bit_count(part) <= 1, bit).otherwise(found)
    return found


def links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs of different fingerprints (a, b: their ids) at most `max_distance` bits apart.

    `prints` has an id and a distinct `fingerprint` in each row. Each pair comes once,
    from the first variant that both have. The join is a sort-merge join at any size:
    Spark's estimate leaves out that each row becomes one for each of its variants, so it
    would broadcast a table far larger than its threshold.
    """
    keyed = prints.select("id", "fingerprint", F.explode(_variants(max_distance)).alias("key"))
    x, y = keyed.alias("x"), keyed.alias("y")
    difference = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    near = (F.col("x.id") < F.col("y.id")) & (F.bit_count(difference) <= max_distance)
    first = F.shiftrightunsigned("x.key", 56) == _first_common_key(difference, max_distance)
    return x.join(y.hint("merge"), (F.col("x.key") == F.col("y.key")) & near & first).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint: long, component_id) for every document.

    Documents are linked when their fingerprints differ in at most
    `max_distance` bits; `component_id` is the smallest `doc_id` reachable over
    links, the document itself included. Documents with one fingerprint are
    one node, so copies are never paired. Texts without words are linked like
    any others. Rows without a `doc_id` get a component from rows that have one, or null.
    The joins that name components are sort-merge joins at any size: both of their sides
    may have a row for every document, which compressed files make look small enough to broadcast.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    parts = connected_components(links(nodes.where("id is not null"), max_distance))
    named = nodes.join(parts.hint("merge"), nodes.id == parts.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")

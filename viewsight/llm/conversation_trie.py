"""The prefix trie of conversations: which opening turns they share, and what sharing them saves.

Conversations become sequences of turn keys and are sorted over the cluster, so that those with a
common opening lie together however many they are. Each task cuts its stretch into
shards of bounded size and packs every shard as a double-array trie. Only nodes on the first and
the last path of a shard can continue in another one: their sums are merged over all shards,
while all others are complete where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewsight.session import materialize

KEY_BYTES = 16
FREE = -1

NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends binary, ends_sha256 string"
)
EDGES = "first_path binary, first_sizes array<long>, first_conv long, last_path binary, last_sizes array<long>, last_conv long"
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of conv_id, turn, role and text: the key and the text's bytes of every turn, in order.

    Null turn numbers come first; turns with the same number follow their role, then their key.
    A null role or text counts as empty. Rows without a `conv_id` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("n_bytes"))
    gathered = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda x: F.struct(x["key"].alias("key"), x["n_bytes"].alias("n_bytes"))).alias("turns"))


class DoubleArray:
    """A trie in two arrays: the child of node s by turn c lies at BASE[s] + c, and CHECK holds s there."""

    def __init__(self, turns: int):
        self.base = np.zeros(2 * turns + 2, np.int64)
        self.check = np.full(2 * turns + 2, FREE, np.int64)
        self.check[0] = 0
        self.low = 1  # all places below are taken

    def _reserve(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def _free(self, count: int) -> np.ndarray:
        """The first `count` free places."""
        found, step = [np.zeros(0, np.int64)], 1024 + count
        while count:
            self._reserve(self.low + step)
            places = self.low + np.flatnonzero(self.check[self.low : self.low + step] == FREE)[:count]
            self.low = int(places[-1]) + 1 if len(places) == count else self.low + step
            count -= len(places)
            found.append(places)
        return np.concatenate(found)

    def _fit(self, turns: np.ndarray) -> int:
        """A base at which all children of a node find free places."""
        apart = turns - turns.min()
        start, width = self.low, max(16, 1 << 14 >> int(len(turns)).bit_length())
        while True:
            self._reserve(start + width + int(apart.max()) + 1)
            places = start + np.flatnonzero(self.check[start : start + width] == FREE)
            good = np.flatnonzero((self.check[places[:, None] + apart] == FREE).all(axis=1))
            if len(good):
                return int(places[good[0]] - turns.min())
            start, width = start + width, 2 * width if len(turns) < 64 else width

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Children of nodes that have none yet; those of one node stand together."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(first, len(parents)))
        for at, n in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = turns[at : at + n]
            self.base[parents[at]] = base = self._fit(own)
            self.check[base + own] = parents[at]
        only = first[counts == 1]
        places = self._free(len(only))
        self.base[parents[only]] = places - turns[only]
        self.check[places] = parents[only]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children that these turns lead to."""
        children = self.base[nodes] + turns
        assert (self.check[children] == nodes).all()
        return children


class Shard:
    """Sorted conversations as one double-array trie; `at` has the node of every turn, each path beginning at the root."""

    def __init__(self, paths: list[bytes], sizes: list[list[int]], convs: np.ndarray):
        new = np.array([i == 0 or paths[i] != paths[i - 1] for i in range(len(paths))])
        self.heads = np.flatnonzero(new)
        self.members = np.split(convs, self.heads[1:])
        self.paths = [paths[i] for i in self.heads.tolist()]
        self.sizes = [sizes[i] for i in self.heads.tolist()]
        self.length = np.array([len(p) // KEY_BYTES for p in self.paths])
        self.start = np.concatenate([[0], np.cumsum(self.length + 1)])
        words = np.frombuffer(b"".join(self.paths), "<u8").reshape(-1, 2)
        _, high = np.unique(words[:, 0], return_inverse=True)
        _, low = np.unique(words[:, 1], return_inverse=True)
        _, turns = np.unique(high * (len(words) + 1) + low, return_inverse=True)  # dense turn ids
        self.trie = DoubleArray(len(turns))
        self.at = np.zeros(self.start[-1], np.int64)
        first_turn = self.start[:-1] - np.arange(len(self.paths))
        node, going, depth = np.zeros(len(self.paths), np.int64), np.flatnonzero(self.length > 0), 0
        while len(going):
            turn, parent = turns[first_turn[going] + depth], node[going]
            child = np.append(True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1]))
            self.trie.add(parent[child], turn[child])
            node[going] = self.trie.step(parent, turn)
            depth += 1
            self.at[self.start[going] + depth] = node[going]
            going = going[self.length[going] > depth]

    def sums(self) -> dict[str, np.ndarray]:
        """For each node, by its place in the trie, what this shard adds to it."""
        at, start, lengths = self.at, self.start, self.length + 1
        n, size = len(at), len(self.trie.check)
        first = np.zeros(size, np.int64)
        first[at[::-1]] = np.arange(n)[::-1]
        new = first[at] == np.arange(n)
        depth = np.arange(n) - np.repeat(start[:-1], lengths)
        turn_bytes = np.zeros(n, np.int64)
        turn_bytes[depth > 0] = np.fromiter((x for s in self.sizes for x in s), np.int64, n - len(lengths))

        def to_end(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return np.repeat(total[start[1:]], lengths) - total[:-1]

        def total(values: np.ndarray, places: np.ndarray = at) -> np.ndarray:
            out = np.zeros(size, np.int64)
            np.add.at(out, places, values)
            return out

        ends = at[start[1:] - 1]
        leaf = np.ones(len(lengths), bool)
        longer = np.flatnonzero(lengths[1:] > lengths[:-1])
        leaf[longer] = at[start[longer + 1] + lengths[longer] - 1] != ends[longer]
        members = np.array([len(m) for m in self.members])
        smallest = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(smallest, at, np.repeat([int(m.min()) for m in self.members], lengths))
        depths = np.zeros(size, np.int64)
        depths[at] = depth
        return {
            "conv_id": smallest, "depth": depths,
            "n_convs": total(np.repeat(members, lengths)),
            "n_children": total(np.ones(np.count_nonzero(new & (depth > 0)), np.int64), self.trie.check[at[new & (depth > 0)]]),
            "n_leaves": total(np.repeat(leaf, lengths).astype(np.int64)),
            "saved_tokens": total(np.repeat(members, lengths) * to_end(turn_bytes) - to_end(turn_bytes * new)),
        }

    def edge_keys(self) -> dict[int, bytes]:
        """The nodes of the first and the last path, with a key that names the same node in other shards."""
        keys = {}
        for i in {0, len(self.paths) - 1}:
            keys |= zip(self.at[self.start[i] : self.start[i + 1]].tolist(), prefix_keys(self.paths[i]))
        return keys

    def rows(self) -> dict[str, pa.Array]:
        sums, keys, parents = self.sums(), self.edge_keys(), self.trie.check
        nodes = np.unique(self.at)
        up = parents[nodes]
        shared = np.zeros(len(parents), bool)
        shared[list(keys)] = True
        ids = {int(self.at[e - 1]): ",".join(map(str, m.tolist())).encode() for e, m in zip(self.start[1:].tolist(), self.members)}
        listed = nodes.tolist()
        open_up = [keys.get(p) if node else None for node, p in zip(listed, up.tolist())]
        return {
            "key": pa.array([keys.get(x) for x in listed], pa.binary()),
            "parent_key": pa.array(open_up, pa.binary()),
            "parent_conv_id": pa.array(sums["conv_id"][up], pa.int64(), mask=shared[up]),
            "ends": pa.array([ids.get(x) if x in keys else None for x in listed], pa.binary()),
            "ends_sha256": [None if x in keys else hashlib.sha256(ids.get(x, b"")).hexdigest() for x in listed],
        } | {name: pa.array(values[nodes]) for name, values in sums.items()}


def prefix_keys(path: bytes) -> Iterator[bytes]:
    """A key for each prefix of a path, from the empty one on."""
    state = hashlib.blake2b(digest_size=KEY_BYTES)
    yield state.digest()
    for i in range(0, len(path), KEY_BYTES):
        state.update(path[i : i + KEY_BYTES])
        yield state.digest()


def _fields(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _pack(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted conversations, shard by shard, with one more row for the edges of each shard."""
    names = {name: pa.binary() for name in ("key", "parent_key", "ends", "first_path", "last_path")}
    names |= {"ends_sha256": pa.string(), "first_sizes": pa.list_(pa.int64()), "last_sizes": pa.list_(pa.int64())}

    def full(columns: dict, count: int) -> pa.RecordBatch:
        order = _fields(f"{NODES}, {EDGES}")
        types = [names.get(name, pa.int64()) for name in order]
        arrays = [pa.array(columns[n], t) if n in columns else pa.nulls(count, t) for n, t in zip(order, types)]
        return pa.RecordBatch.from_arrays(arrays, names=order)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        paths, sizes, convs = rows["path"].to_pylist(), rows["sizes"].to_pylist(), rows["conv_id"].to_numpy()
        nodes = Shard(paths, sizes, convs).rows()
        yield full(nodes, len(nodes["key"]))
        yield full({
            "first_path": paths[:1], "first_sizes": sizes[:1], "first_conv": convs[:1],
            "last_path": paths[-1:], "last_sizes": sizes[-1:], "last_conv": convs[-1:],
        }, 1)

    held, turns = [], 0
    for batch in batches:
        weights = np.cumsum([len(p) // KEY_BYTES + 1 for p in batch["path"].to_pylist()])
        start = 0
        while start < len(batch):
            done = int(weights[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(weights, done + shard_turns - turns, side="right")))
            held.append(batch.slice(start, end - start))
            turns += int(weights[end - 1]) - done
            start = end
            if turns >= shard_turns or start < len(batch):
                yield from packed(held)
                held, turns = [], 0
    if held:
        yield from packed(held)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that end one shard and begin the next, because both counted them."""
    for batch in batches:
        for row in batch.to_pylist():
            before, path, sizes = row["before"], row["first_path"], [0, *row["first_sizes"]]
            common = 0
            while common < min(len(before), len(path)) // KEY_BYTES and before[common * KEY_BYTES :][:KEY_BYTES] == path[common * KEY_BYTES :][:KEY_BYTES]:
                common += 1
            keys = [key for key, _ in zip(prefix_keys(path), range(common + 1))]
            extended = common * KEY_BYTES == len(before)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(keys, pa.binary()),
                "n_children": pa.array([-1] * common + [0], pa.int64()),
                "n_leaves": pa.array([-int(extended)] * (common + 1), pa.int64()),
                "saved_tokens": pa.array(np.cumsum(sizes[common::-1])[::-1], pa.int64()),
            })


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its sorted lists of ids, read one after the other."""
    key, state = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for own, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if own == key:
                state.update(b",")
            else:
                if state:
                    yield done()
                key, state = own, hashlib.sha256()
            state.update(ends)
    if state:
        yield done()


def prefix_nodes(conversations: DataFrame, shard_turns: int = 1 << 18) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one (the root) included.

    `conversations` has one row for each `conv_id` (an integer), with `turns` as `ordered_turns`
    returns them; an empty array is a conversation without turns. A conversation
    is a member of every opening it starts with. Returns `conv_id` (smallest member), `depth` (turns),
    `parent_conv_id` (`conv_id` of the opening one turn shorter; null at the root), `n_convs` (members),
    `n_children`, `n_leaves` (openings below, or itself, that nothing continues), `saved_tokens`
    (bytes of text not repeated if every opening is kept once, here and below) and `ends_sha256` (digest of
    the sorted ids of members that end here). The text of a node's last turn is turn number `depth` of
    conversation `conv_id`. Without conversations there are no nodes.

    A task holds about `shard_turns` turns at a time as 16-byte keys, more only for a longer single conversation.
    """
    paths = conversations.where("conv_id is not null").select(
        F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.n_bytes").alias("sizes"), F.col("conv_id").cast("long").alias("conv_id")
    )
    ranged = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    packed = materialize(ranged.mapInArrow(lambda batches: _pack(batches, shard_turns), f"{NODES}, {EDGES}"), "conversation-nodes")

    edges = packed.where("first_conv is not null").select(*_fields(EDGES))  # one row for each shard
    in_order = Window.orderBy("first_path", "first_conv", "last_path", "last_conv")
    meeting = edges.select("first_path", "first_sizes", F.lag("last_path").over(in_order).alias("before")).where("before is not null")
    repeats = meeting.mapInArrow(_counted_twice, "key binary, n_children long, n_leaves long, saved_tokens long")

    nodes = packed.where("depth is not null")
    parts = nodes.where("key is not null")
    added = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = parts.select("key", "parent_key", "conv_id", "depth", *added).unionByName(repeats, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in added)
    )
    lists = parts.where("ends is not null").select("key", "conv_id", "ends", F.substring_index(F.col("ends").cast("string"), ",", 1).cast("long").alias("first"))
    ends = lists.select("key", "first", "ends").repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    upper = materialize(
        merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "conversation-upper-nodes"
    )

    complete = nodes.where("key is null")
    own = [c for c in RESULT if c != "parent_conv_id"]
    below = complete.select("parent_key", *own).unionByName(upper.select("parent_key", *own)).where("parent_key is not null")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    root = upper.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return complete.where("parent_key is null").select(*RESULT).unionByName(below.join(parents, "parent_key").select(*RESULT)).unionByName(root.select(*RESULT))

"""The tree of all beginnings that conversations share.

Serving or training on conversations can reuse what was computed for a beginning that
several have in common. Each node of the tree is a distinct sequence of first turns.

A beginning is known by a hash of its turns, so a conversation is a path of hashes. Tasks
gather paths in batches and put each batch into a trie of its own whose nodes are stretches
of turns without a branch. A node is filed under the one depth of its stretch that is
divisible by the highest power of two. Halving a path at such depths finds where it leaves
the trie with few look-ups, however many turns it has. The stretches are then expanded, and
what the tries of different tasks say about one node is added up. So a beginning that most
conversations share costs each task one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadprep.session import checkpoint

#: Turns whose paths a task puts into one trie.
BATCH_TURNS = 1 << 18

#: Parents with more than this share of all nodes as children are sent to every task; there are at most 1,000.
COMMON_PARENT = 1e-3


WIDTH = 16
ROOT = bytes(WIDTH)
NO_ENDS = hashlib.sha256().hexdigest()

_PATHS = "conv_id long, keys binary, sizes binary"
_NODES = ("key binary, parent binary, depth long, size long, conv_id long, n_convs long, n_ends long, "
          "below_saved long, below_leaves long")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, NULL first, then
    by role and text; a NULL role or text is empty; repeated rows are turns of their own.
    ``conversations`` may name further conv_ids, of conversations without turns. Rows with a
    NULL conv_id and other columns are ignored. Without any conversation there is no row.

    Returns conv_id, the smallest of the conversations that begin so; depth, the number of
    turns; parent_conv_id, the conv_id of the beginning without its last turn; n_convs;
    n_children, distinct next turns; n_leaves, beginnings from here on that nothing
    continues; saved_tokens, the bytes of text that need no second pass from here on, if each
    beginning is computed once; ends_sha256, of the comma-joined ids of conversations that
    end here.
    """
    paths = checkpoint(conversation_paths(turns, conversations))
    nodes = checkpoint(_tries(paths.withColumns({"saved": F.lit(0).cast("long"), "leaves": F.lit(0).cast("long")}))
                       .groupBy("key", "parent", "depth", "size")
                       .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
                       .withColumn("saved", (F.col("n_convs") - 1) * F.col("size")))
    # Each node belongs to its smallest conversation, which then also has all nodes further down its path.
    owners = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.min("depth").alias("first"),
                                          F.max_by(F.expr("cast(n_ends = n_convs as long)"), "depth").alias("leaves"))
    below = (_tries(paths.join(owners.drop("first"), "conv_id", "left").fillna(0, ["saved", "leaves"]))
             .groupBy("key").agg(F.sum("below_saved").alias("below_saved"), F.sum("below_leaves").alias("n_leaves")))
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "key")
    path = Window.partitionBy("conv_id").orderBy("depth")
    above = F.coalesce(F.sum("saved").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    full = checkpoint(nodes.withColumns({"above": above, "same": F.lag("conv_id").over(path)})
                      .join(below, "key").join(children, "key", "left").join(end_digests(paths), "key", "left")
                      .select("key", "parent", "conv_id", "depth", "same", "n_convs",
                              F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                              (F.col("below_saved") - F.col("above")).alias("saved_tokens"),
                              F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
    return _with_parents(full).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                      "saved_tokens", "ends_sha256")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id. Where a parent is another conversation's, it is looked up by key."""
    common = F.col("n_children") > COMMON_PARENT * nodes.count()
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("found"), common.alias("common"))
    branches = nodes.where("same is null")
    known = branches.join(F.broadcast(parents.where("common").drop("common")), "parent", "left")
    others = (known.where("found is null").drop("found")
              .join(parents.where("not common").drop("common"), "parent", "left"))
    return (nodes.where("same is not null").withColumn("found", F.col("same"))
            .unionByName(known.where("found is not null")).unionByName(others)
            .withColumnRenamed("found", "parent_conv_id"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, and for each of its beginnings the hash and the bytes of the last text, packed."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, keys, sizes = None, [], []
        for batch in batches:
            done = []
            for conv_id, start, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != conversation:
                    if conversation is not None:
                        done.append(_path(conversation, keys, sizes))
                    conversation, keys, sizes = conv_id, [ROOT], [0]
                if not start:
                    role, text = (role or "").encode(), (text or "").encode()
                    keys.append(hashlib.blake2b(b"%b%d:%b%b" % (keys[-1], len(role), role, text), digest_size=WIDTH).digest())
                    sizes.append(len(text))
            yield pa.RecordBatch.from_pylist(done, _PATH_TYPES)
        if conversation is not None:
            yield pa.RecordBatch.from_pylist([_path(conversation, keys, sizes)], _PATH_TYPES)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("start"), "turn", "role", "text")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("start"))
                                .distinct(), allowMissingColumns=True)
    return (rows.where("conv_id is not null").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.desc("start"), F.asc_nulls_first("turn"), "role", "text")
            .select("conv_id", "start", "role", "text").mapInArrow(walk, _PATHS))


_PATH_TYPES = pa.schema([("conv_id", pa.int64()), ("keys", pa.binary()), ("sizes", pa.binary())])


def _path(conv_id: int, keys: list[bytes], sizes: list[int]) -> dict:
    return {"conv_id": conv_id, "keys": b"".join(keys), "sizes": np.array(sizes, np.int64).tobytes()}


def _tries(paths: DataFrame) -> DataFrame:
    """The nodes of the tries that tasks build, one row for each node and trie."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PathTrie()
        for batch in batches:
            for row in batch.to_pylist():
                keys = [row["keys"][at:at + WIDTH] for at in range(0, len(row["keys"]), WIDTH)]
                trie.insert(keys, np.frombuffer(row["sizes"], np.int64), row["conv_id"], row["saved"], row["leaves"])
                if trie.turns >= BATCH_TURNS:
                    yield from trie.expanded()
                    trie = PathTrie()
        yield from trie.expanded()

    return paths.select("conv_id", "keys", "sizes", "saved", "leaves").mapInArrow(build, _NODES)


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class PathTrie:
    """A trie of paths whose nodes are stretches of turns, found by the hash at one depth of each.

    Node i covers the depths from ``above[i]`` + 1 to ``end[i]`` of the path ``keys[i]``.
    ``handles`` finds it by the hash at the ``fattest`` of them, ``names`` by that at the first.
    """

    def __init__(self) -> None:
        self.above, self.end, self.parent = [-1], [0], [-1]
        self.keys, self.sizes = [[ROOT]], [np.zeros(1, np.int64)]
        self.totals: list[list[int]] = [[]]                    # smallest id, paths that end here, saved, leaves
        self.handles: dict[bytes, int] = {}
        self.names: dict[bytes, int] = {}
        self.turns = 0

    def leave(self, keys: list[bytes]) -> int:
        """The last node that a path passes through as a whole, by halving it at the fattest depths."""
        node, low, high = 0, 0, len(keys) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            elif self.end[found] < len(keys) and keys[self.end[found]] == self.keys[found][self.end[found]]:
                node, low = found, self.end[found]
            else:
                return self.parent[found]
        return node

    def insert(self, keys: list[bytes], sizes: np.ndarray, conv_id: int, saved: int, leaves: int) -> None:
        self.turns += len(keys)
        node, last = self.leave(keys), len(keys) - 1
        if self.end[node] < last:
            below = self.names.get(keys[self.end[node] + 1])
            if below is not None:
                node = self._split(below, self._common(below, keys))
            if self.end[node] < last:
                node = self._add(self.end[node], last, node, keys, sizes)
        held = self.totals[node]
        self.totals[node] = ([min(held[0], conv_id), held[1] + 1, held[2] + saved, held[3] + leaves] if held
                             else [conv_id, 1, saved, leaves])

    def _common(self, node: int, keys: list[bytes]) -> int:
        """The last depth of a node's stretch that a path shares."""
        own, low, high = self.keys[node], self.above[node] + 1, min(self.end[node], len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if own[middle] == keys[middle] else (low, middle - 1)
        return low

    def _split(self, node: int, depth: int) -> int:
        """Make the node's stretch end at ``depth``; the rest becomes a node below it."""
        if depth == self.end[node]:
            return node
        keys, above = self.keys[node], self.above[node]
        del self.handles[keys[fattest(above, self.end[node])]]
        upper = self._add(above, depth, self.parent[node], keys, self.sizes[node])
        self.above[node], self.parent[node] = depth, upper
        self._file(node)
        return upper

    def _add(self, above: int, end: int, parent: int, keys: list[bytes], sizes: np.ndarray) -> int:
        for values, value in ((self.above, above), (self.end, end), (self.parent, parent), (self.keys, keys),
                              (self.sizes, sizes), (self.totals, [])):
            values.append(value)
        self._file(len(self.end) - 1)
        return len(self.end) - 1

    def _file(self, node: int) -> None:
        self.handles[self.keys[node][fattest(self.above[node], self.end[node])]] = node
        self.names[self.keys[node][self.above[node] + 1]] = node

    def expanded(self, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
        """One row for each depth of each node."""
        if not self.turns:
            return
        ends = [held[1] if held else 0 for held in self.totals]
        for node in sorted(range(1, len(self.end)), key=self.end.__getitem__, reverse=True):
            held, upper = self.totals[node], self.totals[self.parent[node]]
            self.totals[self.parent[node]] = ([min(held[0], upper[0]), *(a + b for a, b in zip(held[1:], upper[1:]))]
                                              if upper else held)
        found = []
        for node, (above, end, keys, sizes) in enumerate(zip(self.above, self.end, self.keys, self.sizes)):
            for depth in range(above + 1, end + 1):
                found.append((keys[depth], keys[depth - 1] if depth else None, depth, int(sizes[depth]), *self.totals[node][:2],
                              ends[node] if depth == end else 0, *self.totals[node][2:]))
                if len(found) == rows:
                    yield _batch(found)
                    found = []
        if found:
            yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _NODES.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def end_digests(paths: DataFrame) -> DataFrame:
    """key and ends_sha256 of every node at which a conversation ends.

    The ids of one node are sorted and joined in many tasks; only the joined texts come
    together, and are hashed one after the other.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, group in groupby(zip(*(column.to_pylist() for column in batch.columns)), lambda row: row[0]):
                ids = [conv_id for _, conv_id in group]
                rows.append({"key": key, "first": ids[0], "ids": ",".join(map(str, ids))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
        for batch in batches:
            rows = []
            for key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if digest is not None:
                        rows.append({"key": current, "ends_sha256": digest.hexdigest()})
                    current, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist(rows, schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"key": current, "ends_sha256": digest.hexdigest()}], schema)

    ends = paths.select(F.expr(f"substring(keys, -{WIDTH}, {WIDTH})").alias("key"), "conv_id")
    return (ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
            .mapInArrow(joined, "key binary, first long, ids string")
            .repartition("key").sortWithinPartitions("key", "first").select("key", "ids")
            .mapInArrow(hashed, "key binary, ends_sha256 string"))

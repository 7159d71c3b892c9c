"""The trie of conversations: every distinct opening, who shares it and what sharing saves.

A node is a distinct sequence of first turns.  It is known by a hash that chains the
turns' digests, so equal openings have equal hashes in every task.  Each task inserts its
conversations into a z-fast trie of its own.  There a chain of nodes without a branch is one
edge, found in a hash table by the prefix at the edge's two-fattest depth: the number in its
range of depths that the highest power of two divides.  So a conversation finds where it
leaves the trie in a number of look-ups that grows with the logarithm of its length.

When a trie is full its edges are expanded, and the nodes of all tasks are added up by their hash.
So an opening that very many conversations share is sent once for each trie.

A node belongs to the smallest conversation that opens with it.  Down a conversation's path,
its own nodes are the last ones.  It hands their sums to all nodes on its path, which
gives every node the sums of its subtree without a walk from level to level.

A null role or text counts as empty, and null turns count as none.  Rows without a
conversation id are left out, and rows that agree in id and turns count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.storage import stored

ROOT = bytes(16)
NODES = ("node binary, above binary, depth bigint, chars bigint, n_convs bigint, n_ends bigint, "
         "owner struct<conv_id:bigint,last:binary>")
#: Turns that one task's trie holds before it is expanded.
HELD_TURNS = 1 << 18


@dataclass(eq=False, slots=True)
class Edge:
    """The nodes deeper than ``top``, down to ``depth``, on the path of one conversation."""
    above: Edge | None
    top: int
    depth: int
    path: list[bytes]
    chars: list[int]
    owner: tuple[int, bytes]
    n_convs: int = 0
    n_ends: int = 0


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class PrefixTrie:
    """A z-fast trie of paths; ``path[d]`` is the hash of a conversation's first ``d`` turns."""

    def __init__(self) -> None:
        self.root: Edge | None = None
        self.handles: dict[bytes, Edge] = {}
        self.firsts: dict[bytes, Edge] = {}
        self.turns = 0

    def _add(self, edge: Edge) -> Edge:
        self.handles[edge.path[two_fattest(edge.top, edge.depth)]] = edge
        self.firsts[edge.path[edge.top + 1]] = edge
        return edge

    def locate(self, path: list[bytes]) -> Edge:
        """The deepest edge that a path runs down to the end."""
        edge, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found and found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                edge, low = found, found.depth
            else:
                high = middle - 1
        return edge

    def insert(self, path: list[bytes], chars: list[int], owner: tuple[int, bytes]) -> None:
        last = len(path) - 1
        if self.root is None:
            self.root = Edge(None, -1, 0, path, chars, owner)
        edge = self.locate(path)
        exit_ = self.firsts.get(path[edge.depth + 1]) if edge.depth < last else None
        if exit_:
            low, high = edge.depth + 1, min(last, exit_.depth)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if exit_.path[middle] == path[middle] else (low, middle - 1)
            del self.handles[exit_.path[two_fattest(exit_.top, exit_.depth)]]
            edge = self._add(Edge(edge, edge.depth, low, exit_.path, exit_.chars, exit_.owner))
            exit_.above, exit_.top = edge, low
            self._add(exit_)
        if edge.depth < last:
            edge = self._add(Edge(edge, edge.depth, last, path, chars, owner))
            self.turns += len(path)
        edge.n_ends += 1
        edge.owner = min(edge.owner, owner)

    def expanded(self) -> Iterator[tuple]:
        """Every node, as named in NODES."""
        edges = sorted([*self.firsts.values(), *([self.root] if self.root else [])], key=lambda e: -e.depth)
        for edge in edges:
            edge.n_convs += edge.n_ends
            if edge.above:
                edge.above.n_convs += edge.n_convs
                edge.above.owner = min(edge.above.owner, edge.owner)
            for d in range(edge.top + 1, edge.depth + 1):
                yield (edge.path[d], edge.path[d - 1] if d else None, d, edge.chars[d], edge.n_convs,
                       edge.n_ends if d == edge.depth else 0, {"conv_id": edge.owner[0], "last": edge.owner[1]})


def _paths(convs: DataFrame, conv_id: str, turns: str) -> DataFrame:
    """Each conversation's ``path`` of prefix hashes from the root, their turns' ``chars`` and its ``last`` hash."""
    text = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    digest = lambda t: F.unhex(F.md5(F.concat(F.octet_length(text(t, "role")), F.lit(":"), text(t, "role"), text(t, "text"))))
    held = convs.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("bigint").alias("conv_id"), F.coalesce(F.transform(turns, digest), F.array()).alias("digests"),
        F.concat(F.array(F.lit(0)), F.coalesce(F.transform(turns, lambda t: F.char_length(text(t, "text"))), F.array())).alias("chars"))

    @F.arrow_udf("array<binary>")
    def chained(column: pa.Array) -> pa.Array:
        paths = []
        for digests in column.to_pylist():
            path = [ROOT]
            for digest in digests:
                path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
            paths.append(path)
        return pa.array(paths, pa.list_(pa.binary()))

    return (held.select("conv_id", chained("digests").alias("path"), "chars").withColumn("last", F.element_at("path", -1))
            .dropDuplicates(["conv_id", "last"]))


def _nodes(paths: DataFrame) -> DataFrame:
    """Every node once, from the tries of all tasks."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"node": pa.binary(), "above": pa.binary(), "depth": pa.int64(), "chars": pa.int64(), "n_convs": pa.int64(), "n_ends": pa.int64(),
                 "owner": pa.struct([("conv_id", pa.int64()), ("last", pa.binary())])}

        def sent(trie: PrefixTrie) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*trie.expanded()))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

        trie = PrefixTrie()
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("path", "chars", "conv_id", "last"))):
                trie.insert(row[0], row[1], row[2:])
                if trie.turns >= HELD_TURNS:
                    yield from sent(trie)
                    trie = PrefixTrie()
        yield from sent(trie)

    same = [F.first(c).alias(c) for c in ("above", "depth", "chars")]
    return (paths.select("path", "chars", "conv_id", "last").mapInArrow(grow, NODES).groupBy("node")
            .agg(*same, F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("owner").alias("owner")))


def _subtree_sums(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_chars`` of every node."""
    @F.arrow_udf("array<bigint>")
    def from_here_on(column: pa.Array) -> pa.Array:
        return pa.array([np.cumsum(own[::-1])[::-1] for own in column.to_numpy(zero_copy_only=False)], pa.list_(pa.int64()))

    own = F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    # Where all members end, no other node follows.
    owned = nodes.groupBy("owner.conv_id", "owner.last").agg(
        F.min("depth").alias("top"), F.array_sort(F.collect_list(own)).alias("own"), F.max((F.col("n_convs") == F.col("n_ends")).cast("int")).alias("leaves"))
    rows = owned.select("conv_id", "last", "top", "leaves", from_here_on("own.saved").alias("saved")).join(paths, ["conv_id", "last"])
    shares = F.transform("path", lambda node, d: F.struct(
        node.alias("node"), ((d + 1 >= F.col("top")) & (d + 1 < F.size("path"))).cast("int").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.get("saved", F.greatest(d - F.col("top"), F.lit(0)).cast("int")).alias("saved_chars")))
    return (rows.select(F.explode(shares).alias("share")).groupBy("share.node")
            .agg(*[F.sum(f"share.{c}").alias(c) for c in ("n_children", "n_leaves", "saved_chars")]))


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in a node, ascending and joined by commas.

    The ids of very many equal conversations are joined to pieces in many tasks.  One task
    then reads a node's pieces in order, and holds one piece at a time.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, ids = batch.column("last"), batch.column("conv_id")
            cuts = np.flatnonzero(np.append(True, pc.not_equal(last[1:], last[:-1]).to_numpy(zero_copy_only=False)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(ids)), pa.int32()), ids.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([last.take(pa.array(cuts)), ids.take(pa.array(cuts)), pc.binary_join(lists, ",")], ["node", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
        node = digest = None
        for batch in batches:
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if n == node:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        yield row()
                    node, digest = n, hashlib.sha256(ids.encode())
        if digest:
            yield row()

    order = ["last", "conv_id"]
    found = (paths.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pieces, "node binary, first bigint, ids string")
             .repartition("node").sortWithinPartitions("node", "first").select("node", "ids"))
    return found.mapInArrow(digests, "node binary, ends_sha256 string")


def conversation_trie(convs: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for every distinct opening of ``convs`` (``turns``: an array of ``role`` and ``text``).

    ``conv_id``: the smallest conversation that starts with it; ``depth``: its turns;
    ``parent_conv_id``: the same of the opening one turn shorter; ``n_convs``, ``n_children``
    and ``n_leaves``: conversations, next openings, and openings below that nothing
    follows; ``saved_chars``: characters that are stored once instead of in every
    conversation, here and below; ``ends_sha256``: a digest of the ids that end here.
    """
    paths = stored(_paths(convs, conv_id, turns), "conversation-paths")
    nodes = stored(_nodes(paths), "conversation-nodes")
    parents = nodes.select(F.col("node").alias("above"), F.col("owner.conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_sums(nodes, paths), "node").join(parents, "above", "left").join(_end_digests(paths), "node", "left")
            .select("owner.conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))

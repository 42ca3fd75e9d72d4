"""The tree of beginnings that conversations share.

A node of the tree is a sequence of turns that at least one conversation starts with. Its
members are the conversations that start with it. A cache of computed prefixes
needs every node's text only once; ``saved_tokens`` tells what that saves.

Conversations become paths, one digest for each turn, and equal paths are counted as one. In sorted order
the members of a node lie next to each other. So the tree follows from the lengths of the common
prefixes of neighbours: a node reaches left and right as long as these are at least its depth. A sparse table gives the
minimum of any range of them in constant time, and every candidate prefix searches its two ends in it by halving steps, on its own.

Sorted paths are worked on in blocks of some thousands. Only nodes at the edge of a block can go
on in another one. These are few, and their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.storage import stored

DIGEST_BYTES = 16
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = ("prefix binary, parent binary, depth long, conv_id long, parent_conv_id long, "
               "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class RangeMinimum:
    """Sparse table: the minimum of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.rows, self.size = [values], len(values)
        while 2 << len(self.rows) - 1 <= self.size:
            last, half = self.rows[-1], 1 << len(self.rows) - 1
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minima of the ranges ``low`` to ``high``, both included."""
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), self.rows[0].dtype)
        for k, row in enumerate(self.rows):
            own = level == k
            out[own] = np.minimum(row[low[own]], row[high[own] - (1 << k) + 1])
        return out

    def reach_right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far to the right all values after ``at`` are no smaller than ``least``."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            can = np.flatnonzero(at + (1 << k) < self.size)
            can = can[self.rows[k][at[can] + 1] >= least[can]]
            at[can] += 1 << k
        return at

    def reach_left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The leftmost place from which all values up to ``at``, the first excepted, are no smaller than ``least``."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            can = np.flatnonzero(at >= 1 << k)
            can = can[self.rows[k][at[can] - (1 << k) + 1] >= least[can]]
            at[can] -= 1 << k
        return at


def common_turns(paths: list[bytes]) -> np.ndarray:
    """How many turns each path has in common with the one before it; -1 for the first."""
    depths = np.array([len(p) // DIGEST_BYTES for p in paths])
    turns, ends = np.frombuffer(b"".join(paths), "V16"), np.cumsum(depths)
    shared = np.minimum(depths[1:], depths[:-1])
    row = np.repeat(np.arange(len(shared)), shared)
    step = np.arange(int(shared.sum())) - np.repeat(np.cumsum(shared) - shared, shared)
    begins = ends - depths
    differ = np.flatnonzero(turns[begins[row] + step] != turns[begins[row + 1] + step])
    rows, first = np.unique(row[differ], return_index=True)
    shared[rows] = step[differ[first]]
    return np.append(-1, shared)


def block_nodes(before: bytes | None, rows: dict[str, list]) -> pa.RecordBatch:
    """The nodes of successive sorted paths; ``before`` is the path that precedes them.

    Nodes that may go on outside have their ``prefix``, and children of such nodes have ``parent``.
    """
    paths, last = rows["path"], len(rows["path"]) - 1
    depths = np.array([len(p) // DIGEST_BYTES for p in paths])
    shared = common_turns(paths)
    carried = -1 if before is None else int(common_turns([before, paths[0]])[1])
    ranges = RangeMinimum(shared)
    path = np.repeat(np.arange(len(paths)), depths + 1)
    depth = np.arange(len(path)) - np.repeat(np.cumsum(depths + 1) - depths - 1, depths + 1)
    own = ranges.reach_left(path, depth) == path  # each node once, at its first path
    path, depth = path[own], depth[own]
    end = ranges.reach_right(path, depth)
    goes_on = (path == 0) & (depth <= carried)
    edge = goes_on | (end == last)

    copies, begins = np.array(rows["n"]), np.append(0, np.cumsum(depths))
    chars = np.append(0, np.cumsum(np.concatenate([np.array(x, np.int64) for x in rows["sizes"]])))
    whole = chars[begins[1:]] - chars[begins[:-1]]
    known = np.append(carried, shared[1:])
    fresh = whole - (chars[begins[:-1] + np.maximum(known, 0)] - chars[begins[:-1]])
    extends = known == np.append(-2 if before is None else len(before) // DIGEST_BYTES, depths[:-1])

    def total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end + 1] - sums[first]

    after = np.where(goes_on, path, path + 1)  # paths that follow another one of the node
    above = chars[begins[path] + np.maximum(depth - 1, 0)] - chars[begins[path]]
    members = total(copies, path)
    distinct = total(fresh, after) + np.where(goes_on, 0, whole[path] - above)
    saved = total(copies * whole, path) - members * above - distinct
    leaves = end - path + 1 - total(extends.astype(np.int64), after)
    lowest = RangeMinimum(np.array(rows["conv_id"])).between(path, end)

    below = np.flatnonzero(depth > 0)
    upper = ranges.reach_left(path[below], depth[below] - 1)
    first_node = np.cumsum(depths - shared) - (depths - shared)
    parent = np.full(len(path), -1)
    parent[below] = first_node[upper] + depth[below] - 1 - (shared[upper] + 1)
    children = np.bincount(parent[below][~goes_on[below]], minlength=len(path))
    inside = (parent >= 0) & ~edge[parent]
    ends = [rows["ends"][p] if d == depths[p] and not g else None for p, d, g in zip(path.tolist(), depth.tolist(), goes_on.tolist(), strict=True)]

    def prefixes(chosen: np.ndarray, less: int) -> pa.Array:
        return pa.array([paths[p][:(d - less) * DIGEST_BYTES] if c else None for p, d, c in zip(path.tolist(), depth.tolist(), chosen.tolist(), strict=True)], pa.binary())

    return pa.RecordBatch.from_arrays([
        prefixes(edge, 0), prefixes((parent >= 0) & ~inside, 1), pa.array(depth, pa.int64()), pa.array(lowest, pa.int64()),
        pa.array(lowest[parent], pa.int64(), mask=~inside), pa.array(members, pa.int64()), pa.array(children, pa.int64()), pa.array(leaves, pa.int64()),
        pa.array(saved, pa.int64()), pa.array(ends, pa.string())], names=[x.split()[0] for x in NODE_SCHEMA.split(", ")])


def turn_paths(turns: DataFrame, conversations: DataFrame | None, key: str) -> DataFrame:
    """Per conversation: ``conv_id``, ``path`` and ``sizes``, the digests and code points of its turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), F.length(text).alias("size"))
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return whole.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Equal paths as one row: ``n`` conversations, the smallest ``conv_id``, and a digest of all their ids in order.

    Ids are first joined to longer strings where they lie, so that the digest of very many equal
    conversations takes few rows.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[bytes, dict] = {}
            for conv_id, path, sizes in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                rows.setdefault(path, {"path": path, "sizes": sizes, "first": conv_id, "ids": []})["ids"].append(str(conv_id))
            out = [x | {"n": len(x["ids"]), "ids": ",".join(x["ids"])} for x in rows.values()]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
        current, state, done = None, None, []
        for batch in batches:
            for path, sizes, first, n, ids in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if current and current["path"] == path:
                    current["n"] += n
                    state.update(f",{ids}".encode())
                    continue
                if current:
                    done.append(current | {"ends": state.hexdigest()})
                current, state = {"path": path, "sizes": sizes, "conv_id": first, "n": n}, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([current | {"ends": state.hexdigest()}], schema)

    near = paths.select("conv_id", "path", "sizes").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    joined = near.mapInArrow(join, "path binary, sizes array<int>, first long, n long, ids string")
    return joined.repartition("path").sortWithinPartitions("path", "first").mapInArrow(digest, "path binary, sizes array<int>, conv_id long, n long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per node, from the root, which has no turn, to the longest conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name more
    conversations that have no turns. Turns go by number, null first, and equal numbers by role and a digest of the text. Null roles and texts count as
    empty, and turns without ``conv_id`` are left out. Without conversations there is no node.

    ``conv_id`` is a node's smallest member and ``depth`` its number of turns; ``parent_conv_id`` is its parent's ``conv_id``.
    ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and the childless nodes at or below it.
    ``saved_tokens`` adds up, at and below the node, the code points of each node's last text for each member but one.
    ``ends_sha256`` is a digest of the ids of members that end at the node, in ascending order with commas between.
    A conversation's digests, some 40 bytes for each turn, must fit into a task's memory.
    """
    paths = stored(distinct_paths(stored(turn_paths(turns, conversations, key), "conversation-paths")), "distinct-paths")
    blocks = stored(paths.repartitionByRange("path").withColumn("block", F.spark_partition_id()), "path-blocks")
    follows = F.lead("block").over(Window.orderBy("block"))  # one row for each task
    edges = blocks.groupBy("block").agg(F.max("path").alias("path")).select("path", follows.alias("block")).where("block is not null")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, before = None, None
        for batch in batches:
            names = batch.schema.names
            columns = [c.to_pylist() for c in batch.columns]
            owner = np.array(columns[names.index("block")])
            cuts = [0, *(np.flatnonzero(owner[1:] != owner[:-1]) + 1).tolist(), len(owner)]
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if high == low:
                    continue
                rows = {name: column[low:high] for name, column in zip(names, columns, strict=True)}
                if rows["block"][0] != block:
                    block, before = rows["block"][0], None
                if rows["n"][0] is None:  # the last path of the block before
                    before = rows["path"][0]
                    rows = {name: column[1:] for name, column in rows.items()}
                if rows["path"]:
                    yield block_nodes(before, rows)
                    before = rows["path"][-1]

    ordered = blocks.unionByName(edges, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "path")
    nodes = stored(ordered.mapInArrow(work, NODE_SCHEMA), "trie-nodes")
    wide = nodes.where("prefix is not null").groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in SUMS], F.max("ends_sha256").alias("ends_sha256"))
    wide = stored(wide, "wide-nodes")
    upper = wide.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("_upper"))
    return nodes.where("prefix is null").unionByName(wide).join(upper, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_upper").alias("parent_conv_id"), *SUMS,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

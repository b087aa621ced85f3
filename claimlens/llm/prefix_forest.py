"""The trie of conversations that begin alike.

Conversations are sorted by the codes of their turns, so those with a common
beginning stand together, and the turns that neighbours share tell where the
trie branches. Blocks of the sorted rows build their part on their own: the
links between neighbours are taken from the deepest to the shallowest, and
every union of two groups makes a branching node. Only nodes on the path of a
block's first or last conversation can go on in another block; these few are
merged across blocks by their code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.frames import settled

BLOCK_ROWS = 200_000  # conversations in a block
NOTHING = hashlib.sha256(b"").hexdigest()

SORTED = "key array<long>, words array<long>, conv_id long"
_FIELDS = {
    "node": pa.binary(), "parent": pa.binary(), "block": pa.int64(), "side": pa.int32(), "depth": pa.int64(), "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
    "words": pa.int64(), "ends_sha256": pa.string(), "ends": pa.binary(),
}
NODES = (
    "node binary, parent binary, block long, side int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, ends_sha256 string, ends binary"
)


def shared_turns(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Turns that each conversation shares with the one before it (the first with none)."""
    depth = np.diff(first)
    both = np.minimum(depth[1:], depth[:-1])
    begins = np.append(0, np.cumsum(both))
    step = np.arange(begins[-1]) - np.repeat(begins[:-1], both)
    a, b = np.repeat(first[:-2], both) + step, np.repeat(first[1:-1], both) + step
    differ = np.flatnonzero((codes[a] != codes[b]).any(axis=1))
    at = np.append(differ, begins[-1])[np.searchsorted(differ, begins[:-1])]
    return np.append(0, np.minimum(at, begins[1:]) - begins[:-1])


class Forest:
    """Branching and end nodes over some sorted, distinct sequences, made by unions of neighbours."""

    def __init__(self, depth: np.ndarray, shared: np.ndarray):
        n = len(depth)
        self.depth: list[int] = depth.tolist()
        self.low, self.high = list(range(n)), list(range(n))
        self.parent = [-1] * n
        root, top = list(range(n)), list(range(n))  # a group's root, and the node above all of the group

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        links = np.arange(1, n)
        for i in links[np.argsort(-shared[1:], kind="stable")].tolist():
            left, right, level = find(i - 1), find(i), int(shared[i])
            above = top[left]
            if self.depth[above] != level:
                self.depth.append(level)
                self.low.append(self.low[above])
                self.high.append(-1)
                self.parent.append(-1)
                self.parent[above] = above = len(self.depth) - 1
            self.parent[top[right]] = above
            self.high[above] = self.high[top[right]]
            root[right] = left
            top[left] = above


def path_codes(codes: np.ndarray) -> list[bytes]:
    """A code for each beginning of one conversation, the empty one first."""
    out = [b"\0" * 16]
    for turn in codes:
        out.append(hashlib.md5(out[-1] + turn.tobytes()).digest())
    return out


def block_nodes(block: int, codes: np.ndarray, first: np.ndarray, words: np.ndarray, conv_id: np.ndarray) -> pa.RecordBatch:
    """All trie nodes of a block of sorted conversations.

    ``codes`` and ``words`` hold a row and a number per turn, ``first`` where
    each conversation's turns begin. Nodes on the paths of the first and last
    conversation have a ``node`` code and their share of the counts; the others
    are complete, but for the conversation of a parent on such a path.
    """
    shared = shared_turns(codes, first)
    depth = np.diff(first)
    new = np.append(True, (shared[1:] != depth[1:]) | (depth[1:] != depth[:-1]))
    begin = np.flatnonzero(new)  # first copy of each distinct sequence; copies follow it
    copies = np.diff(np.append(begin, len(new)))
    forest = Forest(depth[begin], shared[begin])

    # Nodes by depth: every parent comes after its children.
    node_depth, parent = np.array(forest.depth), np.array(forest.parent)
    low, high = np.array(forest.low), np.array(forest.high)
    members = np.append(0, np.cumsum(copies))
    n = members[high + 1] - members[low]
    up = np.where(parent >= 0, node_depth[parent], -1)
    smallest = np.minimum.reduceat(conv_id, begin)
    count, least = len(node_depth), np.zeros(len(node_depth), np.int64)
    total = np.append(0, np.cumsum(words))
    at = first[begin[low]]
    chain = (n - 1) * (total[at + node_depth] - total[at + np.maximum(up, 0)])
    open_node = (low == 0) | (high == len(begin) - 1)
    leaves, saved, children = [0] * count, [0] * count, [0] * count
    least[:] = np.iinfo(np.int64).max
    least[: len(begin)] = smallest
    low_ids, chains, parents, is_open = least.tolist(), chain.tolist(), parent.tolist(), open_node.tolist()
    for i in np.argsort(-node_depth, kind="stable").tolist():
        p = parents[i]
        if not children[i] and not is_open[i]:
            leaves[i] = 1
        if p >= 0:
            low_ids[p] = min(low_ids[p], low_ids[i])
            if is_open[i]:
                children[i] += 0  # its parent is open too and learns of it when blocks are merged
            else:
                children[p] += 1
                leaves[p] += leaves[i]
                saved[p] += saved[i] + chains[i]
    least, leaves, saved, children = (np.array(x, np.int64) for x in (low_ids, leaves, saved, children))

    # A node per depth: those between a node and its parent have the same members.
    size = node_depth - up
    i = np.repeat(np.arange(count), size)
    level = np.repeat(node_depth, size) - (np.arange(len(i)) - np.repeat(np.cumsum(size) - size, size))
    end, top = level == node_depth[i], level == up[i] + 1
    is_open = open_node[i]
    last = total[at[i] + level] - total[at[i] + np.maximum(level - 1, 0)]
    below = saved[i] + np.where(is_open, 0, (n[i] - 1) * (total[at[i] + node_depth[i]] - total[at[i] + np.maximum(level - 1, 0)]))
    ends = [b""] * len(i)
    own = np.flatnonzero(end & (i < len(begin)))
    for k, s in zip(own.tolist(), i[own].tolist()):
        ends[k] = b",".join(b"%d" % c for c in np.sort(conv_id[begin[s] : begin[s] + copies[s]]).tolist())

    paths = path_codes(codes[first[begin[0]] : first[begin[0] + 1]]), path_codes(codes[first[begin[-1]] : first[begin[-1] + 1]])
    side = np.where(low[i] == 0, 0, 1)
    above_side = np.where(low[np.maximum(parent, 0)] == 0, 0, 1)[i]
    above_open = np.where(top, (parent[i] >= 0) & open_node[np.maximum(parent, 0)][i], is_open)
    node = [paths[s][d] if o else None for s, d, o in zip(side.tolist(), level.tolist(), is_open.tolist())]
    up_side = np.where(top, above_side, side)
    over = [paths[s][d - 1] if o and d else None for s, d, o in zip(up_side.tolist(), level.tolist(), above_open.tolist())]
    parent_id = np.where(top, least[np.maximum(parent, 0)][i], least[i])
    columns = {
        "node": node, "parent": over, "block": np.full(len(i), block), "side": side.astype(np.int32), "depth": level, "conv_id": least[i],
        "parent_conv_id": pa.array(parent_id, mask=above_open | (level == 0)), "n_convs": n[i],
        "n_children": np.where(end, children[i], np.where(is_open, 0, 1)), "n_leaves": np.where(is_open & ~end, 0, leaves[i]),
        "saved_tokens": np.where(is_open & ~end, 0, below), "words": last,
        "ends_sha256": [None if o else hashlib.sha256(e).hexdigest() if e else NOTHING for o, e in zip(is_open.tolist(), ends)],
        "ends": [e if o and e else None for o, e in zip(is_open.tolist(), ends)],
    }
    whole = pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns.values(), _FIELDS.values())], names=list(_FIELDS))
    # The last conversation's path shares its upper part with the first one's: named there again, without counts.
    both = int(np.flatnonzero([a == b for a, b in zip(*paths)])[-1]) + 1
    if len(begin) == 1 or both > depth[begin[-1]]:
        return whole
    seen = {name: pa.nulls(both, kind) for name, kind in _FIELDS.items()}
    zero = pa.array(np.zeros(both, np.int64))
    seen |= {"node": pa.array(paths[1][:both]), "parent": pa.array([None, *paths[1][: both - 1]], pa.binary()), "block": pa.array(np.full(both, block))}
    seen |= {"side": pa.array(np.ones(both, np.int32)), "depth": pa.array(np.arange(both))}
    seen |= {name: zero for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    return pa.concat_batches([whole, pa.record_batch(list(seen.values()), names=list(_FIELDS))])


def _sorted_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), words.alias("words"))
    told = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(told.schema["turn"].dataType).alias("turn")))
    whole = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    key = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    return whole.select(key.alias("key"), F.col("turns.words").alias("words"), "conv_id")


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows, block = [], 0, TaskContext.get().partitionId() << 32

    def built() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        key, words, conv_id = (c.combine_chunks() for c in table.columns)
        first = np.append(0, np.cumsum(words.value_lengths().to_numpy())).astype(np.int64)
        return block_nodes(block, key.flatten().to_numpy().reshape(-1, 2), first, words.flatten().to_numpy(), conv_id.to_numpy())

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield built()
            held, rows, block = [], 0, block + 1
    if rows:
        yield built()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest over the parts of each node, which arrive in order."""
    node, digest = None, hashlib.sha256()
    out = lambda: pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])
    for batch in batches:
        for k in range(batch.num_rows):
            at = batch.column(0)[k].as_py()
            if at != node:
                if node is not None:
                    yield out()
                node, digest = at, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(batch.column(2)[k].as_buffer())
    if node is not None:
        yield out()


def _merged(parts: DataFrame) -> DataFrame:
    """Nodes that several blocks share, from each block's part."""
    place = F.struct("block", "side")
    nodes = parts.groupBy("node").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("closed_children"), F.sum("n_leaves").alias("closed_leaves"), F.sum("saved_tokens").alias("closed_saved"),
        F.max("words").alias("words"), F.min(place).alias("owner"),
    )
    nodes = settled(nodes, "shared-nodes")
    above = nodes.select(F.col("parent").alias("node")).where("node is not null").groupBy("node").agg(F.count("*").alias("open_children"))
    nodes = nodes.join(above, "node", "left").withColumn("n_children", F.col("closed_children") + F.coalesce("open_children", F.lit(0)))
    # What a node adds to those above it is added up along the one path that owns it.
    own = nodes.select("node", "owner", ((F.col("n_convs") - 1) * F.col("words")).alias("saves"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    along = parts.select("node", "block", "side", "depth").join(own, "node")
    mine = (F.col("owner") == place).cast("long")
    deeper = Window.partitionBy("block", "side").orderBy(F.desc("depth"))
    # Closed parts below a node count for everything above it as well.
    along = along.join(nodes.select("node", "closed_leaves", "closed_saved"), "node")
    sums = along.select(
        "node",
        F.sum(mine * (F.col("leaf") + F.col("closed_leaves"))).over(deeper).alias("leaves"),
        F.sum(mine * (F.col("saves") + F.col("closed_saved"))).over(deeper).alias("saved"),
    )
    sums = sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = parts.where("ends is not null").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    ends = ends.mapInArrow(_digests, "node binary, ends_sha256 string")
    return nodes.drop("closed_children", "open_children", "owner").join(sums, "node").join(ends, "node", "left")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations as a trie node.

    ``turns`` has ``conv_id`` (integer), ``turn`` (order, null first), ``role``
    and ``text``; null role or text is empty, other columns are ignored.
    ``conversations`` may name more conversations (``conv_id``), which have no
    turns. Turns with equal order are taken in a fixed order of their content,
    repeated rows are turns of their own. An empty table has no nodes. A
    conversation's turn codes (16 bytes each) must fit a task.

    Returns ``conv_id`` (smallest member), ``depth`` (turns from the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in the subtree), ``saved_tokens`` (words that storing each node once saves in
    the subtree) and ``ends_sha256`` (digest of the ids that end there).
    """
    sequences = settled(_sorted_sequences(turns, conversations), "turn-codes")
    ordered = sequences.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = settled(ordered.mapInArrow(_nodes, NODES), "block-nodes")
    shared = settled(_merged(nodes.where("node is not null").drop("parent_conv_id", "ends_sha256")), "merged-nodes")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"]
    closed = nodes.where("node is null").join(above, "parent", "left").select(*columns, "ends_sha256")
    spanning = shared.withColumn("parent_conv_id", F.lit(None).cast("long")).join(above, "parent", "left")
    return closed.unionByName(spanning.select(*columns, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))

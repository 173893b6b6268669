"""The tree of shared conversation beginnings.

Every distinct sequence of first turns is a node; a conversation passes through
one node per turn. The tree shows which prefixes a cache can serve again.

Conversations are sorted by their turns and dealt to shards by ranges. A node lies
wholly inside one shard unless the border between two shards cuts through it. The
cut nodes, which are prefixes of the paths at the borders, form the skeleton. Each
shard is told how deep its two borders are shared, finishes all its other nodes on
its own, and adds up its part of every skeleton node; those parts are then summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.skew import salted_join
from cartwheel.session import checkpointed, stored

#: Bytes of a turn in a path: 16 of a hash of role and text, 4 of its number of words.
TURN = 20
#: Identifiers joined to one text at a time when the members of a node are hashed.
IDS_AT_ONCE = 1 << 16
#: Skeleton nodes that may be broadcast, of about 50 bytes each.
MOST_BROADCAST = 500_000

NODE = """key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, ends_sha256 string"""


def path(turns: Column) -> Column:
    """A conversation as bytes that sort turn by turn and share a prefix where its turns do."""

    def code(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
        words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
        return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(words), 8, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), code), ""))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree of conversation beginnings.

    ``conversations`` has one row per conversation: ``conv_id`` (a whole number) and
    ``turns``, an array of structs with ``role`` and ``text``. Other columns are
    ignored. A null role or text is empty, null turns are no turns, and a
    conversation without turns ends at the root. Rows with a null ``conv_id`` are left
    out; an empty table has no nodes.

    ``conv_id``: smallest member; ``depth``: turns; ``parent_conv_id``: that of the node
    one turn shorter, null for the root; ``n_convs``: members; ``n_children``; ``n_leaves``:
    childless nodes in the subtree; ``saved_tokens``: words that a cache of this subtree's
    turns would not read again; ``ends_sha256``: hash of the members that end here.

    A conversation is one row of 20 bytes a turn; texts are never shuffled here.
    """
    paths = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), path(F.col("turns")).alias("path"))
    paths = stored(paths.withColumn("end", F.unhex(F.sha2("path", 256))), "conversation-paths")
    distinct = paths.select("end", "path").distinct().join(_members(paths), "end").drop("end")
    shards = checkpointed(distinct.repartitionByRange("path").sortWithinPartitions("path"))
    shared = _borders(shards)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        rows = pa.Table.from_batches(held).combine_chunks() if held else None
        if rows:
            yield from _nodes(rows, *shared[TaskContext.get().partitionId()])

    nodes = stored(shards.mapInArrow(finish, NODE), "conversation-nodes")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    skeleton = stored(
        nodes.where("key IS NOT NULL")
        .groupBy("key", "parent_key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *total, F.max("ends_sha256").alias("ends_sha256")),
        "conversation-skeleton",
    )
    inner = nodes.where("key IS NULL")
    whole = inner.unionByName(skeleton, allowMissingColumns=True).drop("key")
    parents = skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    if parents.count() <= MOST_BROADCAST:
        whole = whole.join(F.broadcast(parents), "parent_key", "left")
    else:
        whole = salted_join(whole, parents, "parent_key", "left")
    return whole.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _members(paths: DataFrame) -> DataFrame:
    """Per distinct conversation: how many there are, the smallest identifier, and a hash of all.

    Identifiers are sorted and joined in many blocks. Only the hash, which can't be
    split, reads the blocks of a conversation one after the other.
    """
    blocks = (
        paths.groupBy("end", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block"))
        .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
        .select("end", "block", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("text"))
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = None
        for batch in batches:
            done = []
            for row in zip(*(batch[c].to_pylist() for c in ("end", "n", "first", "text"))):
                if row[0] != end:
                    if end is not None:
                        done.append((end, n, first, digest.hexdigest()))
                    end, n, first, text = row
                    digest = hashlib.sha256(text.encode())
                else:
                    n += row[1]
                    digest.update(b"," + row[3].encode())
            if done:
                yield _batch(done)
        if end is not None:
            yield _batch([(end, n, first, digest.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["end", "n", "first", "ends"])

    return blocks.repartition("end").sortWithinPartitions("end", "block").mapInArrow(hashed, "end binary, n long, first long, ends string")


def _borders(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """Nodes that each shard shares with the one before and the one after, the root included.

    Reads the first and the last path of every shard on the driver.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch["path"][0].as_py() if first is None else first
                last = batch["path"][-1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "first": [first], "last": [last]})

    rows = sorted(shards.mapInArrow(ends, "shard long, first binary, last binary").collect())
    depths = [0, *(_common(a["last"], b["first"]) + 1 for a, b in zip(rows, rows[1:])), 0]
    return {r["shard"]: (depths[i], depths[i + 1]) for i, r in enumerate(rows)}


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common."""
    n = min(len(a), len(b)) // TURN
    differ = np.flatnonzero(np.frombuffer(a, f"V{TURN}", n) != np.frombuffer(b, f"V{TURN}", n)) if n else []
    return int(differ[0]) if len(differ) else n


def _nodes(rows: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard of distinct sorted paths, in the order of a walk through the tree.

    ``before`` and ``after`` count the nodes shared over the shard's borders. Those get a
    ``key`` and only this shard's part of every figure.
    """
    paths = rows["path"].to_pylist()
    turns = np.frombuffer(b"".join(paths), f"V{TURN}")
    sizes = np.array([len(p) // TURN for p in paths])
    at = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(paths)), sizes)
    place = np.arange(len(turns)) - at[row]
    other = np.flatnonzero((row > 0) & (place < sizes[row - 1]))
    same = np.zeros(len(turns) + 1, bool)
    same[other] = turns[other] == turns[at[row[other] - 1] + place[other]]
    differ = np.flatnonzero(~same)
    common = np.minimum(differ[np.searchsorted(differ, at[:-1])] - at[:-1], sizes)

    # Node 0 is the root; every path adds the nodes it does not share with the one before it.
    new = place >= common[row]
    node_row = np.concatenate([[0], row[new]])
    depth = np.concatenate([[0], place[new] + 1])
    words = np.concatenate([[0], np.ascontiguousarray(turns[new]).view(np.uint8).reshape(-1, TURN)[:, 16:].copy().view(">u4").ravel().astype(np.int64)])
    start = 1 + np.concatenate([[0], np.cumsum(sizes - common)])
    parent = np.arange(-1, len(depth) - 1)
    end_row = np.full(len(depth), len(paths))
    line = [0]
    for i, (shared, first, last) in enumerate(zip(common.tolist(), start.tolist(), start[1:].tolist())):
        if len(line) > shared + 1:
            end_row[line[shared + 1 :]] = i
            del line[shared + 1 :]
        if last > first:
            parent[first] = line[-1]
            line.extend(range(first, last))

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over every node's subtree, which is one stretch of the walk."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[start[end_row]] - total[: len(values)]

    smallest = np.append(rows["first"].to_numpy(), np.iinfo(np.int64).max)
    conv = np.minimum.reduceat(smallest, np.stack([node_row, end_row], 1).ravel())[::2]
    copies = np.concatenate([[0], np.cumsum(rows["n"].to_numpy())])
    n = copies[end_row] - copies[node_row]
    continued = np.zeros(len(depth), bool)  # begun in an earlier shard, which counts the node itself
    continued[:before] = True
    children = np.bincount(parent[1:][~continued[1:]], minlength=len(depth))
    childless = np.bincount(parent[1:], minlength=len(depth)) == 0
    childless[[*range(before), *line[:after]]] = False  # they go on in another shard
    saved = below((n - ~continued) * words)

    keys: dict[int, bytes] = {}
    for line_nodes, whole in ((range(before), paths[0]), (line[:after], paths[-1])):
        running = hashlib.blake2b(digest_size=16)
        for d, node in enumerate(line_nodes):
            running.update(whole[(d - 1) * TURN : d * TURN] if d else b"")
            keys[node] = running.digest()
    key = np.full(len(depth), None, object)
    key[list(keys)] = list(keys.values())
    above = np.where(parent >= 0, key[parent], None)
    ends = np.full(len(depth), None, object)
    ends[np.where(sizes > 0, start[1:] - 1, 0)] = rows["ends"].to_pylist()
    known = (parent >= 0) & np.equal(above, None)
    out = pa.RecordBatch.from_arrays(
        [
            pa.array(key, pa.binary()),
            pa.array(above, pa.binary()),
            pa.array(conv),
            pa.array(depth),
            pa.array(conv[parent], mask=~known),
            pa.array(n),
            pa.array(children),
            pa.array(below(childless)),
            pa.array(saved),
            pa.array(ends, pa.string()),
        ],
        ["key", "parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"],
    )
    for first in range(0, len(out), 10_000):
        yield out.slice(first, 10_000)

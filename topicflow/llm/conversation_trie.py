"""Shared beginnings of conversations, as a tree whose nodes are distinct sequences of first turns.

Conversations are sorted by their turns and cut into shards of neighbours. In a
shard, rows of turn ids, padded with zeros, form matrices; where a row differs
from the one before it in some column or an earlier one, a node begins. Nodes
of one depth are runs of neighbouring rows, so sums over runs give each node's
figures. A node that goes on in the next shard is put together afterwards.

What makes the figures add up over shards: a turn is shared exactly if the row
before begins with the same turns. Summed over a node's rows, the lengths of
shared turns from its own on are what storing each node once would save.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm import arrow_text
from topicflow.llm.components import small, stored

#: Turns of a shard, about. A conversation is never divided.
SHARD_TURNS = 1 << 20
#: Columns of a matrix; longer conversations go on in the next one.
WIDTH = 64
_NODE = "depth long, conversation long, parent long, n_convs long, n_children long, n_leaves long, saved long"
_PART = f"{_NODE}, shard long, node long, parent_node long, ends binary, ends_sha256 string"


def turn_rows(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """A row for each conversation: its turns' ids (63-bit hashes of role and text, null as empty) and lengths in code points."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    identity = F.xxhash64(role, text).bitwiseAND((1 << 63) - 2) + 1
    rows = turns.select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"), identity.alias("id"), F.length(text).alias("size"))
    # Only turns with a number count; a conversation without any still has its row.
    numbered = F.when(F.col("turn").isNotNull(), F.struct("turn", "id", "size"))
    rows = rows.filter("conversation is not null").groupBy("conversation").agg(F.sort_array(F.collect_list(numbered)).alias("turns"))
    return rows.select("conversation", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def _shared_turns(a: Column, b: Column) -> Column:
    """With how many equal elements two arrays begin; -1 if one is null."""
    shorter = F.least(F.size(a), F.size(b))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differ = F.filter(places, lambda i: F.get(a, i) != F.get(b, i))
    return F.when(a.isNull() | b.isNull(), F.lit(-1)).otherwise(F.coalesce(F.array_min(differ), shorter))


def sorted_rows(ids: np.ndarray, first: np.ndarray, conversation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by turn ids, then conversation, and how many turns each shares with the row before."""
    length = np.diff(first)
    order = np.lexsort((conversation, length > 0))
    shared = np.zeros(len(order), np.int64)
    group = np.zeros(len(order), np.int64)
    done = 0
    places = np.flatnonzero(length[order] > 0)
    while len(places):
        rows = order[places]
        width = int(min(WIDTH, (length[rows] - done).max()))
        column = done + np.arange(width)
        inside = column < length[rows][:, None]
        matrix = np.where(inside, ids[np.minimum(first[rows][:, None] + column, len(ids) - 1)], 0)
        by = np.lexsort((*matrix.T[::-1], group[places]))
        order[places] = rows[by]
        matrix, inside = matrix[by], inside[by]
        change = np.ones(matrix.shape, bool)
        change[1:] = matrix[1:] != matrix[:-1]
        change[1:, 0] |= group[places][1:] != group[places][:-1]
        change = np.logical_or.accumulate(change, axis=1)  # a node begins here in this column
        shared[places] += (~change & inside).sum(axis=1)
        group[places] = np.cumsum(change[:, -1])
        done += width
        places = places[length[order[places]] > done]
    return order, shared


def _chain(ids: np.ndarray) -> np.ndarray:
    """Keys of the nodes on the way down one conversation, from the root's, which is the same everywhere."""
    powers = np.cumprod(np.full(len(ids) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(ids.astype(np.uint64) * powers[:-1]))
    return arrow_text.as_long(arrow_text.mix(sums + powers))


def _nodes(shard: pa.Table) -> pa.Table:
    """Nodes of one shard. Those that the shards around it may hold too have a `node` key and `ends` in place of a digest."""
    column = {c: shard.column(c).combine_chunks() for c in ("ids", "sizes")}
    conversation = shard.column("conversation").to_numpy()
    number, before, after = (shard.column(c)[0].as_py() for c in ("shard", "before", "after"))
    first = column["ids"].offsets.to_numpy().astype(np.int64)
    ids = column["ids"].values.to_numpy(zero_copy_only=False)
    order, shared = sorted_rows(ids, first, conversation)
    shared[0] = before
    conversation, length = conversation[order], np.diff(first)[order]
    # All turns in sorted order, and with the root's row of "turns" before them, depth by depth.
    start = np.append(0, np.cumsum(length + 1))
    row = np.repeat(np.arange(len(order)), length + 1)
    depth = np.arange(start[-1]) - start[row]
    at = first[order][row] + depth - 1
    size = np.where(depth > 0, column["sizes"].values.to_numpy(zero_copy_only=False)[np.maximum(at, 0)] if len(ids) else 0, 0).astype(np.int64)
    total = np.append(0, np.cumsum(size))  # total[e + 1] - total[d]: from element d to e
    saved = np.where(depth <= shared[row], total[start[row] + np.maximum(shared[row], 0) + 1] - total[np.arange(len(row))], 0)
    following = np.append(shared[1:], after)
    begins = depth > shared[row]
    by = np.argsort(depth, kind="stable")
    new = begins[by]
    new[np.append(0, np.flatnonzero(np.diff(depth[by])) + 1)] = True
    heads = np.flatnonzero(new)
    node_of = np.empty(len(by), np.int64)
    node_of[by] = np.cumsum(new) - 1
    row, depth = row[by], depth[by]

    def over(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(np.int64), heads)

    least = np.minimum.reduceat(conversation[row], heads)
    ends = length[row] == depth
    node_depth = depth[heads]
    parent = np.where(node_depth > 0, node_of[np.maximum(by[heads] - 1, 0)], -1)
    # Rows that share a node with another shard are on the way down its first or last conversation.
    key, open_ = np.zeros(len(heads), np.int64), np.zeros(len(heads), bool)
    for r, upto in ((0, before), (len(order) - 1, after)):
        if upto >= 0:
            mine = node_of[start[r] : start[r] + upto + 1]
            key[mine] = _chain(ids[first[order[r]] : first[order[r]] + upto])
            open_[mine] = True
    open_parent = (parent >= 0) & open_[parent]
    last = np.append(heads[1:], len(by))
    ended = np.append(0, np.cumsum(ends))
    listed, digests = [None] * len(heads), [hashlib.sha256().hexdigest()] * len(heads)
    who = conversation[row[ends]]
    for n in np.flatnonzero((ended[last] > ended[heads]) | open_).tolist():
        members = who[ended[heads[n]] : ended[last[n]]]
        if open_[n]:
            listed[n], digests[n] = members.tobytes(), None
        else:
            digests[n] = hashlib.sha256(",".join(map(str, members.tolist())).encode()).hexdigest()
    longs = {
        "depth": node_depth, "conversation": least, "parent": pa.array(least[parent], mask=open_parent | (parent < 0)),
        "n_convs": last - heads, "n_children": over((length[row] > depth) & (shared[row] <= depth)),
        "n_leaves": over(following[row] < length[row]), "saved": over(saved[by]), "shard": np.full(len(heads), number),
        "node": pa.array(key, mask=~open_), "parent_node": pa.array(key[parent], mask=~open_parent),
    }
    return pa.table({n: pa.array(v, pa.int64()) if isinstance(v, np.ndarray) else v for n, v in longs.items()} | {"ends": pa.array(listed, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its parts, which come by node and shard; ends are hashed as they pass."""
    node, digest, some = None, None, []
    sums = ("n_convs", "n_children", "n_leaves", "saved")
    names = ["depth", "conversation", *sums, "node", "parent_node", "ends_sha256"]

    def rows(done: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], pa.string() if n == "ends_sha256" else pa.int64()) for n in names], names)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    some.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest, any_end = part, hashlib.sha256(), False
            else:
                node |= {s: node[s] + part[s] for s in sums} | {"conversation": min(node["conversation"], part["conversation"])}
            members = np.frombuffer(part["ends"], np.int64).tolist()
            if members:
                digest.update((("," if any_end else "") + ",".join(map(str, members))).encode())
                any_end = True
        if some:
            yield rows(some)
            some = []
    if node is not None:
        yield rows([node | {"ends_sha256": digest.hexdigest()}])


def prefix_tree(turns: DataFrame, conversation: str, turn: str, role: str, text: str, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for every distinct sequence of first turns (role and text) of the conversations, from the root without turns.

    `conversation` is the smallest id of the node's members, `depth` its turns, `parent` the smallest member
    of the node one turn shorter; `n_convs` counts members, `n_children` nodes one turn longer, `n_leaves`
    childless nodes below it or itself, `saved` the code points that storing each node below it, itself
    included, once instead of for every member saves. `ends_sha256` is the SHA-256 of the ids of members that
    end here, ascending, with commas between.

    A null role or text counts as empty. A row with a null turn number holds no turn: it names a conversation
    that may have none. Turns with equal numbers follow each other by hash. Rows without a conversation are
    left out, and without any conversation there are no nodes. The ids of one conversation's turns, 12 bytes
    a turn, must fit in a task's memory.
    """
    rows = stored(turn_rows(turns, conversation, turn, role, text), "conversation_trie")
    shards = (rows.agg(F.sum(F.size("ids") + 1)).first()[0] or 0) // shard_turns + 1
    dealt = rows.repartitionByRange(shards, "ids", "conversation").withColumn("shard", F.spark_partition_id().cast("long"))
    dealt = stored(dealt, "conversation_trie")
    edges = dealt.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    by_shard = Window.orderBy("shard")  # a row for each shard
    edges = edges.select(
        F.col("shard").alias("edge"), _shared_turns(F.lag("last").over(by_shard), F.col("first")).alias("before"),
        _shared_turns(F.col("last"), F.lead("first").over(by_shard)).alias("after"),
    )
    parts = dealt.join(small(edges), F.col("shard") == F.col("edge")).drop("edge").groupBy("shard").applyInArrow(_nodes, _PART)
    parts = stored(parts, "conversation_trie")
    shared = parts.filter("node is not null").select("depth", "conversation", "n_convs", "n_children", "n_leaves", "saved", "node", "parent_node", "ends", "shard")
    shared = shared.repartition("node").sortWithinPartitions("node", "shard")
    schema = "depth long, conversation long, n_convs long, n_children long, n_leaves long, saved long, node long, parent_node long, ends_sha256 string"
    shared = stored(shared.mapInArrow(_join_parts, schema), "conversation_trie")
    columns = ["depth", "conversation", "parent", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    nodes = parts.filter("node is null").select(*columns, "parent_node").unionByName(shared.withColumn("parent", F.lit(None).cast("long")).select(*columns, "parent_node"))
    parents = shared.select(F.col("node").alias("_node"), F.col("conversation").alias("_parent"))
    return nodes.join(small(parents), F.col("parent_node") == F.col("_node"), "left").withColumn("parent", F.coalesce("parent", "_parent")).select(*columns)

"""Prefix trie of conversations: which beginnings they share and what sharing them saves.

A node is a sequence of turns with which at least one conversation starts; the
root is the empty sequence. Conversations are sorted by id and cut into shards.
A shard keeps one bitset of its conversations for each (position, turn): a
vertical bitmap index. Starting from all conversations, the members of a node
are intersected with the postings of the turns that follow, depth first, which
yields its children, their sizes and the conversations that end there. Nodes of
different shards that stand for the same turns are then added up.

Sums over subtrees take a number of steps that grows with the logarithm of the
longest conversation: each node knows its ancestors at distances 1, 2, 4 and so
on, and hands them what it has gathered so far.

Turns travel as 16-byte digests, so texts are read once and never shuffled. A
null role or text equals an empty one. Turns at the same position follow each
other by digest. Rows without a conversation id are left out; rows without a
position carry no turn and only say that the conversation exists. A single
conversation is held by one task. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_CONVERSATIONS = 4096  # bits in a bitset
SHARD_TURNS = 500_000
# Parents with more children are joined by a broadcast: at most one node in as many is such a parent.
MANY_CHILDREN = 10_000
ROOT = bytes(16)

NODE = pa.schema([("path", pa.binary()), ("above", pa.list_(pa.binary())), ("depth", pa.int64()), ("n_bytes", pa.int64()),
                  ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.binary())])
NODE_DDL = "path binary, above array<binary>, depth long, n_bytes long, conv_id long, n_convs long, ends binary"


def _shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of a few thousand conversations, given in ascending order of their ids."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        for position, (turn, _) in enumerate(conversation):
            postings[position, turn] |= 1 << i
        ending[len(conversation)] |= 1 << i
    trail: list[bytes] = []  # the path of the node at hand and of all above it
    waiting = [(0, (1 << len(ids)) - 1, ROOT, 0)]
    while waiting:
        depth, members, path, n_bytes = waiting.pop()
        trail[depth:] = [path]
        ends = members & ending[depth] if depth in ending else 0
        above = [trail[depth - (1 << k)] for k in range(depth.bit_length())]
        yield (path, above, depth, n_bytes, ids[(members & -members).bit_length() - 1], members.bit_count(), _listed(ends, ids))
        rest = members & ~ends
        while rest:
            turn, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            waiting.append((depth + 1, child, hashlib.blake2b(path + turn, digest_size=16).digest(), size))
            rest &= ~child


def _listed(members: int, ids: list[int]) -> bytes | None:
    """The ids of a bitset's members in ascending order, as little-endian 64-bit integers."""
    if not members:
        return None
    bits = np.unpackbits(np.frombuffer(members.to_bytes(len(ids) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.array(ids, "<i8")[np.flatnonzero(bits)].tobytes()


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all shards of a partition, whose rows are sorted by conversation and position."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    n_turns = 0

    def nodes() -> Iterator[pa.RecordBatch]:
        found = []
        for node in _shard_nodes(ids, turns):
            found.append(node)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), NODE, strict=True)], schema=NODE)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), NODE, strict=True)], schema=NODE)

    for batch in batches:
        for conversation, turn, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not ids or ids[-1] != conversation:
                if len(ids) == SHARD_CONVERSATIONS or n_turns >= SHARD_TURNS:
                    yield from nodes()
                    ids, turns, n_turns = [], [], 0
                ids.append(conversation)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, size))
                n_turns += 1
    if ids:
        yield from nodes()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's comma-joined ids, from rows sorted by path and first id."""
    path, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = ",".join(map(str, np.frombuffer(ids, "<i8").tolist())).encode()
            if now == path:
                digest.update(b"," + text)
            else:
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = now, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done])], ["path", "ends_sha256"])
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def index_conversations(turns: DataFrame, conversation: str = "conv_id", position: str = "position", role: str = "role",
                        text: str = "text") -> DataFrame:
    """The nodes of each shard, with the packed ids of the conversations that end there."""
    role_text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.unhex(F.md5(F.concat(F.octet_length(role_text[0]).cast("string"), F.lit(":"), *role_text).cast("binary")))
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(position).alias("position"),
        F.when(F.col(position).isNotNull(), digest).alias("turn"), F.octet_length(role_text[1]).cast("long").alias("n_bytes"))
    return (rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position", "turn")
            .select("conv_id", "turn", "n_bytes").mapInArrow(_index_shards, NODE_DDL))


def _sum_subtrees(nodes: DataFrame, sums: list[str], deepest: int) -> DataFrame:
    """Rows (path, sums): each column of ``sums`` added up over a node and all nodes below it."""
    gathered = nodes.select("path", "above", *sums)
    for step in range(deepest.bit_length()):
        handed = gathered.where(F.size("above") > step).select(F.get("above", step).alias("path"), F.lit(None).cast("array<binary>").alias("above"), *sums)
        gathered = gathered.unionByName(handed).groupBy("path").agg(
            F.first("above", ignorenulls=True).alias("above"), *(F.sum(c).alias(c) for c in sums)).checkpoint()
    return gathered.drop("above")


def conversation_trie(turns: DataFrame, conversation: str = "conv_id", position: str = "position", role: str = "role",
                      text: str = "text") -> DataFrame:
    """One row per node: its smallest member, depth, parent's smallest member, members, children and leaves below.

    ``saved_tokens`` is what a cache of shared beginnings saves in the subtree: for each node, the bytes of its last
    text times its members but one. ``ends_sha256`` digests the comma-joined ids of the conversations that end there.
    """
    shards = index_conversations(turns, conversation, position, role, text).checkpoint()
    merged = shards.groupBy("path").agg(F.first("above").alias("above"), F.first("depth").alias("depth"), F.first("n_bytes").alias("n_bytes"),
                                        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).checkpoint()
    children = merged.where("depth > 0").groupBy(F.get("above", 0).alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = merged.join(children, "path", "left").select(
        *merged.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.isnull("n_children").cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")).checkpoint()
    deepest = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    below = _sum_subtrees(nodes, ["n_leaves", "saved_tokens"], deepest)
    ends = (shards.where("ends IS NOT NULL").repartition("path").sortWithinPartitions("path", "conv_id", "ends")
            .select("path", "ends").mapInArrow(_digest_ends, "path binary, ends_sha256 string"))

    def parents(which: str) -> DataFrame:
        return nodes.where(which).select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    placed = nodes.select("path", F.get("above", 0).alias("parent"), "conv_id", "depth", "n_convs", "n_children")
    busy = F.broadcast(parents(f"n_children > {MANY_CHILDREN}"))
    placed = placed.join(busy, "parent").unionByName(
        placed.join(busy, "parent", "left_anti").join(parents(f"n_children <= {MANY_CHILDREN}"), "parent", "left"))
    return placed.join(below, "path").join(ends, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

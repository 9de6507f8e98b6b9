"""The trie of shared conversation beginnings, from vertical bitmaps.

Conversations are split into shards of neighbouring ids. Within a shard, an index maps each (position, turn) to the
bitset of conversations that have that turn there. A depth-first walk starts from all conversations of the shard;
intersecting a node's bitset with the index yields its children, and bits without a further turn are the
conversations that end there.

A node is named by its smallest conversation and its depth, and belongs to that conversation's shard. Shards agree on
a node by a digest of its turns, from which Spark adds up its members. Sums over a subtree then need one more walk: each
shard adds up what belongs to it below each of its nodes, and the shards' sums are added. The number of steps depends
neither on the depth nor on the shape of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import materialize

#: A shard is closed when it has so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 16

SHARD_SCHEMA = "shard long, at int, parent int, digest binary, depth long, conv_id long, members long, ended long, length long, ends array<long>"
PART_SCHEMA = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class Trie(NamedTuple):
    """``nodes`` has a row per node, ``ends`` the conversations that end at a node, in lists per shard."""

    nodes: DataFrame
    ends: DataFrame


def _walk(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The nodes of one shard, parents before their children."""
    postings: dict[tuple[int, bytes], int] = {}
    longer: dict[int, int] = {}
    for i, own in enumerate(turns):
        bit = 1 << i
        for place, (turn, _) in enumerate(own):
            postings[place, turn] = postings.get((place, turn), 0) | bit
            longer[place] = longer.get(place, 0) | bit
    rows = []
    open_nodes = [((1 << len(ids)) - 1, 0, b"", -1, 0)]
    while open_nodes:
        members, depth, digest, parent, length = open_nodes.pop()
        at, first = len(rows), (members & -members).bit_length() - 1
        left = members & longer.get(depth, 0)
        ended, ends = members ^ left, []
        count = ended.bit_count()
        while ended:
            low = ended & -ended
            ends.append(ids[low.bit_length() - 1])
            ended ^= low
        rows.append((ids[0], at, parent, digest, depth, ids[first], members.bit_count(), count, length, ends or None))
        while left:
            turn, size = turns[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth, turn]
            left ^= child
            open_nodes.append((child, depth + 1, blake2b(digest + turn, digest_size=16).digest(), at, size))
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), *[pa.int64()] * 5, pa.list_(pa.int64()))
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=[x.split()[0] for x in SHARD_SCHEMA.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk shard after shard of rows ``conv_id, turn_digest, length`` that come in order; a null digest is no turn."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv, turn, length in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn_digest", "length"))):
            if not ids or ids[-1] != conv:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield _walk(ids, turns)
                    ids, turns, held = [], [], 0
                ids.append(conv)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, length))
                held += 1
    if ids:
        yield _walk(ids, turns)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """What belongs to one shard, added up below each of its nodes."""
    shard = shard.sort_by("at")
    local, owner, members, ended, length, depth, parent = (
        shard[c].to_numpy() for c in ("conv_id", "owner", "n_convs", "n_ended", "length", "depth", "parent"))
    own = local == owner
    leaves, saved = (own & (ended == members)).astype(np.int64).tolist(), np.where(own, (members - 1) * length, 0).tolist()
    above = parent.tolist()
    for i in range(len(above) - 1, 0, -1):
        leaves[above[i]] += leaves[i]
        saved[above[i]] += saved[i]
    children = np.bincount(parent[own & (parent >= 0)], minlength=len(own))
    parents = pa.array(owner[np.maximum(parent, 0)], pa.int64(), mask=parent < 0)
    columns = [owner, depth, parents, members, children, leaves, saved]
    return pa.table([pa.array(c, pa.int64()) if c is not parents else c for c in columns], names=[x.split()[0] for x in PART_SCHEMA.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the beginnings of all conversations in ``turns`` (``conv_id, turn, role, text``).

    ``nodes``: ``conv_id`` (smallest member) and ``depth`` name a node, whose last turn is that conversation's turn
    number ``depth``; ``parent_conv_id`` is null for the root; ``n_convs`` conversations begin with its turns; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` cover the subtree with the node itself, the latter adding up the code points that need no
    second copy: the length of each node's last text for every member but one. ``ends``: ``conv_id, depth, shard, ends``, the
    ascending ids of conversations that end at a node, where lists of a larger ``shard`` hold larger ids.

    Turns are ordered by ``turn``, null first; equal ones by a digest of role and text. A null role or text is an empty
    one. ``conversations`` may name further conversations (``conv_id``) without turns. Rows without a conv_id are left
    out; without any conversation there is no node. One task holds a digest and a length for each turn of a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keyed = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn_digest"),
                         F.length(text).cast("long").alias("length"))
    if conversations is not None:
        none = conversations.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("turn_digest"),
                                    F.lit(0).cast("long").alias("length"))
        keyed = keyed.unionByName(none)
    keyed = materialize(keyed.filter("conv_id is not null"), "turn-digests")
    local = materialize(keyed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_digest")
                        .mapInArrow(_shards, SHARD_SCHEMA), "shard-tries")
    whole = local.groupBy("digest").agg(F.min("conv_id").alias("owner"), F.sum("members").alias("n_convs"), F.sum("ended").alias("n_ended"))
    known = local.select("shard", "at", "parent", "digest", "depth", "conv_id", "length").join(whole, "digest").drop("digest")
    parts = known.groupBy("shard").applyInArrow(_subtree_sums, PART_SCHEMA)
    nodes = parts.groupBy("conv_id", "depth").agg(
        F.min("parent_conv_id").alias("parent_conv_id"), F.min("n_convs").alias("n_convs"),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = (local.filter("ends is not null").select("digest", "depth", "shard", "ends").join(whole.select("digest", "owner"), "digest")
            .select(F.col("owner").alias("conv_id"), "depth", "shard", "ends"))
    return Trie(nodes, ends)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, sha256()
    for batch in batches:
        done = []
        for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
            if node == (conv, depth):
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), x)) for x in done], END_DIGESTS)
    if node:
        yield pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": state.hexdigest()}], END_DIGESTS)


END_DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: SHA-256 of each node's ascending end list, ids joined by commas.

    Lists are read shard by shard, so a list of any length takes little memory, though one task reads it all.
    """
    lists = ends.select("conv_id", "depth", "shard", F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids"))
    return (lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
            .mapInArrow(_hashed, "conv_id long, depth long, ends_sha256 string"))

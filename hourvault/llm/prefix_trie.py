"""Which beginnings conversations share: a trie of their turns, grown with vertical bitmaps.

Conversations are dealt into ranges of ids.  Within a range, every pair of a position and a turn has a bitmap of the
conversations that have this turn there.  A node of the trie is the bitmap of its members; intersecting it with
the bitmaps of the next position gives its children, depth first.  Nodes of different ranges
with the same turns are then added up, so a beginning that a third of all conversations share is
one small row per range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.llm.words import in_batches, rows
from hourvault.session import snapshot

#: Turns in a range of conversations, about. One task grows a range's trie from digests of 32 bytes a turn.
RANGE_TURNS = 1 << 15
_ROOT = b"\0" * 16
_NODES = pa.schema([
    ("part", pa.int64()), ("place", pa.int64()), ("parent", pa.int64()), ("path", pa.binary()), ("depth", pa.int64()),
    ("first", pa.int64()), ("members", pa.int64()), ("inner", pa.bool_()), ("words", pa.int64()),
    ("ends", pa.list_(pa.int64()))])
_NODE_COLUMNS = ("part long, place long, parent long, path binary, depth long, first long, members long, "
                 "inner boolean, words long, ends array<long>")


def grow(conversations: dict[int, list[bytes]]) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """Nodes of the trie over conversations (ascending ids to turns), each parent before its children.

    Yields (number of the parent or -1, depth, smallest member, number of members, ids that end there).
    """
    ids, turns = list(conversations), list(conversations.values())
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for bit, conversation in enumerate(turns):
        for at in enumerate(conversation):
            postings[at] = postings.get(at, 0) | 1 << bit
        ended[len(conversation)] = ended.get(len(conversation), 0) | 1 << bit

    def lowest(bitmap: int) -> int:
        return (bitmap & -bitmap).bit_length() - 1

    open_nodes, number = [(-1, 0, (1 << len(ids)) - 1)] if ids else [], 0
    while open_nodes:
        parent, depth, members = open_nodes.pop()
        stopping, ends = members & ended.get(depth, 0), []
        going = members ^ stopping
        while stopping:
            ends.append(ids[lowest(stopping)])
            stopping &= stopping - 1
        yield parent, depth, ids[lowest(members)], members.bit_count(), ends
        while going:
            child = going & postings[depth, turns[lowest(going)][depth]]
            open_nodes.append((number, depth + 1, child))
            going ^= child
        number += 1


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of one range; rows are (conversation, turn's digest or NULL, words of the turn) in order."""
    conversations: dict[int, list[bytes]] = {}
    words: dict[bytes, int] = {}
    for conversation, turn, count in rows(batches):
        mine = conversations.setdefault(conversation, [])
        if turn is not None:
            mine.append(turn)
            words[turn] = count
    nodes = list(grow(conversations))
    inner = {parent for parent, *_ in nodes}

    def named() -> Iterator[tuple]:
        paths: list[bytes] = []
        for place, (parent, depth, first, members, ends) in enumerate(nodes):
            last = conversations[first][depth - 1] if depth else b""
            paths.append(hashlib.blake2b(paths[parent] + last, digest_size=16).digest() if depth else _ROOT)
            yield (nodes[0][2], place, parent, paths[place], depth, first, members, place in inner, words.get(last, 0),
                   ends)

    return in_batches(named(), _NODES)


def _below(table: pa.Table) -> pa.Table:
    """Sums over the subtrees of one range's nodes, for the nodes with the same turns in all ranges to add up."""
    table = table.sort_by("place")
    conv_id, parent, members, words = (table[c].to_numpy() for c in ("conv_id", "parent", "members", "words"))
    # the lowest range that has a node counts it as a leaf, a child, and the member that saves nothing
    mine = table["mine"].to_numpy()
    children = np.bincount(parent[1:][mine[1:]], minlength=len(parent))
    leaves, saved = (mine & table["leaf"].to_numpy()).astype(np.int64), words * (members - mine)
    for node in range(len(parent) - 1, 0, -1):
        leaves[parent[node]] += leaves[node]
        saved[parent[node]] += saved[node]
    return pa.table({"conv_id": conv_id, "depth": table["depth"], "n_convs": table["n_convs"],
                     "parent_conv_id": pa.array(conv_id[parent], pa.int64(), mask=parent < 0),
                     "n_children": children, "n_leaves": leaves, "saved_words": saved})


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                    order: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, as its nodes and the conversations that end at each.

    Nodes: conv_id (the smallest conversation that begins with the node's turns), depth, parent_conv_id (NULL for the
    root), n_convs, n_children, n_leaves and saved_words.  The last two are sums over the subtree, the node itself
    included: nodes without children, and the words of last turns that need not be stored again for a second member.
    conv_id and depth together name a node.

    Ends: conv_id, depth, part and ends, the ascending ids of one range; ranges follow one another in order of part.

    Turns are equal if role and text are; NULL counts as empty.  They follow ``order``, NULL first; those with the same
    place are ordered by role and digest.  Rows with a NULL conversation are left out.  ``conversations`` names further
    ones in the column ``key``, which may have no turns. Without any conversation there are no nodes.
    """
    who, what = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.length(who).cast("string"), F.lit(":"), who, what).cast("binary")
    said = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conversation"), F.col(order).alias("at"), who.alias("who"),
        F.unhex(F.sha2(whole, 256)).alias("turn"),
        F.regexp_count(what, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))
    if conversations is not None:
        said = said.unionByName(conversations.where(F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("conversation")), allowMissingColumns=True)
    said = snapshot(said)
    # every task gets a range of conversations with about as many turns as any other
    local = snapshot(said.repartitionByRange(said.count() // RANGE_TURNS + 1, "conversation")
                     .sortWithinPartitions("conversation", F.asc_nulls_first("at"), "who", "turn")
                     .select("conversation", "turn", "words").mapInArrow(_range_nodes, _NODE_COLUMNS))
    overall = local.groupBy("path").agg(F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"),
                                        F.min("part").alias("lowest"), (~F.max("inner")).alias("leaf"))
    known = snapshot(local.join(overall, "path").withColumn("mine", F.col("part") == F.col("lowest"))
                     .drop("path", "first", "lowest", "inner"))
    parts = known.drop("ends").groupBy("part").applyInArrow(
        _below, "conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, "
                "saved_words long")
    nodes = parts.groupBy("conv_id", "depth").agg(
        *(F.max(c).alias(c) for c in ("parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_words")))
    return nodes, known.where(F.size("ends") > 0).select("conv_id", "depth", "part", "ends")


def ends_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the comma-joined decimal ids that end at a node, ascending.

    A node's ranges are read one after another, so a node where very many conversations end needs no more memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple[int, int, str]]:
            node, sha = None, None
            for conv_id, depth, ids in rows(batches):
                if node != (conv_id, depth):
                    if node:
                        yield *node, sha.hexdigest()
                    node, sha = (conv_id, depth), hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(",".join(map(str, ids)).encode())
            if node:
                yield *node, sha.hexdigest()
        return in_batches(nodes(), schema)

    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .select("conv_id", "depth", "ends").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))

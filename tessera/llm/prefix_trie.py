"""Prefix trie of conversations: which openings are shared, by how many, and what caching them saves.

Conversations are cut into shards. In a shard, every (position, turn) has a
bitset of the conversations with that turn there. A depth-first walk starts with
the set of all conversations; the intersection of a node's set with a posting of
the next position is the set of a child. The nodes of all shards are then merged
by a digest of their path.

Every node is named by its smallest member. So the nodes of one name lie on one
path, a chain, and what a subtree holds is summed chain by chain.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import stored

SHARD_NODES = "node binary, parent binary, depth int, size long, conv_id long, n_convs long, ends array<long>"
COLUMNS = SHARD_NODES.split()[::2]
ROOT = b""

Conversation = tuple[int, list[tuple[bytes, int]]]


def shard_nodes(convs: list[Conversation]) -> Iterator[tuple[object, ...]]:
    """Nodes of the trie of some conversations (id, turns), which come in order of their ids; a turn is (digest, size)."""
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ending: defaultdict[int, int] = defaultdict(int)
    for i, (_, turns) in enumerate(convs):
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] |= 1 << i
        ending[len(turns)] |= 1 << i

    lowest = lambda bits: (bits & -bits).bit_length() - 1
    todo = [(ROOT, None, 0, 0, (1 << len(convs)) - 1)]
    while todo:
        node, parent, depth, size, members = todo.pop()
        ends, over = [], members & ending[depth]
        onward = members ^ over
        while over:
            ends.append(convs[lowest(over)][0])
            over &= over - 1
        yield node, parent, depth, size, convs[lowest(members)][0], members.bit_count(), ends
        while onward:
            turn, turn_size = convs[lowest(onward)][1][depth]
            child = members & postings[depth, turn]
            onward &= ~child
            todo.append((hashlib.md5(node + turn).digest(), node, depth + 1, turn_size, child))


def conversation_trie(turns: DataFrame, turnless: DataFrame | None = None, size: Column | None = None,
                      shard_convs: int = 4096, shard_turns: int = 32768) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and where conversations end.

    Nodes: node (digest of the path, empty for the root), conv_id (smallest
    member), depth, parent_conv_id (the parent's conv_id; null for the root),
    n_convs, n_children, n_leaves (nodes without children in the subtree, itself
    included) and saved: over the subtree, each node's (n_convs - 1) times
    ``size`` of its last turn. The text of a node is turn number ``depth`` of conversation conv_id.
    Ends: node and ``ends``, ascending ids of conversations that end there; a
    node can have several such rows, whose id ranges do not overlap.

    ``turns`` has conv_id, turn, role and text; no other column is read. Turns
    go by ``turn``, null first; where it repeats, by a digest of role and text.
    Repeated rows are turns of their own. Null roles and texts are empty, and
    rows without conv_id take no part. Ids in ``turnless`` (a conv_id column) are
    members of the root even without turns. Without any conversation there is no
    node. ``size`` is the UTF-8 length of the text unless given.

    A shard holds up to ``shard_convs`` conversations and about ``shard_turns``
    turns; a longer conversation has one for itself.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    keys = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("key"),
                        (F.octet_length(text) if size is None else size).cast("long").alias("size"))
    if turnless is not None:
        keys = keys.unionByName(turnless.select("conv_id"), allowMissingColumns=True)
    keys = stored(keys.filter("conv_id is not null"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["conv_id"], batch["key"], batch["size"], strict=True))
        shard: list[Conversation] = []
        held = 0
        for conv, group in groupby(rows, key=lambda row: row[0]):
            own = [(key, int(n)) for _, key, n in group if key is not None]
            if shard and (len(shard) == shard_convs or held + len(own) > shard_turns):
                yield from frames(shard_nodes(shard))
                shard, held = [], 0
            shard.append((conv, own))
            held += len(own)
        if shard:
            yield from frames(shard_nodes(shard))

    # Ranges of ids, so that the ends of different shards follow each other.
    ordered = keys.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "key")
    parts = stored(ordered.select("conv_id", "key", "size").mapInPandas(run, SHARD_NODES))
    merged = parts.groupBy("node").agg(*[F.first(c).alias(c) for c in ("parent", "depth", "size")],
                                       F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = stored(merged)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.join(children, "node", "left").join(above, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("own")))
    return add_subtrees(linked), parts.filter(F.size("ends") > 0).select("node", "ends")


def frames(nodes: Iterator[tuple[object, ...]], rows: int = 10000) -> Iterator[pd.DataFrame]:
    out = []
    for node in nodes:
        out.append(node)
        if len(out) == rows:
            yield pd.DataFrame(out, columns=COLUMNS)
            out = []
    yield pd.DataFrame(out, columns=COLUMNS)


def add_subtrees(nodes: DataFrame) -> DataFrame:
    """Replace leaf and own by their sums over the subtree of each node, n_leaves and saved.

    A chain, the nodes of one conv_id, hangs below a node of another chain. First
    whole chains are summed: each round adds the sums of the chains that hang
    twice as far below as in the round before, so the rounds grow with the
    logarithm of how deep chains hang below each other. Those totals then join the nodes they hang
    below, and a sum from the end of each chain upward gives every subtree.
    """
    hangs = F.when(F.col("parent_conv_id") != F.col("conv_id"), F.col("parent_conv_id"))
    chains = stored(nodes.groupBy("conv_id").agg(F.max(hangs).alias("above"), (F.min("depth") - 1).alias("at"),
                                                 F.sum("leaf").alias("leaf"), F.sum("own").alias("own")))
    hanging, chains = chains.select("conv_id", "above", "at"), chains.drop("at")
    while not chains.filter("above is not null").isEmpty():
        below = chains.filter("above is not null").groupBy(F.col("above").alias("conv_id")).agg(
            F.sum("leaf").alias("more_leaf"), F.sum("own").alias("more_own"))
        further = chains.select(F.col("conv_id").alias("above"), F.col("above").alias("next"))
        chains = stored(chains.join(below, "conv_id", "left").join(further, "above", "left").select(
            "conv_id", F.col("next").alias("above"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaf", "own")]))
    hung = (hanging.filter("above is not null").join(chains.drop("above"), "conv_id")
            .groupBy(F.col("above").alias("conv_id"), F.col("at").alias("depth"))
            .agg(F.sum("leaf").alias("more_leaf"), F.sum("own").alias("more_own")))
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = {c: F.sum(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).over(upward) for c in ("leaf", "own")}
    return nodes.join(hung, ["conv_id", "depth"], "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", sums["leaf"].alias("n_leaves"), sums["own"].alias("saved"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: SHA-256 of the ids of all conversations that end there, ascending, with commas between.

    A task reads the rows of a node as a sorted stream, one row per shard.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["node"], batch["ids"], strict=True))
        out = []
        for node, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(group):
                digest.update((("," if i else "") + ids).encode())
            out.append((node, digest.hexdigest()))
            if len(out) == 10000:
                yield pd.DataFrame(out, columns=["node", "ends_sha256"])
                out = []
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])

    written = ends.select("node", F.col("ends")[0].alias("first"), F.array_join("ends", ",").alias("ids"))
    ordered = written.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
    return ordered.mapInPandas(run, "node binary, ends_sha256 string")

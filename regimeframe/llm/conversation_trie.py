"""The prefix tree of conversations: which beginnings they share, and what sharing would save.

A node is a distinct sequence of first turns. It is named by the smallest conversation that
starts with it and by its depth. Texts are read once, for a digest and their length; everything
after that works on short rows.

Totals of subtrees are passed up in time-forward order: nodes come sorted from the deepest to the
shallowest, and a priority queue holds what was sent to nodes still to come. Nodes are dealt to
shards by how many conversations they hold, in steps of 1,024: a shard is a connected part of the
tree whose nodes lie in one step. It has fewer than 1,024 nodes at each depth, so the queue
stays short without spilling. One pass handles all shards of a step, and the sums of their top nodes go to
the next one, so a trillion conversations take four passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.llm.staging import staged

# Conversations of a node fill steps of 2 ** STEP_BITS.
STEP_BITS = 10
NODES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

_NODE = "conv_id long, depth long, parent_conv_id long, parent_step int, n_convs long"
_TOTALS = f"{_NODE}, is_top boolean, n_children long, n_leaves long, saved_tokens long"


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes` has one row per node; `ends` names the node (`conv_id`, `depth`) where each `member` ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefix tree of `turns` (conv_id, turn, role, text).

    Turns are taken by number, missing numbers first, equal numbers by role and digest of the text;
    missing roles and texts count as empty. Rows without `conv_id` are ignored, repeated rows are turns of
    their own. `conversations` may list further ones (conv_id) that have no turns: they end at the
    root. Without any conversation there are no nodes.

    Columns of `nodes`, see `NODES`: parent_conv_id (null for the root, depth 0), n_convs,
    n_children, n_leaves (in the subtree) and saved_tokens: code points that needn't be processed
    again if each node of the subtree is processed once for all its conversations.
    """
    paths = staged(_paths(turns), "trie-paths")
    heads = paths.groupBy("depth", "path").agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"))
    members = staged(_members(paths.join(heads, ["depth", "path"])), "trie-members")
    owned = members.where("conv_id = owner").drop("owner", "is_end")
    totals = _subtree_totals(owned, members.agg(F.max("step")).first()[0])

    everyone = members.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    sums = totals.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    top = [(root.conv_id, 0, None, root.n_convs, sums[0], sums[1] or 1, sums[2] or 0)] if root.n_convs else []
    # Children of the root don't know its smallest conversation, which may have no turns.
    parent = F.when(F.col("depth") == 1, F.lit(root.conv_id)).otherwise(F.col("parent_conv_id"))
    below = totals.withColumn("parent_conv_id", parent).select(*NODES)
    nodes = turns.sparkSession.createDataFrame(top, ", ".join(f"{name} long" for name in NODES)).union(below)

    ends = members.where("is_end").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    silent = everyone.join(members.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    at_root = silent.select(F.lit(root.conv_id).cast("long"), F.lit(0).cast("long"), "conv_id")
    return PrefixTrie(nodes, ends.union(at_root))


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its place and a 128-bit name of the conversation up to it.

    The name combines hashes of the turns with their places by exclusive or, so a running
    aggregate builds it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    short = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    placed = short.withColumns({"depth": F.row_number().over(order).cast("long"), "is_end": F.lead("chars").over(order).isNull()})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.struct(F.bit_xor(F.xxhash64("depth", "digest")).over(so_far).alias("a"), F.bit_xor(F.xxhash64("digest", "depth")).over(so_far).alias("b"))
    return placed.select("conv_id", "depth", "is_end", "chars", path.alias("path"))


def _members(named: DataFrame) -> DataFrame:
    """Every turn of every conversation with its node, the node's parent and its shard.

    Along a conversation nodes hold ever fewer conversations, so each step is one run of turns.
    """
    steps = named.withColumn("step", F.floor((F.length(F.bin("n_convs")) - 1) / STEP_BITS).cast("int"))
    down = Window.partitionBy("conv_id").orderBy("depth")
    top = F.first(F.struct("owner", "depth")).over(Window.partitionBy("conv_id", "step").orderBy("depth"))
    return steps.select(
        "conv_id", "depth", "owner", "is_end", "n_convs", "step",
        F.lag("owner").over(down).alias("parent_conv_id"), F.lag("step").over(down).alias("parent_step"),
        top.alias("shard"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )


def _subtree_totals(nodes: DataFrame, last_step: int | None) -> DataFrame:
    """Children, leaves and savings of each node's subtree, step by step from the smallest nodes."""
    done = nodes.sparkSession.createDataFrame([], _TOTALS)
    for step in range((last_step or 0) + 1):
        received = (
            done.where(F.col("is_top") & (F.col("parent_step") == step))
            .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
            .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("below"))
        )
        layer = nodes.where(F.col("step") == step).join(received, ["conv_id", "depth"], "left").fillna(0, ["children", "leaves", "below"])
        ordered = layer.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "conv_id")
        rows = ordered.select(
            "conv_id", "depth", "parent_conv_id", "parent_step", "n_convs", "children", "leaves",
            (F.col("saved") + F.col("below")).alias("saved"), (F.col("depth") == F.col("shard.depth")).alias("is_top"),
        )
        done = done.union(staged(rows.mapInArrow(_pass_up, _TOTALS), "trie-totals"))
    return done


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up totals in shards whose nodes arrive from the deepest to the shallowest.

    The queue holds (-depth, node, leaves, savings) for parents that are still to come.
    """
    queue: list[tuple[int, int, int, int]] = []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "depth", "parent_conv_id", "children", "leaves", "saved", "is_top")]
        totals = []
        for conv, depth, parent, children, leaves, saved, is_top in zip(*columns, strict=True):
            while queue and queue[0][:2] == (-depth, conv):
                _, _, more_leaves, more_saved = heappop(queue)
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            totals.append((children, leaves, saved))
            if not is_top:
                heappush(queue, (1 - depth, parent, leaves, saved))
        kept = [batch.column(name) for name in ("conv_id", "depth", "parent_conv_id", "parent_step", "n_convs", "is_top")]
        names = ["conv_id", "depth", "parent_conv_id", "parent_step", "n_convs", "is_top", "n_children", "n_leaves", "saved_tokens"]
        sums = [pa.array(column, pa.int64()) for column in zip(*totals, strict=True)] if totals else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*kept, *sums], names)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the members that end at each node, in ascending order and joined by commas.

    Members stream through the hash, so a node where very many conversations end takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for conv, depth, member in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "depth", "member")], strict=True):
                if (conv, depth) != node:
                    if node is not None:
                        found.append((*node, state.hexdigest()))
                    node, state = (conv, depth), hashlib.sha256(str(member).encode())
                else:
                    state.update(f",{member}".encode())
            if found:
                yield _digest_batch(found)
        if node is not None:
            yield _digest_batch([(*node, state.hexdigest())])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv, depth, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digests)], ["conv_id", "depth", "ends_sha256"])

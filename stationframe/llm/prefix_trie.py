"""The trie of conversation beginnings: which conversations share their first turns, and how much that saves.

Each distinct sequence of first turns is a node. Identical conversations are collapsed
into one weighted sequence with the list of those that end there, so only distinct
sequences are unfolded into their prefixes. A sequence that no longer one begins with is a leaf.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.llm.components import kept

# A node: its number of turns and two hashes of them, 128 bits together.
NODE = ["depth", "a", "b"]
_ABOVE = ["depth - 1 as depth", "above_a as a", "above_b as b"]
# Nodes with more than this share of all nodes as children are joined apart; there are at most 1 / share.
HUB_SHARE = 0.001


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row per conversation and turn: the node it leads to, the node above, and the text's code points.

    A node's hash is the XOR of the hashes of its turns and their places, a running value
    that a window computes in one pass however long a conversation is.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (turns.where("conv_id is not null").select("conv_id", "turn", role, text)
              .withColumn("depth", F.row_number().over(order).cast("long"))
              .select("conv_id", "depth", F.length("text").alias("size"), F.xxhash64("depth", "role", "text").alias("x"),
                      F.xxhash64("text", "role", "depth").alias("y")))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far))
            .select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("x")).alias("above_a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("above_b"), "size"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``. The few nodes with very many children are broadcast."""
    children = nodes.where("depth > 0").selectExpr(*_ABOVE).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = kept(nodes.join(children, NODE, "left").fillna(0, "n_children"))
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"),
                                                   F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > HUB_SHARE * nodes.count()
    key = ["depth", "above_a", "above_b"]
    hubs = F.broadcast(parents.where(many).drop("n_children"))
    under_hubs = nodes.join(hubs, key)
    others = nodes.join(hubs, key, "left_anti").join(parents.where(~many).drop("n_children"), key, "left")
    return under_hubs.unionByName(others)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over all conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in the order of ``turn``, null first, then role and text; repeated rows are turns of
    their own. Null roles and texts count as empty, rows without ``conv_id`` do not count. Conversations
    without turns are known only from ``conversations``, a table of further ``conv_id``; they end at the root.

    ``nodes`` has a row per distinct sequence of first turns, from the root of depth 0: the node (``depth``, ``a``, ``b``),
    ``conv_id`` and ``parent_conv_id`` (the smallest conversation that begins so, and the parent's), ``n_convs`` (how many do),
    ``n_children``, ``n_leaves`` (nodes without children at or below it) and ``saved_chars``: code points that need not be
    stored or read again because conversations share them, at or below it. ``ends`` has each conversation and the node it ends at.
    No conversations give no nodes.
    """
    prefixes = kept(_prefixes(turns))
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        last = last.join(conversations.where("conv_id is not null").select("conv_id").distinct(), "conv_id", "full").fillna(0, NODE)
    ends = kept(last.select("conv_id", *NODE))

    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    inner = prefixes.selectExpr(*_ABOVE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = kept(sequences.select("conv_id", "n").join(leaves, "conv_id", "left").fillna(0, "leaf"))
    root = weighted.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*NODE, "above_a", "above_b")], F.lit(0).alias("size"), "n", "leaf")
    paths = kept(prefixes.join(weighted, "conv_id").unionByName(root))
    nodes = kept(paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
                                          F.max("size").alias("size"), F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b")))
    # What a node saves is booked once, on the path of its smallest conversation. That path holds the end of every
    # chain of nodes booked on it, so sums from the end of each path, added up by node, give the subtrees.
    gains = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("gain"))
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = (paths.join(gains, ["conv_id", "depth"], "left").withColumn("below", F.sum(F.coalesce("gain", F.lit(0))).over(from_end))
             .groupBy(*NODE).agg(F.sum("below").alias("saved_chars")))
    found = _with_parents(nodes.join(saved, NODE))
    return Trie(found.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends)

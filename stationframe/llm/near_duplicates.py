"""Near-duplicate documents: an exact Jaccard join on word shingles over parity sketches.

A document is the set of its distinct shingles. Each shingle is hashed to one lane
of a sketch and XORed into it, so two sketches differ in at most as many lanes as
the sets have shingles not in common. Sets of Jaccard similarity t differ in at most
(1 - t) / t of the smaller one, d shingles; hence, by the pigeonhole principle, two
similar documents share one of any d + 1 filled lanes taken in a common order. The
rarest lanes come first in it. A document with more than d lanes of its own is thus
similar to none, even if a widespread passage gives it some common ones. The others are
compared, first by parity sketches, then by whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.llm.components import connected_components, kept
from stationframe.llm.exchange import by_shard, packed, shard_count, unpacked
from stationframe.llm.text_hashing import flat_bytes, mix, phrase_hashes, pieces, word_hashes

# Bits of the short sketches that go with each key; they tell similarity 0.7 from 0.8 for sets of up to 1000 shingles.
BITS = 1024
SHORT = [f"s{k}" for k in range(BITS // 64)]
_BAND = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in order, all behind each other, and their bounds."""
    words, first = word_hashes(*flat_bytes(texts), lower=True)
    found = phrase_hashes(words, size)
    sets, counts = [], np.zeros(len(texts) + 1, np.int64)
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= size:
            own = np.sort(found[a:b - size + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            own = phrase_hashes(words[a:b], b - a)
        else:
            continue
        sets.append(own)
        counts[k + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(counts)


def _digests(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One id per set: equal sets have equal ids. Zero for an empty set."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    held = np.flatnonzero(np.diff(bounds))
    if len(held):
        out[held] = mix(np.add.reduceat(mix(sets ^ _BAND), bounds[held]) + np.diff(bounds)[held].astype(np.uint64))
    return out


def _parity(own: np.ndarray) -> np.ndarray:
    """A sketch of at least four bits for each shingle: which bits an odd number of them falls on.

    The Hamming distance of two sketches is at most the number of shingles not in common.
    """
    bits = max(BITS, 1 << (4 * len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch as it would be with only ``size`` bytes."""
    while len(sketch) > size:
        sketch = sketch[:len(sketch) // 2] ^ sketch[len(sketch) // 2:]
    return sketch


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets, bounds = shingle_sets(batch.column("text"), size)
            sketches = [_parity(sets[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            short = np.concatenate([_folded(x, BITS // 8) for x in sketches]).view(np.int64).reshape(-1, len(SHORT))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(_digests(sets, bounds).view(np.int64)),
                 *(pa.array(short[:, k].copy()) for k in range(len(SHORT))), pa.array([x.tobytes() for x in sketches], pa.binary())],
                ["doc_id", "n", "node", *SHORT, "sketch"])
    return describe


def lane_keys(sets: np.ndarray, bounds: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys for each set, the set of each key, and its band and spare keys in one number.

    Sets are compared in bands of size, each twice as wide as the one before; a set
    that a larger one of the next band can match is present in both. Of a band's keys for one set, all but
    the spare ones, in any order common to all sets, include one that a similar set has too.
    """
    n = np.diff(bounds)
    keys, owners, spares = [], [], []
    band = np.floor(np.log2(np.maximum(n, 1))).astype(np.int64)
    apart = np.floor((1 - similarity) / similarity * n + 1e-9).astype(np.int64)
    for up in (0, 1):
        chosen = np.flatnonzero((n > 0) & ((up == 0) | (n >= similarity * 2.0 ** (band + 1) - 1e-9)))
        if not len(chosen):
            continue
        level = band[chosen] + up
        # Wide enough that the filled lanes outnumber the differing ones.
        lanes = (2.0 ** (level + 1) * (1 - similarity) / similarity * 1.4).astype(np.int64) + 2
        count = n[chosen]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - bounds[chosen], count)
        own = np.repeat(np.arange(len(chosen)), count)
        lane = (sets[at] >> np.uint64(32)) * lanes.astype(np.uint64)[own] >> np.uint64(32)
        new = np.ones(len(at), bool)
        new[1:] = (own[1:] != own[:-1]) | (lane[1:] != lane[:-1])
        begin = np.flatnonzero(new)
        value = np.bitwise_xor.reduceat(mix(sets[at] + _BAND), begin)
        own, lane = own[begin], lane[begin]
        filled = np.bincount(own, minlength=len(chosen))
        rank = np.arange(len(own)) - np.repeat(np.cumsum(filled) - filled, filled)
        sent = np.minimum(filled, apart[chosen] + 5 + (1 << level) // 16)
        first = rank < sent[own]
        spare = np.maximum(sent - apart[chosen] - 1, -1) * 64 + level
        keys.append(mix(value[first] ^ (_BAND * level.astype(np.uint64)[own[first]])))
        owners.append(chosen[own[first]])
        spares.append(spare[own[first]])
        few = filled <= apart[chosen]
        for k in np.flatnonzero(few):  # too many empty lanes: two such sets may share only those
            empty = np.setdiff1d(np.arange(lanes[k], dtype=np.uint64), lane[own == k])
            keys.append(mix(mix(empty + np.uint64(1)) + _BAND * level[k:k + 1].astype(np.uint64)))
            owners.append(np.full(len(empty), chosen[k]))
            spares.append(np.full(len(empty), spare[k]))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(spares)


def _send(size: int, similarity: float, shards: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets, bounds = shingle_sets(batch.column("text"), size)
            nodes = _digests(sets, bounds)
            _, one = np.unique(nodes, return_index=True)  # equal sets send their keys once
            counts = np.zeros(len(nodes), np.int64)
            counts[one] = np.diff(bounds)[one]
            if len(one) < len(nodes):
                sets = sets[np.repeat(counts > 0, np.diff(bounds))]
            keys, owners, spares = lane_keys(sets, np.append(0, np.cumsum(counts)), similarity)
            order, at = by_shard(keys, shards)
            yield packed(shards, at, {"key": (keys[order], None), "node": (nodes[owners[order]], None), "spare": (spares[order].astype(np.int32), None)})
    return send


def _shared(table: pa.Table) -> pa.Table:
    """The rows of one shard whose key has more than one node, without repeats, and how many nodes have it."""
    key, node, spare = unpacked(table, "key", np.uint64), unpacked(table, "node", np.uint64), unpacked(table, "spare", np.int32)
    _, own, times = np.unique(key, return_inverse=True, return_counts=True)
    more = times[own] > 1
    key, node, spare = key[more], node[more], spare[more]
    order = np.lexsort((node, key))
    key, node, spare = key[order], node[order], spare[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node, spare = key[new], node[new], spare[new]
    _, own, times = np.unique(key, return_inverse=True, return_counts=True)
    more = times[own] > 1
    return pa.table({"key": key[more].view(np.int64), "node": node[more].view(np.int64), "spare": spare[more], "nodes": times[own][more]})


def _sets(size: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets, bounds = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["node", "shingles"])
    return sets_of


def _near_enough(similarity: float):
    """Drop pairs whose sketches differ in more bits than similar sets have shingles not in common."""
    def near_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y, n in zip(batch.column("x"), batch.column("y"), batch.column("n").to_pylist()):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                size = min(len(x), len(y))
                good.append(int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum()) <= n * (1 - similarity) / (1 + similarity) + 1e-6)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return near_enough


def _verify(similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= round(100 * similarity) * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return verify


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough; long sketches rule out most others first."""
    left = nodes.select(F.col("node").alias("a"), F.col("sketch").alias("x"), F.col("n").alias("m"))
    right = nodes.select(F.col("node").alias("b"), F.col("sketch").alias("y"), "n")
    likely = kept(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("n"))
                  .mapInArrow(_near_enough(similarity), "a long, b long"))
    needed = kept(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node"))
    sets = kept(texts.join(needed, "doc_id").select("node", "text").mapInArrow(_sets(size), "node long, shingles binary"))
    left, right = (sets.select(F.col("node").alias(a), F.col("shingles").alias(x)) for a, x in (("a", "x"), ("b", "y")))
    return kept(likely.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_verify(similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Texts are lower-cased (A-Z). A text with fewer words than a shingle is one
    shingle; one without words, or null, has none and is linked with nothing.
    Documents link when their sets' Jaccard similarity is at least ``similarity``
    (two decimals); ``component_id`` is the smallest ``doc_id`` that links reach.

    Equal sets count as one node. Nodes that share a lane are first compared with
    the least node sharing it. What that leaves in different components is then
    compared in pairs, so a large group of copies costs links, not pairs.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    described = kept(texts.mapInArrow(_describe(shingle_words), f"doc_id long, n long, node long, {' long, '.join(SHORT)} long, sketch binary"))
    nodes = kept(described.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(described.drop("node"), "doc_id"))
    common = (texts.where("text is not null")
              .mapInArrow(_send(shingle_words, similarity, shard_count(spark)), "shard int, key binary, node binary, spare binary")
              .groupBy("shard").applyInArrow(_shared, "key long, node long, spare int, nodes long"))
    of_node = Window.partitionBy("node", "spare")  # at most the keys of one document
    shared = kept(common.withColumn("rank", F.row_number().over(of_node.orderBy("nodes", "key"))).withColumn("held", F.count("*").over(of_node))
                  .where(F.col("rank") <= F.col("held") - F.floor(F.col("spare") / 64)).select("key", "node"))
    short = nodes.drop("sketch", "doc_id")

    def likely(a: str, b: str):
        """Sizes and parity bits allow the similarity."""
        differ = " + ".join(f"bit_count({a}.{s} ^ {b}.{s})" for s in SHORT)
        return F.expr(f"least({a}.n, {b}.n) >= {similarity} * greatest({a}.n, {b}.n) - 1e-6 and "
                      f"{differ} <= ({a}.n + {b}.n) * {(1 - similarity) / (1 + similarity)} + 1e-6")

    hubs = shared.groupBy("key").agg(F.min("node").alias("hub"))
    stars = shared.join(hubs, "key").where("node != hub").select("hub", "node").distinct()
    stars = (stars.alias("p").join(short.alias("f"), F.expr("p.hub = f.node")).join(short.alias("g"), F.expr("p.node = g.node"))
             .where(likely("f", "g")).select(F.col("p.hub").alias("a"), F.col("p.node").alias("b")))
    links = _linked(stars, nodes, texts, similarity, shingle_words)
    groups = kept(connected_components(links))

    placed = shared.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = kept(placed.join(split.select("key"), "key").join(short, "node"))
    rest = (open_rows.alias("f").join(open_rows.alias("g"), F.expr("f.key = g.key and f.node < g.node and f.component != g.component")
                                      & likely("f", "g"))
            .select(F.col("f.node").alias("a"), F.col("g.node").alias("b")).distinct())
    links = links.union(_linked(rest, nodes, texts, similarity, shingle_words))
    groups = connected_components(links)

    least = (nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    smallest = least.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = least.join(smallest, "component").select("node", "component_id")
    return (described.join(of_node, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))

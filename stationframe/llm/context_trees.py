"""Byte models over variable-length contexts, counted by Spark and scored from one frozen table.

A context is the bytes before a position, nearest first; texts are preceded by zero
bytes. Counting covers whole texts: tasks count the byte sequences of their share,
and counts of one context meet in one shard. The finished tree has a bounded
number of contexts, and each kind of model turns it into one table of code lengths
in bits per context and next byte. Scoring walks the tree for all bytes of a
batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.llm.components import kept
from stationframe.llm.exchange import by_shard, packed, shard_count, unpacked
from stationframe.llm.text_hashing import flat_bytes, mix, pieces

_BYTE = np.uint64(8)
HELD_GRAMS = 1_000_000


def _mask(depth: int) -> np.uint64:
    return np.uint64((1 << 8 * depth) - 1)


def summed_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(counts, at)


def _since_start(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def byte_sequences(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it in its text, the nearest in the second lowest place."""
    since, key = _since_start(offsets), data.astype(np.uint64)
    for k in range(1, depth + 1):
        key[k:] |= np.where(since[k:] >= k, data[:-k], 0).astype(np.uint64) << np.uint64(8 * k)
    return key


def _send(depth: int, shards: int, prepare: Callable[[pa.Array], pa.Array] | None):
    """Counts of depth + 1 bytes, the last in the lowest byte, the text's group in the highest."""
    def packed_counts(found: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        order, bounds = by_shard(mix(found >> _BYTE & _mask(3)), shards)
        return packed(shards, bounds, {"gram": (found[order], None), "n": (counts[order].astype(np.uint32), None)})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, more = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in pieces(batches, "text", 2_000_000):
            texts = batch.column("text")
            data, offsets = flat_bytes(prepare(texts) if prepare else texts)
            if not len(data):
                continue
            groups = batch.column("group").to_numpy(zero_copy_only=False).astype(np.uint64)
            key = byte_sequences(data, offsets, depth) | np.repeat(groups, np.diff(offsets)) << np.uint64(56)
            held.append(np.unique(key, return_counts=True))
            more += len(held[-1][0])
            if more >= HELD_GRAMS:
                held, more = [summed_counts(*(np.concatenate(x) for x in zip(*held)))], 0
                if len(held[0][0]) >= HELD_GRAMS:
                    yield packed_counts(*held.pop())
                    held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        found, counts = summed_counts(*(np.concatenate(x) for x in zip(*held)))
        if len(found):
            yield packed_counts(found, counts)
    return send


def _gather(depth: int, least: float):
    """Add up a shard's counts under the longest context that occurs often enough; the first two levels always stay."""
    def gather(table: pa.Table) -> pa.Table:
        gram, n = summed_counts(unpacked(table, "gram", np.uint64), unpacked(table, "n", np.uint32).astype(np.int64))
        group, level = gram >> np.uint64(56), np.full(len(gram), min(depth, 2))
        context = gram >> _BYTE & _mask(depth)
        for d in range(3, depth + 1):
            _, own = np.unique(context & _mask(d), return_inverse=True)
            level[np.bincount(own, weights=n)[own] >= least] = d
        masks = np.array([_mask(d) for d in range(depth + 1)])
        parts = []
        for d in np.unique(level):
            own = level == d
            keys, counts = summed_counts((context[own] & masks[d]) << _BYTE | gram[own] & np.uint64(255) | group[own] << np.uint64(56), n[own])
            parts.append(pa.table({"depth": np.full(len(keys), d, np.int32), "gram": keys.view(np.int64), "n": counts}))
        return pa.concat_tables(parts)
    return gather


def context_counts(texts: DataFrame, depth: int, least: float = 0, prepare: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """Counts of bytes after contexts of up to ``depth`` (at most 6) bytes, over all rows of ``texts`` (group int, text).

    Contexts of three bytes and more that occur fewer than ``least`` times are
    counted under the shorter one they end in. So there are at most
    total / least contexts of each length.
    """
    spark = texts.sparkSession
    return (texts.where("text is not null").select("group", "text")
            .mapInArrow(_send(depth, shard_count(spark), prepare), "shard int, gram binary, n binary")
            .groupBy("shard").applyInArrow(_gather(depth, least), "depth int, gram long, n long"))


def count_contexts(texts: DataFrame, depth: int, least: float = 0, prepare: Callable[[pa.Array], pa.Array] | None = None) -> pa.Table:
    """:func:`context_counts` on the driver; ``least`` or the size of ``texts`` must bound them."""
    return context_counts(texts, depth, least, prepare).toArrow()


def freeze_model(counts: DataFrame, depth: int, bits_of: Callable[[ContextTree], np.ndarray]) -> str:
    """Turn counts into a table of code lengths in one task and give the file to all executors; returns its name there.

    The model never passes through the driver's memory: the task writes it to the shared folder, and each
    executor fetches the file once. A lost executor's successor fetches it again. The caller bounds the counts.
    """
    def build(table: pa.Table) -> pa.Table:
        tree = ContextTree.build(table, depth)
        scorer = tree.scorer(bits_of(tree))
        arrays = [scorer.column.astype(np.int16), scorer.children, scorer.bits]
        return pa.table({"part": ["column", "children", "bits"], "width": [1, scorer.children.shape[1], scorer.bits.shape[1]],
                         "data": pa.array([x.tobytes() for x in arrays], pa.binary())})

    spark = counts.sparkSession
    nothing = spark.createDataFrame([(0, 0, 0)], counts.schema)  # a model of no text still has a root
    model = counts.union(nothing).withColumn("model", F.lit(0)).groupBy("model").applyInArrow(build, "part string, width long, data binary")
    file = kept(model.coalesce(1)).inputFiles()[0]
    spark.sparkContext.addFile(file)
    return file.rsplit("/", 1)[1]


def frozen_scorer(name: str, depth: int) -> Scorer:
    """The model of :func:`freeze_model`, inside a task."""
    rows = {r["part"]: r for r in pq.read_table(SparkFiles.get(name)).to_pylist()}
    column, children, bits = (np.frombuffer(rows[part]["data"], kind).reshape(-1, rows[part]["width"])
                              for part, kind in (("column", np.int16), ("children", np.int32), ("bits", np.float32)))
    return Scorer(depth, column.ravel(), children, bits[:, :, None])


@dataclass
class ContextTree:
    """Contexts in order of length, with byte counts per group.

    ``column`` maps a byte to its column; the last column stands for all bytes
    never seen. ``children`` holds, for each context shorter than the longest, the
    one a byte longer, or 0.
    """

    depth: int
    column: np.ndarray
    bounds: np.ndarray
    parents: np.ndarray
    children: np.ndarray
    rest: np.ndarray
    total: np.ndarray

    @classmethod
    def build(cls, counts: pa.Table, depth: int, groups: int = 1) -> ContextTree:
        level = counts.column("depth").to_numpy()
        gram = counts.column("gram").to_numpy().view(np.uint64)
        group, context, symbol = gram >> np.uint64(56), gram >> _BYTE & _mask(6), (gram & np.uint64(255)).astype(np.int64)
        seen = np.zeros(256, bool)
        seen[0] = True
        seen[symbol] = True
        column = np.where(seen, np.cumsum(seen) - 1, seen.sum()).astype(np.uint8 if seen.sum() < 256 else np.int16)
        width = int(seen.sum()) + 1
        levels = [np.zeros(0, np.uint64)] * (depth + 1)
        for d in range(depth, -1, -1):
            deeper = levels[d + 1] & _mask(d) if d < depth else levels[d]
            levels[d] = np.unique(np.concatenate([context[level == d], deeper]))
        if not len(levels[0]):
            levels[0] = np.zeros(1, np.uint64)
        bounds = np.cumsum([0, *map(len, levels)])
        parents = np.zeros(bounds[-1], np.int64)
        children = np.zeros((bounds[depth], width), np.int32)
        rest = np.zeros((groups, bounds[-1], width), np.float32)
        for d in range(depth + 1):
            own = level == d
            at = bounds[d] + np.searchsorted(levels[d], context[own])
            np.add.at(rest, (group[own].astype(np.int64), at, column[symbol[own]]), counts.column("n").to_numpy()[own])
            if d:
                parent = bounds[d - 1] + np.searchsorted(levels[d - 1], levels[d] & _mask(d - 1))
                parents[bounds[d]:bounds[d + 1]] = parent
                children[parent, column[(levels[d] >> np.uint64(8 * (d - 1))).astype(np.int64)]] = np.arange(bounds[d], bounds[d + 1])
        total = rest.copy()
        for d in range(depth, 0, -1):
            for g in range(groups):
                np.add.at(total[g], parents[bounds[d]:bounds[d + 1]], total[g, bounds[d]:bounds[d + 1]])
        return cls(depth, column, bounds, parents, children, rest, total)

    def level(self, d: int) -> slice:
        return slice(self.bounds[d], self.bounds[d + 1])

    @property
    def unseen(self) -> int:
        """How many byte values share the last column."""
        return max(1, 257 - self.total.shape[2])

    def scorer(self, bits: np.ndarray) -> Scorer:
        """For code lengths ``bits`` of (context, column, model)."""
        return Scorer(self.depth, self.column, self.children, np.ascontiguousarray(bits, np.float32))


@dataclass
class Scorer:
    depth: int
    column: np.ndarray
    children: np.ndarray
    bits: np.ndarray

    def lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Code length in bits of each text under each model, and its number of bytes."""
        data, offsets = flat_bytes(texts)
        size = np.diff(offsets)
        out = np.zeros((len(size), self.bits.shape[2]))
        if not len(data):
            return out, size
        column = self.column[data].astype(np.int32)
        since = _since_start(offsets)
        width, flat = self.children.shape[1], self.children.ravel()
        node, found = np.zeros(len(data), np.int32), np.ones(len(data), bool)
        for k in range(1, self.depth + 1):
            before = np.full(len(data), self.column[0], np.int32)
            before[k:] = np.where(since[k:] >= k, column[:-k], self.column[0])
            longer = flat[np.where(found, node, 0) * width + before]
            found &= longer > 0
            node = np.where(found, longer, node)
        held = np.flatnonzero(size)
        place = node.astype(np.int64) * width + column
        for m in range(out.shape[1]):
            out[held, m] = np.add.reduceat(self.bits[:, :, m].ravel()[place] if out.shape[1] == 1 else self.bits.reshape(-1, out.shape[1])[place, m],
                                           offsets[:-1][held], dtype=np.float64)
        return out, size


def partial_matching_bits(tree: ContextTree) -> np.ndarray:
    """Prediction by partial matching for each group of the tree, with escape method C and exclusion."""
    groups, nodes, width = tree.total.shape
    out = np.zeros((nodes, width, groups), np.float32)
    even = np.full(width, 1 / 256)
    even[-1] = tree.unseen / 256
    for g in range(groups):
        p = np.zeros((nodes, width))
        for d in range(tree.depth + 1):
            own = tree.level(d)
            count = tree.total[g, own].astype(np.float64)
            below = p[tree.parents[own]] if d else np.broadcast_to(even, count.shape)
            seen = count > 0
            all_count, kinds = count.sum(1, keepdims=True), seen.sum(1, keepdims=True)
            free = np.where(seen, 0, below)
            escape = np.where(kinds > 0, kinds / np.maximum(all_count + kinds, 1), 1)
            p[own] = count / np.maximum(all_count + kinds, 1) + escape * free / np.maximum(free.sum(1, keepdims=True), 1e-300)
        p[:, -1] /= tree.unseen
        out[:, :, g] = -np.log2(np.maximum(p, 1e-30))
    return out


def kneser_ney_bits(tree: ContextTree) -> np.ndarray:
    """Interpolated modified Kneser-Ney: three discounts per order, continuation counts below the longest order."""
    total = tree.total[0]
    p = np.zeros(total.shape)
    even = np.full(total.shape[1], 1 / 256)
    even[-1] = tree.unseen / 256
    for d in range(tree.depth + 1):
        own = tree.level(d)
        count = total[own].astype(np.float64)
        if d < tree.depth:  # in how many longer contexts the byte occurs
            deeper = tree.level(d + 1)
            count = np.zeros(count.shape)
            np.add.at(count, tree.parents[deeper] - own.start, total[deeper] > 0)
        once, twice, three, four = ((count == k).sum() for k in (1, 2, 3, 4))
        y = once / max(once + 2 * twice, 1)
        cut = np.clip([0, 1 - 2 * y * twice / max(once, 1), 2 - 3 * y * three / max(twice, 1), 3 - 4 * y * four / max(three, 1)],
                      [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
        taken = cut[np.minimum(count, 3).astype(np.int64)]
        all_count = count.sum(1, keepdims=True)
        below = p[tree.parents[own]] if d else np.broadcast_to(even, count.shape)
        left = np.where(all_count > 0, taken.sum(1, keepdims=True) / np.maximum(all_count, 1), 1)
        p[own] = (count - taken) / np.maximum(all_count, 1) + left * below
    p[:, -1] /= tree.unseen
    return -np.log2(np.maximum(p, 1e-30))[:, :, None]

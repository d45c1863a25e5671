"""Nearest neighbours of vectors by a hierarchical k-means tree, searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationframe.llm.components import kept
from stationframe.llm.vectors import matrix, usable

BRANCHES = 8
_FOUND = "query_id long, vec_id long, score double, leaf int"


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T), 0)


def _means(x: np.ndarray, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of up to ``BRANCHES`` k-means clusters that are not empty."""
    centres = x[rng.choice(len(x), BRANCHES, replace=False)]
    for _ in range(rounds):
        own = _squares(x, centres).argmin(1)
        centres = np.stack([x[own == k].mean(0) for k in np.unique(own)])
    return centres


@dataclass
class MeansTree:
    """``centres[n]`` and ``children[n]`` of inner node n; a child below 0 is leaf ``-child - 1``."""

    centres: list = field(default_factory=list)
    children: list = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int) -> MeansTree:
        tree, rng = cls(), np.random.default_rng(0)
        tree._grow(sample, leaf_size, rng)
        return tree

    def _grow(self, x: np.ndarray, leaf_size: int, rng: np.random.Generator) -> int:
        centres = _means(x, rng) if len(x) > max(leaf_size, BRANCHES) else x[:0]
        if len(centres) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        own = _squares(x, centres).argmin(1)
        self.children[node] = [self._grow(x[own == k], leaf_size, rng) for k in range(len(centres))]
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), np.int32)
        open_ = [(0, np.arange(len(x)))] if self.centres else []
        while open_:
            node, rows = open_.pop()
            own = _squares(x[rows], self.centres[node]).argmin(1)
            for k, child in enumerate(self.children[node]):
                if len(part := rows[own == k]):
                    if child < 0:
                        out[part] = -child - 1
                    else:
                        open_.append((child, part))
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first: always go on from the nearest branch left open."""
        open_ = [(0.0, 0 if self.centres else -1)]
        while open_:
            _, node = heapq.heappop(open_)
            if node < 0:
                yield -node - 1
                continue
            far = ((self.centres[node] - query) ** 2).sum(1)
            for d, child in zip(far.tolist(), self.children[node]):
                heapq.heappush(open_, (d, child))


def _nearest(ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, vectors: np.ndarray, leaf: int, k: int) -> pa.RecordBatch:
    """Each query's ``k`` nearest rows of one block."""
    found = []
    for query, vector in zip(queries.tolist(), vectors):
        score = np.sqrt(((rows - vector) ** 2).sum(1))
        score[ids == query] = np.inf
        if len(score) > 4 * k:
            near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
        else:
            near = np.arange(len(score))
        near = near[np.lexsort((ids[near], score[near]))][:k]
        near = near[np.isfinite(score[near])]
        found.append((np.full(len(near), query), ids[near], score[near]))
    query, ids, score = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(score), pa.array(np.full(len(query), leaf, np.int32))],
                                      ["query_id", "vec_id", "score", "leaf"])


def _merged(found: Iterator[pa.RecordBatch], k: int, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Each query's ``k`` nearest rows over many blocks, sent on whenever ``most`` are held."""
    held, size = [], 0

    def nearest() -> pa.Table:
        table = pa.Table.from_batches(held).combine_chunks()
        query, ids, score = (table.column(c).to_numpy() for c in ("query_id", "vec_id", "score"))
        order = np.lexsort((ids, score, query))
        _, first, counts = np.unique(query[order], return_index=True, return_counts=True)
        return table.take(order[np.arange(len(order)) - np.repeat(first, counts) < k]).combine_chunks()

    for batch in found:
        held.append(batch)
        size += len(batch)
        if size >= most:
            yield from nearest().to_batches()
            held, size = [], 0
    if held:
        yield from nearest().to_batches()


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 10, recall: float = 0.98, sample_rows: int = 20_000,
                    leaf_size: int = 100, trial_queries: int = 200) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds, by Euclidean distance.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller ``vec_id``. Rows whose vector is null, zero or not finite
    take no part; all others must have one length and distinct ``vec_id``.

    The tree is fitted on about ``sample_rows`` rows, but holds every row. About
    ``trial_queries`` queries are first compared with all rows. As many leaves are visited for
    every query as those need for ``recall`` of their true neighbours, and more where the
    leaves visited hold too few rows.
    """
    spark = table.sparkSession
    rows = usable(table)
    total = rows.count()

    def about(n: int, of: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**32)) < int(min(1.0, n / max(of, 1)) * 2**32)

    tree = MeansTree.fit(matrix(rows.where(about(sample_rows, total, 1)).select("embedding").toArrow().column(0)), leaf_size)
    shared = spark.sparkContext.broadcast(vars(tree))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one leaf side by side, as many as a batch has."""
        for batch in batches:
            if not len(batch):
                continue
            x, ids = matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            leaf = MeansTree(**shared.value).leaf_of(x)
            order = np.argsort(leaf, kind="stable")
            held, at = np.unique(leaf[order], return_index=True)
            parts = np.split(order, at[1:])
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array([len(p) for p in parts], pa.int32()), pa.array([ids[p].tobytes() for p in parts], pa.binary()),
                                              pa.array([x[p].tobytes() for p in parts], pa.binary())], ["leaf", "n", "ids", "vectors"])

    index = kept(rows.mapInArrow(blocks, "leaf int, n int, ids binary, vectors binary"))
    sizes = {r["leaf"]: r["n"] for r in index.groupBy("leaf").agg(F.sum("n").alias("n")).collect()}
    queries = rows.where(is_query)
    trial = queries.where(about(trial_queries, queries.count(), 2)).select("vec_id", "embedding").toArrow()
    asked = spark.sparkContext.broadcast((trial.column("vec_id").to_numpy(), matrix(trial.column("embedding"))))

    def opened(batch: pa.RecordBatch, row: int, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
        own = np.frombuffer(batch.column(ids)[row].as_buffer(), np.int64)
        return own, np.frombuffer(batch.column(vectors)[row].as_buffer(), np.float64).reshape(len(own), -1)

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(asked.value[0]):
            yield from _merged((_nearest(*opened(batch, row, "ids", "vectors"), *asked.value, batch.column("leaf")[row].as_py(), k)
                                for batch in batches for row in range(len(batch))), k)

    needed: dict[int, list[int]] = {}
    for r in _best(index.mapInArrow(compare_all, _FOUND), k).select("query_id", "leaf").collect():
        needed.setdefault(r["query_id"], []).append(r["leaf"])
    turns = []
    for query, vector in zip(*asked.value):
        place = {leaf: turn for turn, leaf in enumerate(tree.visits(vector), 1)} if int(query) in needed else {}
        turns += [place[leaf] for leaf in needed.get(int(query), [])]
    wide = int(np.sort(turns)[min(len(turns) - 1, int(np.ceil(recall * len(turns))))]) if turns else tree.leaves

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries that visit one leaf side by side."""
        for batch in batches:
            x, ids, tree = matrix(batch.column("embedding")), batch.column("vec_id").to_numpy(), MeansTree(**shared.value)
            visits: dict[int, list[int]] = {}
            for row, vector in enumerate(x):
                met = 0
                for turn, leaf in enumerate(tree.visits(vector)):
                    if turn >= wide and met > k:
                        break
                    met += sizes.get(leaf, 0)
                    if leaf in sizes:
                        visits.setdefault(leaf, []).append(row)
            yield pa.RecordBatch.from_arrays([pa.array(list(visits), pa.int32()), pa.array([ids[v].tobytes() for v in visits.values()], pa.binary()),
                                              pa.array([x[v].tobytes() for v in visits.values()], pa.binary())], ["leaf", "query_ids", "query_vectors"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged((_nearest(*opened(batch, row, "ids", "vectors"), *opened(batch, row, "query_ids", "query_vectors"),
                                     batch.column("leaf")[row].as_py(), k) for batch in batches for row in range(len(batch))), k)

    asked_leaves = queries.mapInArrow(ask, "leaf int, query_ids binary, query_vectors binary")
    return _best(index.join(asked_leaves, "leaf").mapInArrow(compare, _FOUND), k).select("query_id", "rank", "vec_id", "score")

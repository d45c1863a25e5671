"""Near-duplicate embeddings of one label: a small-world graph per shard, every shard asked, components of what links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.llm.components import connected_components, kept
from stationframe.llm.small_world import SmallWorld
from stationframe.llm.vectors import matrix, usable

BLOCK = 512
AUDITED = 64
_GRAPH = "label string, shard int, ids binary, copies binary, vectors binary, sizes binary, links binary"


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def _graph(table: pa.Table) -> pa.Table:
    """One shard's vectors and their graph as one row."""
    table = table.sort_by("vec_id")
    order = np.random.default_rng(0).permutation(len(table))
    x = matrix(table.column("embedding"))[order]
    graph = SmallWorld.build(_unit(x))
    return pa.table({"label": table.column("label")[:1], "shard": table.column("shard")[:1],
                     **{name: pa.array([values.tobytes()], pa.binary()) for name, values in {
                         "ids": table.column("vec_id").to_numpy()[order], "copies": table.column("copies").to_numpy()[order], "vectors": x,
                         "sizes": np.array([len(v) for v in graph.layers]), "links": np.concatenate(graph.layers)}.items()}})


def found_links(graph: SmallWorld, known: np.ndarray, asked: np.ndarray, cosine: float, recall: float, same: bool) -> np.ndarray:
    """Which of the ``known`` vectors each of the ``asked`` ones links with, as a table of booleans.

    The beam doubles until, for a spread of the asked vectors, ``recall`` of the links that a
    full comparison shows are found; and for each vector until links no longer fill it.
    Once it would hold a quarter of the shard, all of the shard is compared.
    """
    units, lengths = _unit(asked), np.linalg.norm(known, axis=1)
    exact = asked / np.linalg.norm(asked, axis=1, keepdims=True)
    linked = np.zeros((len(asked), len(known)), bool)

    def compare(rows: np.ndarray) -> np.ndarray:
        return exact[rows] @ known.T / lengths >= cosine

    def ask(rows: np.ndarray, beam: int) -> np.ndarray:
        """Store the links of the rows; return those whose beam was full of links."""
        if 4 * beam >= len(known):
            linked[rows] = compare(rows)
            return rows[:0]
        near, alike = graph.search(units[rows], beam)
        row, place = np.nonzero((near >= 0) & (alike >= cosine - 1e-4))
        to = near[row, place]
        good = np.einsum("ij,ij->i", exact[rows[row]], known[to]) / lengths[to] >= cosine
        linked[rows[row[good]], to[good]] = True
        return rows[alike[:, -1] >= cosine - 1e-4]

    trial = np.unique(np.linspace(0, len(asked) - 1, AUDITED).astype(int))
    truth, beam = compare(trial), 16
    while True:
        full = ask(trial, beam)
        open_ = ~np.isin(trial, full)  # full beams are widened below in any case
        if (linked[trial] & truth)[open_].sum() >= recall * truth[open_].sum():
            break
        beam *= 2
    for a in range(0, len(asked), BLOCK):
        rows, wide = np.arange(a, min(a + BLOCK, len(asked))), beam
        while len(rows):
            rows, wide = ask(rows, wide), 4 * wide
    if same:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    return linked


def _stars(linked: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each id with the smallest one that these links reach."""
    rows_left, columns_left = linked.any(1), np.ones(linked.shape[1], bool)
    for seed in np.flatnonzero(rows_left):
        if not rows_left[seed]:
            continue
        rows_left[seed] = False
        rows, members = np.array([seed]), [row_ids[[seed]]]
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(0) & columns_left)
            columns_left[columns] = False
            rows = np.flatnonzero(linked[:, columns].any(1) & rows_left)
            rows_left[rows] = False
            members += [column_ids[columns], row_ids[rows]]
        ids = np.unique(np.concatenate(members))
        yield from ((int(x), int(ids[0])) for x in ids)


def _compare(cosine: float, recall: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                def held(name: str, kind=np.int64) -> np.ndarray:
                    return np.frombuffer(batch.column(name)[row].as_buffer(), kind)

                ids, copies, other_ids, other_copies = held("ids"), held("copies"), held("other_ids"), held("other_copies")
                x, other = held("vectors", np.float64).reshape(len(ids), -1), held("other_vectors", np.float64).reshape(len(other_ids), -1)
                sizes = held("sizes")
                layers = np.split(held("links", np.int32).reshape(sizes.sum(), -1), np.cumsum(sizes)[:-1])
                same = batch.column("same")[row].as_py()
                linked = found_links(SmallWorld(_unit(x), layers), x, other, cosine, recall, same)
                counts = dict(zip(other_ids.tolist(), (linked @ copies.astype(np.float64)).astype(np.int64).tolist()))
                if not same:
                    counts |= dict(zip(ids.tolist(), (other_copies.astype(np.float64) @ linked).astype(np.int64).tolist()))
                least = dict(_stars(linked, other_ids, ids))
                held_ids = [k for k, n in counts.items() if n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held_ids, pa.int64()), pa.array([counts[k] for k in held_ids], pa.int64()), pa.array([least[k] for k in held_ids], pa.int64())],
                    ["node", "links", "least"])
    return compare


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.93, recall: float = 0.995, shard_rows: int = 8192) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows link when their labels are equal and not null and the cosine of their vectors, in
    double precision, is at least ``cosine``. Vectors that are null, zero or hold null or
    non-finite components link with nothing; all others must have one length.
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks it.

    Equal vectors of a label count as one with so many copies. The rest are dealt to shards
    of about ``shard_rows``, and each shard's graph is asked for the neighbours of all others of
    its label. What comes back is a count and one link per vector, however large a group.
    """
    rows = kept(usable(table.where("label is not null"), F.col("label").cast("string").alias("label")))
    single = kept(rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    shards = single.groupBy("label").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    graphs = kept(single.join(shards, "label").select("label", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int").alias("shard"),
                                                      F.col("node").alias("vec_id"), "copies", "embedding")
                  .groupBy("label", "shard").applyInArrow(_graph, _GRAPH))
    others = graphs.select("label", F.col("shard").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("ids", "copies", "vectors")))
    found = kept(graphs.join(others, "label").where("shard <= other").withColumn("same", F.expr("shard = other")).drop("label", "shard", "other")
                 .mapInArrow(_compare(cosine, recall), "node long, links long, least long"))
    groups = connected_components(found.select("node", "least"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (single.join(counts, "node", "left").join(groups, "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    placed = rows.join(nodes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (table.select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))

"""Packing of tokenized documents into training sequences of equal length."""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stationframe.llm.text_hashing import pieces

END_ID = 0
# Parts of a text that no token spans, so each has its ids by itself: a plain Latin word with the space before it,
# or white space with all up to the next. Python also takes 1C to 1F as white space; Unicode and the tokenizer do not.
PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\s.,;:]|\Z)|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies write bytes without a visible Latin-1 character as characters from 256 on.
SIGNS = dict(zip([*range(33), *range(127, 161), 173], range(256, 324)))
HELD_PARTS, HELD_LENGTH = 500_000, 40
BATCH_PIECES = 1024


def near_equal_windows(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Deal the pieces out to ``windows`` windows of near-equal sums: Karmarkar-Karp differencing, many ways.

    Every piece starts as a partial partition of its own. The two partial partitions with
    the largest spreads are merged, the fullest window of one with the emptiest of the
    other, until one is left.
    """
    left, right = [0] * (len(sizes) + 1), [0] * (len(sizes) + 1)
    waiting = []
    for k, size in enumerate(sizes.tolist()):
        sums, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], nodes[0] = size, k + 1
        waiting.append((-size, k, sums, nodes))
    heapq.heapify(waiting)
    turn = len(sizes)
    while len(waiting) > 1:
        _, _, sums, nodes = heapq.heappop(waiting)
        _, _, more, others = heapq.heappop(waiting)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((nodes > 0) & (others > 0))
        joined = np.maximum(nodes, others)
        left.extend(nodes[both].tolist())
        right.extend(others[both].tolist())
        joined[both] = np.arange(len(left) - len(both), len(left))
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(waiting, (int(sums[-1] - sums[0]), turn, sums - sums[-1], joined[order]))
        turn += 1
    out = []
    for node in waiting[0][3].tolist() if waiting else []:
        found, open_ = [], [node] if node else []
        while open_:
            node = open_.pop()
            if left[node]:
                open_ += (left[node], right[node])
            else:
                found.append(node - 1)
        out.append(found)
    return out


def fill(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Near-equal windows that all hold: their number rises until none is over the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = near_equal_windows(sizes, windows)
        fullest = max((int(sizes[x].sum()) for x in found), default=0)
        if fullest <= capacity:
            return [x for x in found if x]
        windows = max(windows + 1, windows * fullest // capacity)


class PartIds(dict):
    """The ids of each part of a text as bytes; short parts are encoded once and held."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if WORD.fullmatch(part):
            found = [x.id for x in self.model.tokenize(part.encode().decode("latin-1").translate(SIGNS))]
        else:
            found = self.tokenizer.encode(part, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(part) <= HELD_LENGTH and len(self) < HELD_PARTS:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PARTS.findall(text)))


@lru_cache(maxsize=1)
def part_ids(path: str) -> PartIds:
    """Held by the process, so that its later tasks need not encode the same words again."""
    return PartIds(path)


def _pack(path: str, capacity: int, part: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = part_ids(path)
        end = np.array([END_ID], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, seq, at = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()), pa.array(seq, pa.int64()), pa.array(at, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def packed() -> Iterator[tuple]:
            nonlocal sequence
            for window in fill(np.array([len(x[2]) for x in rest]), capacity):
                at = 0
                for k in sorted(window):
                    yield *rest[k], sequence, at
                    at += len(rest[k][2])
                sequence += 1

        for batch in pieces(batches, "text", 1_000_000):
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.frombuffer(known.encode(text or "") + end, "<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    out.append((doc, start, ids[start:start + capacity], len(ids), sequence, 0))
                    sequence += 1
                rest += ((doc, start, ids[start:start + part], len(ids)) for start in range(whole, len(ids), part))
            if len(rest) >= BATCH_PIECES:
                out += packed()
                rest = []
            if out:
                yield rows(out)
        if rest:
            yield rows(list(packed()))
    return pack


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, part: int = 512) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``capacity`` tokens.

    A document is its token ids and one end id, 0; a null text has only the end.
    A special token written out in a text gets its own id, as the tokenizer has it. Full sequences are cut off its front; what
    remains is cut into pieces of at most ``part`` tokens, and the pieces of about a thousand at a
    time fill near-equal windows. Columns: ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (unsigned little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Tasks pack what
    they read, without a shuffle. ``ranks_file`` is a
    `tokenizers` file of a byte-level BPE vocabulary and its ranked merges, readable on every node.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _pack(ranks_file, capacity, part),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

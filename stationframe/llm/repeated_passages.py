"""Removal of passages that already occur earlier in the corpus.

Every word position starts a suffix of its document. Suffixes are dealt out by a
phrase inside their first ``window`` words, of variable distance from the start,
so that equal beginnings always meet in one group. Within a group suffixes that
share their first ``window`` words hang under one inner node of the suffix tree
at that depth; all of its leaves but the earliest are repeats. Repeats that
follow each other add up to whole repeated passages.

A task settles the repeats among its own texts before it sends anything, so a passage
that stands in a large share of all documents reaches its group once per few megabytes of text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.llm.exchange import by_shard, packed, shard_count, unpacked
from stationframe.llm.text_hashing import flat_bytes, mix, phrase_hashes, pieces, ranges, word_hashes

_SPLIT = re.compile(r"([ \t-\r]+)")


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each start the smallest of ``width`` values from there on."""
    low, have = values, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:len(low) - step], low[step:])
        have += step
    return low


def _stretches(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Document, first and last of each stretch of successive positions, which come in order."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    last = np.append(new[1:], True)[:len(doc)]
    return np.stack([doc[new], start[new], start[last]]).astype(np.int64)


def _suffixes(window: int, shards: int):
    phrase = max(1, window // 2)
    schema = "shard int, anchor binary, doc binary, start binary, length binary, low binary, high binary, repeats binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seq, batch in enumerate(pieces(batches, "text")):
            words, first = word_hashes(*flat_bytes(batch.column("text")))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            whole = phrase_hashes(words, window)
            if not len(whole):
                continue
            anchor = _lowest(phrase_hashes(words, phrase), window - phrase + 1)
            counts = np.maximum(np.diff(first) - window + 1, 0)
            by_id = np.argsort(ids, kind="stable")
            at = ranges(first[:-1][by_id], counts[by_id])
            doc = np.repeat(by_id, counts[by_id])
            if not len(at):
                continue
            order = np.argsort(whole[at], kind="stable")
            ordered = whole[at[order]]
            again = np.zeros(len(at), bool)
            again[order[1:]] = ordered[1:] == ordered[:-1]
            repeats = _stretches(ids[doc[again]], at[again] - first[doc[again]])
            at, doc = at[~again], doc[~again]
            whole, anchor = whole[at], anchor[at]
            # A run is a stretch of suffixes with one anchor in one document, at most 255 long.
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
            begin = np.flatnonzero(new)
            since = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
            begin = np.flatnonzero(since % 255 == 0)
            length = np.diff(np.append(begin, len(at)))
            key = mix(anchor[begin])
            order, bounds = by_shard(key, shards)
            begin, length, key = begin[order], length[order], key[order]
            digest = whole[ranges(begin, length)]
            ends = np.append(0, np.cumsum(length))[bounds]
            sent = packed(shards, bounds, {
                "anchor": (key, None),
                "doc": (ids[doc[begin]], None),
                "start": ((at[begin] - first[doc[begin]]).astype(np.uint32), None),
                "length": (length.astype(np.uint8), None),
                "low": (digest.astype(np.uint32), ends),
                "high": ((digest >> np.uint64(32)).astype(np.uint8), ends)})
            settled = [None] * len(sent)
            settled[seq % len(sent)] = repeats.tobytes()  # travels with any shard
            yield sent.append_column("repeats", pa.array(settled, pa.binary()))

    return send, schema


def _repeats(table: pa.Table) -> pa.Table:
    """Stretches of suffixes of one group whose beginning also starts earlier."""
    length = unpacked(table, "length", np.uint8).astype(np.int64)
    run = np.repeat(np.arange(len(length)), length)
    doc = unpacked(table, "doc", np.int64)[run]
    start = ranges(unpacked(table, "start", np.uint32).astype(np.int64), length)
    digest = unpacked(table, "low", np.uint32).astype(np.uint64) | unpacked(table, "high", np.uint8).astype(np.uint64) << np.uint64(32)
    node = mix(unpacked(table, "anchor", np.uint64)[run] + digest * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(node)
    same = np.zeros(len(node), bool)
    if len(node):
        ordered = node[order]
        equal = ordered[1:] == ordered[:-1]
        same[1:] |= equal
        same[:-1] |= equal
    order = order[same]
    node, doc, start = node[order], doc[order], start[order]
    order = np.lexsort((start, doc, node))
    node, doc, start = node[order], doc[order], start[order]
    later = np.zeros(len(node), bool)
    later[1:] = node[1:] == node[:-1]
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    settled = [np.frombuffer(x, np.int64).reshape(3, -1) for x in table.column("repeats").drop_null().to_pylist()]
    doc, first, last = np.concatenate([_stretches(doc, start), *settled], axis=1)
    return pa.table({"doc_id": doc, "first": first.astype(np.int32), "last": last.astype(np.int32)})


def repeated_stretches(docs: DataFrame, window: int = 20) -> DataFrame:
    """Stretches of word positions (doc_id, first, last) that start a repeat of ``window`` words.

    A position counts when the ``window`` words from it on also start at a smaller
    (doc_id, position). Comparison is by one 64-bit hash over whole texts. Texts
    that are null or shorter than the window have no position. A document's
    stretches can touch, and come from several groups.
    """
    send, schema = _suffixes(window, shard_count(docs.sparkSession))
    return (docs.where("text is not null").select("doc_id", "text").mapInArrow(send, schema)
            .groupBy("shard").applyInArrow(_repeats, "doc_id long, first int, last int"))


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            _, first = word_hashes(*flat_bytes(batch.column("text")))
            words = np.diff(first)
            removed = np.zeros(len(words), np.int64)
            texts, spans = batch.column("text"), batch.column("spans")
            changed: dict[int, str] = {}
            for k in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
                edge = np.zeros(words[k] + 1, np.int32)
                pairs = spans[k].values.flatten()
                np.add.at(edge, pairs[0].to_numpy(), 1)
                np.add.at(edge, pairs[1].to_numpy() + window, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed[k] = gone.sum()
                parts = _SPLIT.split(texts[k].as_py())
                lead = 2 if parts[0] == "" else 0  # white space before the first word
                kept = np.flatnonzero(~gone) * 2 + lead
                changed[int(k)] = "".join(parts[i] + (parts[i + 1] if i + 1 < len(parts) else "") for i in kept).rstrip(" \t\n\r\v\f")
            if changed:
                out = texts.to_pylist()
                for k, text in changed.items():
                    out[k] = text
                texts = pa.array(out, texts.type)
            rest = [batch.column(k) for k, name in enumerate(batch.schema.names) if name not in ("text", "spans")]
            names = [name for name in batch.schema.names if name not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays([*rest, texts, pa.array(words, pa.int64()), pa.array(removed)],
                                             [*names, "text", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 20, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and ``text`` of every document without passages that occur earlier, with ``n_words`` and ``n_removed``.

    Each word covered by a repeat of ``window`` words is removed with the white
    space behind it; the earliest occurrence stays, and repeats are judged on the
    input. A null text stays null and counts no word. Rows keep their number;
    ``doc_id`` must be unique. Of the other columns those in ``keep`` stay, which saves a join with the texts;
    they may not be named like a column of the result, nor ``spans``.
    """
    spans = (repeated_stretches(docs, window).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    schema = docs.select("doc_id", *keep, "text").schema.add("n_words", "long").add("n_removed", "long")
    return docs.select("doc_id", *keep, "text").join(spans, "doc_id", "left").mapInArrow(_cut(window), schema)

"""Scoring of texts by a context-tree weighting model of the corpus, beside a plain word-frequency model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.llm.components import kept
from stationframe.llm.context_trees import HELD_GRAMS, byte_sequences, summed_counts
from stationframe.llm.exchange import by_shard, packed, shard_count, unpacked
from stationframe.llm.text_hashing import flat_bytes, mix, pieces, word_hashes
from stationframe.llm.tree_weighting import TOP, Levels, code_lengths, decisions, shard_key, weigh

BLOCK_WORDS = 500_000
BLOCK_BYTES = 12_000_000
PIECE = 1_000_000
SLICE = 500_000  # bytes of text worked on at once; each takes about 70 bytes of memory
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
_TOTALS = -1
_PARTS = "block long, shard int, a binary, b binary, c binary"


def _tokens(text: str | None) -> bytes:
    """Lower-cased words with a space behind each, then a line break as the end."""
    words = (text or "").encode().translate(_PLAIN)
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    words = words.strip(b" ")
    return words + b" \n" if words else b"\n"


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers stored byte place by byte place, which compresses sorted or small ones to less than half."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(held: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _blocks(shards: int):
    """Describe blocks of documents: a row of which document has which word how often, and one per shard of the words."""
    def described(seq: int, held: list) -> Iterator[pa.RecordBatch]:
        block = (TaskContext.get().partitionId() << 32) + seq
        docs = np.concatenate([x[0] for x in held])
        words = np.concatenate([x[1] for x in held])
        sizes = np.concatenate([x[2] for x in held])
        learned = np.repeat(np.concatenate([x[3] for x in held]), sizes)
        word, own = np.unique(words, return_inverse=True)
        train = np.bincount(own, weights=learned, minlength=len(word)).astype(np.uint32)
        order, bounds = by_shard(word, shards)
        place = np.empty(len(word), np.int64)
        place[order] = np.arange(len(word))  # words are numbered shard by shard
        pair, times = np.unique(np.repeat(np.arange(len(docs)), sizes) * max(len(word), 1) + place[own], return_counts=True)
        again = (times + 254) // 255
        pair, times = np.repeat(pair, again), np.repeat(times, again)
        first = np.append(True, pair[1:] != pair[:-1])
        since = np.arange(len(pair)) - np.repeat(np.flatnonzero(first[:len(pair)]), np.diff(np.append(np.flatnonzero(first[:len(pair)]), len(pair))))
        times = np.minimum(times - 255 * since, 255)
        info = np.stack([docs, sizes]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([_TOTALS], pa.int32()), pa.array([info.tobytes()]),
             pa.array([_planes(np.diff(pair, prepend=0))]), pa.array([times.astype(np.uint8).tobytes()])],
            ["block", "shard", "a", "b", "c"])
        sent = packed(shards, bounds, {"a": (word[order], None), "b": (train[order], None)})
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(sent), block)), *sent.columns, pa.array([b""] * len(sent), pa.binary())],
            ["block", "shard", "a", "b", "c"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seq = [], 0, 0
        for batch in pieces(batches, "text", SLICE):
            words, first = word_hashes(*flat_bytes(batch.column("text")), lower=True)
            held.append((batch.column("doc_id").to_numpy(zero_copy_only=False), words, np.diff(first),
                         batch.column("learned").to_numpy(zero_copy_only=False)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from described(seq, held)
                held, size, seq = [], 0, seq + 1
        if held:
            yield from described(seq, held)
    return blocks


def _answer(table: pa.Table) -> pa.Table:
    """Training counts of a shard's words for each block that has them, and the shard's totals as block -1."""
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("a")]
    train = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("b")]).astype(np.int64)
    word, own = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.bincount(own, weights=train, minlength=len(word)).astype(np.int64)
    ends = np.cumsum([0, *map(len, parts)])
    told = [counts[own[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    totals = np.array([(counts > 0).sum(), counts.sum()], np.int64).tobytes()
    n = len(parts)
    return pa.table({"block": pa.array([*table.column("block").to_pylist(), -1]), "shard": pa.array([*table.column("shard").to_pylist(), 0], pa.int32()),
                     "a": pa.array([*told, totals], pa.binary()), "b": pa.array([b""] * (n + 1), pa.binary()), "c": pa.array([b""] * (n + 1), pa.binary())})


def _sum_up(table: pa.Table) -> pa.Table:
    """Per document of one block: tokens known from training and the sum of log10 (count + 0.5) of its words."""
    shard = table.column("shard").to_numpy()
    own = int(np.flatnonzero(shard == _TOTALS)[0])
    answers = [table.column("a")[int(k)].as_buffer() for k in np.argsort(shard) if k != own]
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x, np.int64) for x in answers)])
    docs, sizes = np.frombuffer(table.column("a")[own].as_buffer(), np.int64).reshape(2, -1)
    doc, word = np.divmod(np.cumsum(_from_planes(table.column("b")[own].as_buffer()).view(np.int64)), max(len(counts), 1))
    times = np.frombuffer(table.column("c")[own].as_buffer(), np.uint8)
    seen = counts[word]
    return pa.table({"doc_id": docs, "words": sizes,
                     "known_words": np.bincount(doc, weights=times * (seen > 0), minlength=len(docs)).astype(np.int64),
                     "logs": np.bincount(doc, weights=times * np.log10(seen + 0.5), minlength=len(docs))})


def score_by_frequency(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` of every document.

    Tokens are the lower-cased (A-Z) words of a text and one end. A token's
    probability is its count in documents where ``learn_from`` holds plus 0.5, over all
    their tokens plus 0.5 for each distinct one and for an unknown one; the score is the sum of
    log10 probabilities. ``n_known`` counts tokens that occur there. A null text has
    only its end.
    """
    spark = docs.sparkSession
    parts = kept(docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
                 .mapInArrow(_blocks(shard_count(spark)), _PARTS))
    answers = kept(parts.where(F.col("shard") != _TOTALS).groupBy("shard").applyInArrow(_answer, _PARTS))
    held = [np.frombuffer(r["a"], np.int64) for r in answers.where("block = -1").select("a").collect()]
    ends = docs.where(learn_from).count()
    kinds, total = int(sum(x[0] for x in held)) + (ends > 0), int(sum(x[1] for x in held)) + ends
    summed = (parts.where(F.col("shard") == _TOTALS).union(answers.where("block >= 0"))
              .groupBy("block").applyInArrow(_sum_up, "doc_id long, words long, known_words long, logs double"))
    tokens = F.col("words") + 1
    return summed.select("doc_id", tokens.alias("n_tokens"), (F.col("known_words") + int(ends > 0)).alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("logs") + float(np.log10(ends + 0.5)) - tokens * float(np.log10(total + 0.5 * (kinds + 1)))).alias("base_score"))


def _text_pieces(blocks: int, depth: int):
    """Deal out the tokens of all texts to blocks, long ones in pieces that repeat ``skip`` bytes of the piece before."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in pieces(batches, "text", SLICE):
            found = []
            for doc, learned, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "learned", "text"))):
                text = _tokens(text)
                found += [((doc or 0) + at, row, doc, learned, min(at, depth), text[max(at - depth, 0):at + PIECE]) for at in range(0, len(text), PIECE)]
                row += 1
            keys, rows, docs, learned, skip, texts = zip(*found)
            block = mix(np.array(keys, np.int64).view(np.uint64)) % np.uint64(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.astype(np.int64)), pa.array(rows, pa.int64()), pa.array(docs, pa.int64()), pa.array(learned, pa.bool_()),
                 pa.array(skip, pa.int32()), pa.array(texts, pa.binary())], ["block", "row", "doc_id", "learned", "skip", "text"])
    return deal


def _sequences(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per slice of pieces: each byte with those before it, and the piece it belongs to."""
    for batch in pieces(batches, "text", SLICE):
        data, offsets = flat_bytes(batch.column("text"))
        sizes, skip = np.diff(offsets), batch.column("skip").to_numpy()
        own = np.repeat(np.arange(len(sizes)), sizes)
        new = np.arange(len(data)) - offsets[own] >= skip[own]
        yield batch, byte_sequences(data, offsets, depth)[new], own[new]


def _folded(sent: pa.RecordBatch) -> pa.RecordBatch:
    planes = [_planes(np.frombuffer(x.as_buffer(), np.uint64)) for x in sent.column("gram")]
    return sent.set_column(sent.schema.get_field_index("gram"), "gram", pa.array(planes, pa.binary()))


def _unfolded(table: pa.Table) -> list[np.ndarray]:
    """The sequences of each row of :func:`_folded`."""
    return [_from_planes(x.as_buffer()) for x in table.column("gram")]


def _lessons(depth: int, shards: int):
    """How often each byte follows which others, added up within a task as far as memory allows."""
    def sent(held: list) -> pa.RecordBatch:
        gram, n = summed_counts(*(np.concatenate(x) for x in zip(*held)))
        order, bounds = by_shard(shard_key(gram), shards)
        return _folded(packed(shards, bounds, {"gram": (gram[order], None), "n": (n[order], None)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, gram, _ in _sequences(batches, depth):
            held.append(np.unique(gram, return_counts=True))
            size += len(held[-1][0])
            if size >= HELD_GRAMS:
                held = [summed_counts(*(np.concatenate(x) for x in zip(*held)))]
                size = 0
                if len(held[0][0]) >= HELD_GRAMS:
                    yield sent(held)
                    held = []
        if held:
            yield sent(held)
    return count


def _add_up(table: pa.Table) -> pa.Table:
    gram, n = summed_counts(np.concatenate(_unfolded(table)), unpacked(table, "n", np.int64))
    return pa.table({"shard": table.column("shard").slice(0, 1).cast(pa.int32()), "gram": pa.array([gram.tobytes()], pa.binary()), "n": pa.array([n.tobytes()], pa.binary())})


def _shard_trees(table: pa.Table | pa.RecordBatch, depth: int) -> tuple[Levels, tuple]:
    return weigh(*decisions(unpacked(table, "gram", np.uint64), unpacked(table, "n", np.int64)), None, depth, TOP + 1)


def _top_levels(lessons: DataFrame, depth: int) -> Levels:
    """The contexts of at most two bytes, weighed against all longer ones."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                keys, *rest = _shard_trees(batch.slice(k, 1), depth)[1]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, rest)], ["key", "zeros", "ones", "longer"])

    top = (lessons.mapInArrow(sums, "key long, zeros double, ones double, longer double")
           .groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("longer")).orderBy("key").toArrow())
    keys, *rest = (c.to_numpy() for c in top.columns)
    return weigh(keys.view(np.uint64), *rest, TOP, 0)[0]


def score_by_contexts(docs: DataFrame, learn_from: Column, depth: int = 5) -> DataFrame:
    """``doc_id``, ``score`` and ``bits_per_byte`` of every document under a context-tree weighting model.

    The model predicts the bytes of the same tokens, each word with a space behind it, from up to
    ``depth`` (3 to 6) bytes before. It learns from all bytes of the documents where
    ``learn_from`` holds and keeps every context that occurs there. Its trees stay in shards: blocks of documents ask
    the shards for the code lengths of their distinct byte sequences. ``score`` is the log10
    probability of the whole text. A null text has only its end; repeated rows are scored each.
    """
    spark = docs.sparkSession
    shards = shard_count(spark)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    texts = (docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
             .mapInArrow(_text_pieces(1 + size // BLOCK_BYTES, depth), "block long, row long, doc_id long, learned boolean, skip int, text binary"))
    lessons = kept(texts.where("learned").select("skip", "text").mapInArrow(_lessons(depth, shards), "shard int, gram binary, n binary")
                   .groupBy("shard").applyInArrow(_add_up, "shard int, gram binary, n binary"))
    top = spark.sparkContext.broadcast(_top_levels(lessons, depth))

    def ask(table: pa.Table) -> pa.Table:
        gram = np.unique(np.concatenate([np.unique(x) for _, x, _ in _sequences(table.to_batches(), depth)]))
        order, bounds = by_shard(shard_key(gram), shards)
        asked = pa.Table.from_batches([_folded(packed(shards, bounds, {"gram": (gram[order], None)}))])
        return asked.append_column("block", pa.array([table.column("block")[0].as_py()] * len(asked), pa.int64()))

    def answer(asked: pa.Table, learned: pa.Table) -> pa.Table:
        parts = _unfolded(asked)
        gram = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]))
        bits = code_lengths(gram, [*top.value, *_shard_trees(learned, depth)[0]]).astype(np.float32)
        told = [bits[np.searchsorted(gram, x)].tobytes() for x in parts]
        return pa.table({"block": asked.column("block"), "shard": asked.column("shard"), "bits": pa.array(told, pa.binary())})

    def sum_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        held = []
        for batch, found, own in _sequences(table.to_batches(), depth):
            kinds, which = np.unique(found, return_inverse=True)
            held.append((batch.select(["row", "doc_id"]), kinds, which.astype(np.int32), np.bincount(own, minlength=len(batch))))
        gram = np.unique(np.concatenate([x[1] for x in held]))
        bits = np.empty(len(gram), np.float32)
        bits[by_shard(shard_key(gram), shards)[0]] = unpacked(answers.sort_by("shard"), "bits", np.float32)
        parts = []
        for batch, kinds, which, sizes in held:  # every piece has a byte of its own
            sums = np.add.reduceat(bits[np.searchsorted(gram, kinds)][which], np.cumsum(sizes) - sizes, dtype=np.float64)
            parts.append(pa.table({"row": batch.column("row"), "doc_id": batch.column("doc_id"), "size": sizes, "bits": sums}))
        return pa.concat_tables(parts)

    asked = texts.groupBy("block").applyInArrow(ask, "shard int, gram binary, block long")
    answers = asked.groupBy("shard").cogroup(lessons.groupBy("shard")).applyInArrow(answer, "block long, shard int, bits binary")
    summed = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(sum_up, "row long, doc_id long, size long, bits double")
    return (summed.groupBy("row", "doc_id").agg(F.sum("size").alias("size"), F.sum("bits").alias("bits"))
            .select("doc_id", (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("size")).alias("bits_per_byte")))

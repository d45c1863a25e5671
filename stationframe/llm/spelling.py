"""Spelling variants: words of a corpus that differ by one letter, and the common form behind each.

One edit changes at most two letter counts by one each, so near words lie within a
squared distance of 2 as vectors of letter counts. Words are dealt into blocks by how many letters of
each of five classes they have; near words are in one block or in two that differ by one
letter or by one exchanged for another. The vectors of two blocks are multiplied as matrices,
and only pairs at most 2 apart are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.llm.components import kept

# Letters are a-z and the Latin-1 range from U+00C0 to U+00FF.
LETTERS = [*range(97, 123), *range(0xC0, 0x100)]
CLASSES = 5
# Letters in one tile, the part of a block that is compared at a time.
TILE_LETTERS = 10_000
# Distinct words a task counts before it sends them on.
HELD_WORDS = 500_000
HELD_LINKS = 100_000
_PLACE = np.zeros(256, np.int64)
_PLACE[LETTERS] = np.arange(len(LETTERS))


def word_counts(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: longest runs of letters, A-Z taken as a-z, of ``min_length`` letters and more."""
    run = re.compile(rf"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                if text.is_valid:
                    held.update(map(re.Match.group, run.finditer(text.as_py().lower().decode())))
                if len(held) > HELD_WORDS:
                    yield pa.record_batch({"word": list(held), "n": list(held.values())})
                    held = Counter()
        if held:
            yield pa.record_batch({"word": list(held), "n": list(held.values())})

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _block(word: str) -> Column:
    """How many letters of each class a word has."""
    classes = ["".join(chr(c) for c in LETTERS if c % CLASSES == k) for k in range(CLASSES)]
    return F.array(*[F.length(word) - F.length(F.translate(word, letters, "")) for letters in classes])


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _vectors(letters: np.ndarray) -> np.ndarray:
    at = np.arange(len(letters))[:, None] * len(LETTERS) + _PLACE[letters]
    return np.bincount(at.ravel(), minlength=len(letters) * len(LETTERS)).reshape(len(letters), -1).astype(np.float32)


def near_words(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words that are one edit apart. Words of ``a`` have one length, those of ``b`` the same or one less."""
    left, right = _letters(a), _letters(b)
    x, y = _vectors(left), _vectors(right)
    used = x.any(0) & y.any(0)
    # |x|^2 - 2xy + |y|^2 as one product.
    x = np.column_stack([-2 * x[:, used], (x * x).sum(1), np.ones(len(x), np.float32)])
    y = np.column_stack([y[:, used], np.ones(len(y), np.float32), (y * y).sum(1)])
    i, j = np.divmod(np.flatnonzero(x @ y.T <= 2), len(y))
    size = right.shape[1]
    if left.shape[1] == size:
        near = (left[i] != right[j]).sum(1) == 1
    else:
        front = np.logical_and.accumulate(left[i, :size] == right[j], axis=1).sum(1)
        back = np.logical_and.accumulate((left[i, 1:] == right[j])[:, ::-1], axis=1).sum(1)
        near = front + back >= size
    return i[near], j[near]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each pair of near words of two tiles, with the other word's count."""
    def told(held: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in zip(*held)], ["word", "near", "near_n"])

    for batch in batches:
        held, size = [], 0
        for words, others, same in zip(*batch.columns):
            a, b = words.values.flatten(), others.values.flatten()
            i, j = near_words(a[0].to_pylist(), b[0].to_pylist())
            if same.as_py():
                i, j = i[i < j], j[i < j]
            if len(i):
                (u, m), (v, n) = ([x.take(pa.array(at)) for x in tile] for tile, at in ((a, i), (b, j)))
                held += (u, v, n), (v, u, m)
                size += len(i)
            if size > HELD_LINKS:
                yield told(held)
                held, size = [], 0
        if held:
            yield told(held)


def near_pairs(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all ordered pairs of distinct words one edit apart."""
    blocks = words.withColumn("block", _block("word"))
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") * F.max(F.length("word")) / TILE_LETTERS).alias("tiles"))
    tiles = kept(blocks.join(sizes, "block").groupBy("block", F.pmod(F.xxhash64("word"), "tiles").alias("tile"))
                 .agg(F.collect_list(F.struct("word", "n")).alias("words")))
    # From each block to itself, to those with one letter more, and to one side of those with one letter exchanged.
    steps = [[0] * CLASSES, *([int(k == p) for k in range(CLASSES)] for p in range(CLASSES)),
             *([int(k == p) - int(k == q) for k in range(CLASSES)] for p in range(CLASSES) for q in range(p))]
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step")
    sent = tiles.select("*", step).select(
        F.zip_with("block", "step", lambda a, b: a + b).alias("block"), F.col("tile").alias("other_tile"), F.col("words").alias("others"),
        F.forall("step", lambda s: s == 0).alias("own"))
    pairs = tiles.join(sent, "block").where("not own or other_tile <= tile")
    return (pairs.select("words", "others", (F.col("own") & (F.col("tile") == F.col("other_tile"))).alias("same"))
            .mapInArrow(_links, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The common form behind each word of ``words`` (``word``, ``n``; no word twice).

    Two words are near if one inserted, deleted or replaced letter makes one the other. A word's ``form`` is the near
    word with the largest ``n``, the smallest in code-point order among equals, if that is at least ``ratio`` times the
    word's own; otherwise null. ``root`` is where the forms lead in the end, the word itself without any.
    ``n_near`` counts near words and ``form_n`` is the form's ``n``. Words are made of the letters a-z and those of Latin-1
    from U+00C0 on; null words do not count. An empty table gives an empty one.
    """
    words = kept(words.where("word is not null").select("word", "n"))
    best = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    found = words.join(best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")), "word", "left")
    common = F.col("near_n") >= ratio * F.col("n")
    found = kept(found.select("word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(common, F.col("near_n")).alias("form_n")))
    # Each form is ``ratio`` times as frequent, which bounds the way; every pass doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 0
    roots, steps = found.where("form is not null").select("word", F.col("form").alias("root")), 1
    while ratio**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, steps = kept(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))), 2 * steps
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Toxicity categories predicted by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.llm.components import kept
from stationframe.llm.text_hashing import flat_bytes, pieces, word_hashes

FEATURES = 2**19


def present_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct words and word beginnings of each text, in lower case, and their bounds.

    A word is a run of letters. Its first four and five bytes stand for all forms of a stem.
    """
    data, offsets = flat_bytes(texts)
    found = []
    for front in (0, 4, 5):
        words, first = word_hashes(data, offsets, letters=True, front=front)
        own = np.repeat(np.arange(len(texts)), np.diff(first))
        found.append(own * FEATURES + (words + np.uint64(front << 45) >> np.uint64(45)).astype(np.int64) % FEATURES)
    found = np.unique(np.concatenate(found))
    return (found % FEATURES).astype(np.int32), np.searchsorted(found, np.arange(len(texts) + 1) * FEATURES)


def _sums(weights: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the words' weights for each text."""
    return np.diff(np.append(0.0, np.cumsum(weights[words]))[bounds])


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit_linear(words: np.ndarray, bounds: np.ndarray, dense: np.ndarray, truth: np.ndarray, steps: int = 150,
               penalty: float = 4e-4, least: int = 5, telling: float = 5) -> np.ndarray:
    """Logistic regression on word presence and dense columns: weights of the columns, of a constant, then of the words.

    Only words of at least ``least`` texts weigh anything, and only if the share of positive texts
    among these lies ``telling`` standard deviations from the share among all. A
    penalty on the sum of weights leaves many of them at zero, too.
    """
    extra = np.column_stack([dense, np.ones(len(truth))])
    size, rate = extra.shape[1], truth.mean()
    texts = np.bincount(words, minlength=FEATURES)
    excess = np.bincount(words, np.repeat(truth - rate, np.diff(bounds)), FEATURES)
    common = (texts >= least) & (np.abs(excess) >= telling * np.sqrt(texts * rate * (1 - rate)))
    held = common[words]
    bounds = np.append(0, np.cumsum(held))[bounds]
    words = (np.cumsum(common) - 1)[words[held]]
    own = np.repeat(np.arange(len(truth)), np.diff(bounds))
    weights = np.zeros(size + int(common.sum()))
    weights[size - 1] = _odds(truth.mean())
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, steps + 1):
        off = (_chance(extra @ weights[:size] + _sums(weights[size:], words, bounds)) - truth) / len(truth)
        slope = np.concatenate([off @ extra, np.bincount(words, off[own], len(weights) - size)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = 0.2 * (1 - k / (steps + 1)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-5)
        weights -= pace * mean / (1 - 0.9**k)
        weights[size:] = np.sign(weights[size:]) * np.maximum(np.abs(weights[size:]) - pace[size:] * penalty, 0)
    out = np.zeros(size + FEATURES)
    out[:size] = weights[:size]
    out[size:][common] = weights[size:]
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words, at = present_words(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("truth"), pa.array([words[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
            ["doc_id", "truth", "words"])


def _teach(category: int, folds: int):
    """Fit one model on all folds but its own, and predict that one; model ``folds`` has none and learns from all."""
    def teach(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = table.column("model")[0].as_py()
        fold = table.column("fold").to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.int32) for x in table.column("words")]
        truth = np.array(table.column("truth").to_pylist(), float)[:, category]
        dense = _odds(np.array(table.column("earlier").to_pylist(), float).reshape(len(truth), -1))

        def taken(rows: np.ndarray) -> tuple:
            held = [found[k] for k in rows]
            return np.concatenate([np.zeros(0, np.int32), *held]), np.cumsum([0, *map(len, held)]), dense[rows]

        rows = np.flatnonzero(fold != model)
        if not len(rows):
            rows = np.arange(len(fold))
        weights = fit_linear(*taken(rows), truth[rows])
        own = np.flatnonzero(fold == model)
        words, bounds, extra = taken(own)
        size = dense.shape[1]
        said = _chance(extra @ weights[:size] + weights[size] + _sums(weights[size + 1:], words, bounds))
        ids = table.column("doc_id").to_numpy()[own]
        last = model == folds
        return pa.table({"doc_id": pa.array([*ids.tolist(), *[None] * last], pa.int64()), "said": pa.array([*said.tolist(), *[None] * last], pa.float64()),
                         "weights": pa.array([None] * len(own) + [weights.astype(np.float32).tobytes()] * last, pa.binary())})
    return teach


def predict_categories(docs: DataFrame, labels: DataFrame, categories: Sequence[str], learn_docs: int = 8_000,
                       folds: int = 3, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` with, for each category, its probability ``p_<category>`` and the flag ``<category>``.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a null category
    do not teach. About ``learn_docs`` labelled documents, chosen by a hash of ``doc_id``,
    are learned from. Categories are predicted in the given order. The model of each
    also sees the probabilities of all earlier ones: while it learns, those that models
    of the other ``folds`` gave, which are as uncertain as they will be later; when it
    predicts, those of the final models. A null text counts as empty. Without labels
    nothing is flagged and probabilities are null.
    """
    spark = docs.sparkSession
    usable = (labels.select("doc_id", F.array(*(F.col(c).cast("double") for c in categories)).alias("truth"))
              .where(~F.exists("truth", lambda x: x.isNull())).dropDuplicates(["doc_id"]))
    part = int(min(1.0, learn_docs / max(usable.count(), 1)) * 2**32)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < part)
    lessons = kept(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .mapInArrow(_describe, "doc_id long, truth array<double>, words binary")
                   .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(folds)).cast("int")))
    earlier = lessons.select("doc_id", F.array().cast("array<double>").alias("earlier"))
    models = []
    if lessons.isEmpty():
        return docs.select("doc_id", *(x for c in categories for x in (F.lit(None).cast("double").alias(f"p_{c}"), F.lit(False).alias(c))))
    for k in range(len(categories)):
        wanted = range(folds + 1) if k + 1 < len(categories) else [folds]
        taught = kept(lessons.join(earlier, "doc_id").withColumn("model", F.explode(F.array(*map(F.lit, wanted))))
                      .groupBy("model").applyInArrow(_teach(k, folds), "doc_id long, said double, weights binary"))
        models.append(np.frombuffer(taught.where("weights is not null").first()["weights"], np.float32))
        said = taught.where("doc_id is not null").select("doc_id", "said")
        earlier = earlier.join(said, "doc_id").select("doc_id", F.concat("earlier", F.array("said")).alias("earlier"))
    shared = spark.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, bounds = present_words(batch.column("text"))
            said = np.zeros((len(batch), 0))
            for weights in shared.value:
                size = said.shape[1]
                p = _chance(_odds(said) @ weights[:size] + weights[size] + _sums(weights[size + 1:].astype(float), words, bounds))
                said = np.column_stack([said, p])
            columns = [x for k in range(said.shape[1]) for x in (pa.array(said[:, k]), pa.array(said[:, k] >= threshold))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(x for c in categories for x in (f"p_{c}", c))])

    return docs.select("doc_id", "text").mapInArrow(predict, ", ".join(["doc_id long", *(f"`p_{c}` double, `{c}` boolean" for c in categories)]))

"""Language identification by prediction by partial matching (PPM)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.llm.context_trees import ContextTree, Scorer, count_contexts, partial_matching_bits
from stationframe.llm.text_hashing import pieces

NO_LANGUAGE = "und"


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


def identify_languages(docs: DataFrame, learn_from: Column, depth: int = 3, learn_docs: int = 4000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    Rows where ``learn_from`` holds and neither ``text`` nor ``lang`` is null teach
    one byte model per language: about ``learn_docs`` whole texts of each, chosen by
    a hash of ``doc_id``, or all if there are fewer. At most 255 languages. A text
    gets the language whose model needs the fewest bits for it, ties to the first
    in alphabetical order; ``score`` is that model's share of the probability
    (0 to 1). ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or no language could be learned. Only the text enters a prediction.
    """
    spark = docs.sparkSession
    known = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy("lang").limit(256).collect()}
    if len(counts) > 255:
        raise ValueError("more than 255 languages to learn")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not counts:
        return docs.select("doc_id", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = list(counts)
    chosen = F.lit(False)
    group = F.lit(0)
    for k, name in enumerate(names):
        own = F.col("lang") == name
        part = int(min(1.0, learn_docs / counts[name]) * 2**32)
        chosen = chosen | (own & (F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < part))
        group = F.when(own, k).otherwise(group)
    tree = ContextTree.build(count_contexts(known.where(chosen).select(group.alias("group"), "text"), depth, prepare=_lowered),
                             depth, len(names))
    model = spark.sparkContext.broadcast(vars(tree.scorer(partial_matching_bits(tree))))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(**model.value)
        for batch in pieces(batches, "text", 2_000_000):
            bits, _ = scorer.lengths(_lowered(batch.column("text")))
            best = bits.argmin(1)
            share = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[k] if ok else NO_LANGUAGE for k, ok in zip(best, lettered)], pa.string()),
                 pa.array(np.where(lettered, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return (docs.select("doc_id", "text", lettered.alias("lettered"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))

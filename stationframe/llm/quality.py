"""Quality filter: perplexity under an n-gram model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.llm.components import kept
from stationframe.llm.context_trees import context_counts, freeze_model, frozen_scorer, kneser_ney_bits
from stationframe.llm.text_hashing import pieces


def text_perplexity(docs: DataFrame, trusted: DataFrame, depth: int = 4) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``bits_per_byte`` of every document.

    The model is an interpolated modified Kneser-Ney model of bytes given the
    ``depth`` bytes before, counted over all texts of ``trusted``. An empty or null
    text has 0 bytes and null bits.
    """
    model = freeze_model(context_counts(trusted.select(F.lit(0).alias("group"), "text"), depth), depth, kneser_ney_bits)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = frozen_scorer(model, depth)
        for batch in pieces(batches, "text", 2_000_000):
            bits, size = scorer.lengths(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(bits[:, 0] / np.maximum(size, 1), mask=size == 0)],
                ["doc_id", "n_bytes", "bits_per_byte"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_bytes long, bits_per_byte double")


def judge_quality(docs: DataFrame, labels: DataFrame, learn_docs: int = 20_000, quantile: float = 0.998) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``bits_per_byte``, ``perplexity``, ``deviation`` and ``keep`` of every document.

    Trusted text is that of documents labelled ``quality`` 1. About ``learn_docs`` of
    them, at most half, chosen by a hash of ``doc_id``, teach the model. The others set each
    language's limit: a document stays while its code length per byte lies no further
    above the language's median than the ``quantile`` of the trusted documents does.
    The distance is scaled by the square root of the length, as short texts scatter
    more, and allows for the error of a median of little text. A language with too few trusted documents to tell
    that quantile takes the one of the distances in all languages, each from its own median. Documents of a
    language without any stay, with a null deviation; those whose language is null are held against
    all trusted ones. Empty and null texts do not stay; if nothing is trusted, all others do.
    """
    spark = docs.sparkSession
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    part = int(min(0.5, learn_docs / max(trusted.count(), 1)) * 2**32)
    teaches = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < part
    lessons = docs.join(F.broadcast(trusted.where(teaches)), "doc_id", "left_semi")
    scored = kept(docs.select("doc_id", "lang").join(text_perplexity(docs, lessons), "doc_id"))
    measured = scored.join(trusted.where(~teaches), "doc_id", "left_semi").where("n_bytes > 0")

    off = F.expr("(bits_per_byte - middle) * sqrt(n_bytes)")
    most = F.percentile_approx(off, quantile, 10_000).alias("most")
    middles = [F.percentile_approx("bits_per_byte", 0.5, 10_000).alias("middle"), F.count("*").alias("n"), F.sum("n_bytes").alias("bytes")]
    general = measured.crossJoin(F.broadcast(measured.agg(*middles).select("middle", "bytes"))).groupBy("middle", "bytes").agg(most)
    known = measured.where("lang is not null")
    apart = known.join(F.broadcast(known.groupBy("lang").agg(*middles)), "lang")
    pooled = apart.where("n > 1").agg(most).first()["most"]
    own = apart.groupBy("lang", "middle", "n", "bytes").agg(most).select(
        "lang", "middle", "bytes", F.when(F.col("n") * (1 - quantile) >= 1, F.col("most")).otherwise(F.lit(pooled).cast("double")).alias("most"))
    limits = own.union(general.select(F.lit(None).cast("string"), "middle", "bytes", "most")).withColumnRenamed("lang", "of")
    # The median of b bytes of text errs like a text of b / (pi / 2) bytes.
    deviation = off / F.sqrt(1 + np.pi / 2 * F.col("n_bytes") / F.col("bytes"))
    return (scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_bytes", "bits_per_byte", F.pow(2.0, "bits_per_byte").alias("perplexity"), deviation.alias("deviation"),
                    ((F.col("n_bytes") > 0) & F.coalesce(deviation <= F.col("most"), F.lit(True))).alias("keep")))

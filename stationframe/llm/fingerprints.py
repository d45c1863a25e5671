"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is the ascending array of the ``SIZE`` smallest distinct 64-bit hashes of
all runs of five words; a shorter text is one run, a text without words has none. Words
are parted by ASCII white space and compare without regard to case. Hashes spread
evenly, so the smallest ones are a fair sample of the set: from two fingerprints follow
resemblance, containment and the number of distinct shingles, exactly for sets of up to
``SIZE`` shingles and with a standard error of at most 0.045 (5 % of the count) beyond.
The fingerprint of joined parts follows from those of the parts alone.

Everything here is a built-in expression. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
WHITE = " \t\n\x0b\x0c\r"
# Shingles hashed at a time; bounds what a very long text holds beside its words.
BLOCK = 4096


def _none() -> Column:
    return F.array().cast("array<bigint>")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two parts together. Shingles that run across the cut are in neither part."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text."""
    def of_words(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE, F.lit(0))

        def add(held: Column, start: Column) -> Column:
            return merged(held, F.transform(F.sequence(start, F.least(start + BLOCK - 1, last)),
                                            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))
        return F.aggregate(F.sequence(F.lit(0), last, F.lit(BLOCK)), _none(), add)

    text = F.col(text) if isinstance(text, str) else text
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE))
    return _bound(plain, lambda t: F.when(t == "", _none()).otherwise(_bound(F.split(t, r"[\x20\x09-\x0D]+"), of_words)))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles behind a fingerprint."""
    reached = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / reached)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the two shingle sets, 0 to 1; two empty sets are alike."""
    return _bound(merged(a, b), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(
        F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; an empty a is contained in everything."""
    common = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """The fingerprint as base64 text of its big-endian hashes. Equal texts have equal ones."""
    encoded = F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
    return F.replace(encoded, F.lit("\r\n"), F.lit(""))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``n_shingles`` (estimated) of every row; repeated rows each give one."""
    return (docs.select("doc_id", fingerprint("text").alias("fingerprint"))
            .withColumn("n_shingles", distinct_shingles(F.col("fingerprint"))))


def merge_fingerprints(parts: DataFrame, keys: list[str], column: str = "fingerprint") -> DataFrame:
    """``keys`` and the fingerprint of each group's parts together; null keys form a group of their own.

    Every task passes on no more than ``SIZE`` hashes of a group, so a group may hold any share of the rows.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    least = Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())
    return (hashes.withColumn("_rank", F.row_number().over(least)).where(F.col("_rank") <= SIZE)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column)))

"""Corpus jobs over the stored tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.llm.language_id import identify_languages
from stationframe.llm.lm_scoring import score_by_contexts, score_by_frequency
from stationframe.llm.mixing import mix_sources
from stationframe.llm.near_duplicates import near_duplicates
from stationframe.llm.packing import pack_documents
from stationframe.llm.quality import judge_quality
from stationframe.llm.repeated_passages import remove_repeated_passages
from stationframe.llm.toxicity import predict_categories
from stationframe.llm.vector_dedup import near_duplicate_vectors
from stationframe.llm.vector_search import nearest_vectors

# One very large crawl beside many small curated sources.
BULK_SOURCE = "src0"
TARGET_WEIGHTS = {"domain": {"curated": 2.0, "bulk": 1.0}, "lang": {"en": 2.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def source_domain() -> Column:
    return F.when(F.col("source") == BULK_SOURCE, "bulk").otherwise("curated")


def ranks_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability and flag of low quality and, knowing that, of toxicity."""
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return predict_categories(_table(spark, folder, "documents"), labels, ["low_quality", "toxic"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its number of 5-word shingles and the first document of its group of near copies."""
    return near_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding how many others of its label are nearly equal, and the first of its group."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a word-frequency and a context-tree model; one fifth is held out."""
    docs, learned = _table(spark, folder, "documents"), _fold(5) != 1
    scores = score_by_frequency(docs, learned).join(score_by_contexts(docs, learned), "doc_id")
    return scores.select("doc_id", (~learned).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words lie in passages that occur earlier, and a digest of the others."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether its language's limit keeps it."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text alone; one fourth is held out from learning."""
    docs, learned = _table(spark, folder, "documents"), _fold(4) != 2
    found = identify_languages(docs, learned)
    return found.select("doc_id", (~learned).alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all words, chosen so that domains, languages and sources have their target weights."""
    return mix_sources(_table(spark, folder, "documents"), source_domain(), TARGET_WEIGHTS)

"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written before the next
starts, so a lost executor costs at most one stage. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationframe.llm.mixing import mix_sources
from stationframe.llm.near_duplicates import near_duplicates
from stationframe.llm.packing import pack_documents
from stationframe.llm.quality import judge_quality
from stationframe.llm.queries import TARGET_WEIGHTS, ranks_file, source_domain
from stationframe.llm.repeated_passages import remove_repeated_passages
from stationframe.session import run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    judged = judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(judged.where("keep").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing else left go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeated_passages(docs, keep=others).where("n_words = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A choice of documents, each at most once, in which domains and languages have their target weights."""
    chosen = mix_sources(docs, source_domain(), TARGET_WEIGHTS, share=0.8)
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return pack_documents(docs, ranks_file())


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written to the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

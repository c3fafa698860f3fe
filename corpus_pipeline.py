"""The corpus pipeline: from raw documents to token ids, one stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.decontaminate import find_contamination
from cardsentry.llm.lines import drop_repeated_lines
from cardsentry.llm.near_texts import keep_first
from cardsentry.llm.pieces import encode_documents
from cardsentry.llm.quality import keep_good
from cardsentry.session import input_path, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality, by a model learnt from the folder's labels."""
    return keep_good(docs, spark.read.parquet(input_path(sf_dir, "labels")))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line has; documents left with none go."""
    left = drop_repeated_lines(docs)
    left = left.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \t\r\n")) != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return keep_first(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    items = spark.read.parquet(input_path(sf_dir, "benchmark"))
    told = find_contamination(docs, items, keep=tuple(c for c in docs.columns if c != "doc_id"))
    return told.where(~F.col("contaminated")).select(docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each document into piece ids."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", benchmarks),
    ("SentencePiece encoding", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents, each stored before the next reads it."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Ready-made corpus jobs over a folder of ``<table>.parquet`` inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.decontaminate import find_contamination
from cardsentry.llm.lines import drop_repeated_lines
from cardsentry.llm.near_texts import near_duplicates
from cardsentry.llm.near_vectors import near_vectors
from cardsentry.llm.packing import pack_documents
from cardsentry.llm.personal import find_personal_data
from cardsentry.llm.pieces import encode_documents
from cardsentry.llm.quality import score_quality
from cardsentry.llm.secrets import find_secrets
from cardsentry.llm.shards import reshard
from cardsentry.session import input_path


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, see :func:`find_secrets`."""
    return find_secrets(spark.read.parquet(input_path(folder, "documents")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, see :func:`find_contamination`."""
    return find_contamination(spark.read.parquet(input_path(folder, "documents")),
                              spark.read.parquet(input_path(folder, "benchmark")))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without repeated lines, see :func:`drop_repeated_lines`."""
    docs = spark.read.parquet(input_path(folder, "documents"))
    return drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept by source, written anew as 40 even shards, see :func:`reshard`."""
    return reshard(spark.read.parquet(input_path(folder, "documents")), "source", 40)


def vector_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, see :func:`near_vectors`."""
    return near_vectors(spark.read.parquet(input_path(folder, "embeddings")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, see :func:`score_quality`."""
    return score_quality(spark.read.parquet(input_path(folder, "documents")),
                         spark.read.parquet(input_path(folder, "labels")))


def text_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents, see :func:`near_duplicates`."""
    return near_duplicates(spark.read.parquet(input_path(folder, "documents")))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, see :func:`encode_documents`."""
    return encode_documents(spark.read.parquet(input_path(folder, "documents")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, see :func:`find_personal_data`."""
    return find_personal_data(spark.read.parquet(input_path(folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, see :func:`pack_documents`."""
    pieces = pack_documents(spark.read.parquet(input_path(folder, "documents")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

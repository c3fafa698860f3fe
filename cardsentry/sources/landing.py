"""Discovery of complete daily batches in a landing folder.

A day is complete when its three files (transactions, terminal workbook, passport
blacklist workbook) are all present and non-empty under exactly these names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.cleaning import token_date

# File names of a day's delivery; the token is eight ASCII digits, DDMMYYYY.
FILE_KINDS = {
    "transactions": r"^transactions_([0-9]{8})\.txt\z",
    "terminals": r"^terminals_([0-9]{8})\.xlsx\z",
    "blacklist": r"^passport_blacklist_([0-9]{8})\.xlsx\z",
}


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List a real landing folder as ``(file_name, size_bytes, modified_at)``.

    Uses the binary-file source for its listing only; file contents are pruned away
    and never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "false")
             .load(folder))
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def name_parts(name: Column) -> tuple[Column, Column]:
    """Kind and token of a day file's name; both NULL for any other name."""
    kind = F.coalesce(*(F.when(name.rlike(pattern), F.lit(k)) for k, pattern in FILE_KINDS.items()))
    token = F.coalesce(*(F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))
                         for pattern in FILE_KINDS.values()))
    return kind, token


def classify_files(listing: DataFrame) -> DataFrame:
    """Non-empty files that belong to a daily delivery: ``kind``, ``file_token``."""
    kind, token = name_parts(F.col("file_name"))
    return (listing.where(F.col("size_bytes") > 0)
            .select("file_name", "modified_at", kind.alias("kind"), token.alias("file_token"))
            .where(F.col("kind").isNotNull()))


def complete_batches(listing: DataFrame) -> DataFrame:
    """Tokens with all three files, their calendar date and file names, by date."""
    files = classify_files(listing)

    def name_of(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("file_name")))

    per = (files.groupBy("file_token")
           .agg(F.count_distinct("kind").alias("_kinds"),
                name_of("transactions").alias("transactions_file"),
                name_of("terminals").alias("terminals_file"),
                name_of("blacklist").alias("blacklist_file"),
                F.max("modified_at").alias("ready_at")))
    return (per.where(F.col("_kinds") == len(FILE_KINDS))
            .select("file_token", token_date("file_token").alias("batch_date"),
                    "transactions_file", "terminals_file", "blacklist_file", "ready_at")
            .orderBy("batch_date"))


def pending_batches(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Complete tokens not yet marked SUCCESS, with the time they became complete."""
    done = ledger.where(F.col("status") == "SUCCESS").select("file_token")
    return (complete_batches(listing).join(done, "file_token", "left_anti")
            .select("file_token", "batch_date", F.col("ready_at").cast("timestamp_ntz"))
            .orderBy("batch_date"))

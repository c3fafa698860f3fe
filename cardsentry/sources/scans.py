"""Typed staging rows from the raw daily files.

Each scan cleans only what the load cleans and drops nothing, so every later count
can be traced back to file lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.cleaning import (parse_amount, parse_file_time, strip_to_null)

# Header names of the transaction file and the staging names they load into.
TRANSACTION_FILE_COLUMNS = ("transaction_id", "transaction_date", "amount", "card_num",
                            "oper_type", "oper_result", "terminal")
TERMINAL_FILE_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_FILE_COLUMNS = ("date", "passport")


def scan_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transaction file lines → staging rows.

    Columns are taken by header name. The time must be exactly
    ``yyyy-MM-dd HH:mm:ss`` (anything else is NULL), the amount's decimal comma
    becomes a point (text that still does not parse fails the job), and only
    ``card_num`` and ``terminal`` are stripped, blanks becoming NULL. Columns named in
    ``keep`` pass through.
    """
    return raw.select(
        F.col("transaction_id").alias("trans_id"),
        parse_file_time("transaction_date").alias("trans_date"),
        parse_amount("amount").alias("amt"),
        strip_to_null("card_num").alias("card_num"),
        F.col("oper_type"),
        F.col("oper_result"),
        strip_to_null("terminal").alias("terminal"),
        F.col("file_token"),
        *keep,
    )


def scan_terminals(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Terminal workbook rows → staging rows, every cell stripped, blanks as NULL."""
    return raw.select(
        *[strip_to_null(c).alias(c) for c in TERMINAL_FILE_COLUMNS],
        F.col("file_token"),
        *keep,
    )


def scan_blacklist(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Blacklist workbook rows → staging rows: stripped passport, listing date."""
    date_col = "entry_date" if "entry_date" in raw.columns else "date"
    return raw.select(
        strip_to_null("passport").alias("passport_num"),
        F.col(date_col).cast("date").alias("entry_dt"),
        F.col("file_token"),
        *keep,
    )


def load_summary(transactions: DataFrame, terminals: DataFrame,
                 blacklist: DataFrame) -> DataFrame:
    """Rows read from each day's three files, before anything is dropped.

    Each input is counted with a partial aggregation on ``file_token`` and the three
    small results are joined, so the files are never unioned row by row.
    """
    def per_token(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("file_token").agg(F.count(F.lit(1)).alias(name))

    joined = (per_token(transactions, "tx")
              .join(per_token(terminals, "terminals"), "file_token", "full")
              .join(per_token(blacklist, "passport_blacklist"), "file_token", "full"))
    return joined.select(
        "file_token",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("tx", "terminals", "passport_blacklist")],
    )

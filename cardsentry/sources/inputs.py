"""The raw inputs of the load, as Spark tables.

A bank delivers three files per day (transactions, terminals, passport blacklist) and
keeps three mutable source tables (clients, accounts, cards). Here each of them is a
table of raw rows: file lines carry the token of the file they came from, and source
tables hold one row per row version with its create and update dates. ``landing``
lists the landing folder and ``cases`` holds fraud investigations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsentry.session import input_path

INPUT_TABLES = {
    "transactions": "card_transactions",
    "terminals": "terminal_snapshots",
    "blacklist": "blacklist_entries",
    "clients": "src_clients",
    "accounts": "src_accounts",
    "cards": "src_cards",
    "landing": "landing_files",
    "cases": "fraud_cases",
}


@dataclass(frozen=True)
class RawInputs:
    """Lazily read raw input tables. Nothing is scanned until a job runs."""

    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    landing: DataFrame | None = None
    cases: DataFrame | None = None

    def source(self, name: str) -> DataFrame:
        """One of the three source tables by its short name."""
        return {"clients": self.clients, "accounts": self.accounts, "cards": self.cards}[name]


def read_inputs(spark: SparkSession, folder: str) -> RawInputs:
    """Open the input tables stored as ``<folder>/<table>.parquet``."""
    frames = {attr: spark.read.parquet(input_path(folder, table))
              for attr, table in INPUT_TABLES.items()}
    return RawInputs(**frames)

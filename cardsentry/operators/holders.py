"""Each card's history of account, contract end, holder, passport and phone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.sources.snapshots import version_intervals

HOLDER_VALUES = ["account_num", "contract_end", "client_id", "passport_num", "passport_valid_to", "phone"]


def _meet(since: Column, until: Column, other_since: Column, other_until: Column) -> Column:
    """Whether two periods share a day; ``until`` is exclusive, NULL means without end."""
    return (F.coalesce(since < other_until, F.lit(True)) & F.coalesce(other_since < until, F.lit(True)))


def _follow(pieces: DataFrame, versions: DataFrame, key: str, values: dict[str, str]) -> DataFrame:
    """Cut ``pieces`` where the row that ``key`` names changes, and add its ``values``.

    Before a key's first version its values are NULL, as they are where no such key exists.
    """
    first = (versions.groupBy("key").agg(F.min(F.struct(F.col("since").isNotNull().alias("dated"), "since")).alias("f"))
             .where("f.dated").select("key", F.lit(None).cast("date").alias("since"), F.col("f.since").alias("until")))
    rows = (versions.select("key", "since", "until", *(F.col(old).alias(new) for old, new in values.items()))
            .unionByName(first, allowMissingColumns=True)
            .withColumnsRenamed({"since": "other_since", "until": "other_until"}))
    on = (F.col(key) == F.col("key")) & _meet(F.col("since"), F.col("until"), F.col("other_since"), F.col("other_until"))
    since = F.greatest("since", "other_since")
    until = F.least("until", "other_until")
    kept = [c for c in pieces.columns if c not in ("since", "until")]
    return pieces.join(rows, on, "left").select(*kept, since.alias("since"), until.alias("until"), *values.values())


def card_holder_history(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per card and longest run of days on which its six values stay the same.

    The arguments hold all row versions. ``valid_from`` is NULL for a run without a beginning
    (undated rows), ``valid_to`` is the run's last day and NULL for the card's last run. Text
    is compared and returned as it is.
    """
    pieces = version_intervals(cards, "cards").select(
        F.col("key").alias("card_num"), "since", "until", F.col("account").alias("account_num"))
    pieces = _follow(pieces, version_intervals(accounts, "accounts"), "account_num",
                     {"valid_to": "contract_end", "client": "client_id"})
    pieces = _follow(pieces, version_intervals(clients, "clients"), "client_id",
                     {c: c for c in HOLDER_VALUES[3:]})
    card = Window.partitionBy("card_num").orderBy(F.asc_nulls_first("since"))
    told = F.struct(*HOLDER_VALUES)
    runs = (pieces.withColumn("same", told.eqNullSafe(F.lag(told).over(card)))
            .where(~F.col("same")))
    return runs.select("card_num", F.col("since").alias("valid_from"),
                       F.date_sub(F.lead("since").over(card), 1).alias("valid_to"), *HOLDER_VALUES)

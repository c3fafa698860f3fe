"""Judging old transactions by the data of their own day.

The report judges every transaction by today's client, account, card and terminal rows.
Here the same rules also run on the rows that were valid on the transaction's date, which
shows the events that exist, or are missing, only in hindsight.

Row versions become date ranges, and the three client-side tables are joined into one
history per card before any fact is touched. Facts then meet it by card and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.cleaning import token_date
from cardsentry.operators import fraud
from cardsentry.plans.state import WarehouseState
from cardsentry.session import stored
from cardsentry.sources.inputs import RawInputs
from cardsentry.sources.scans import scan_terminals
from cardsentry.sources.snapshots import SOURCE_LAYOUT

ALWAYS, FOREVER = "0001-01-01", "9999-12-31"


def date_ranges(versions: DataFrame, key: str) -> DataFrame:
    """``since`` and ``until`` (exclusive) of each version; a key's first one holds from ever.

    ``versions`` has one row per key and ``since``; an undated version comes first.
    """
    w = Window.partitionBy(key).orderBy(F.col("since").asc_nulls_first())
    return (versions.withColumn("until", F.coalesce(F.lead("since").over(w), F.lit(FOREVER).cast("date")))
            .withColumn("since", F.when(F.row_number().over(w) == 1, F.lit(ALWAYS).cast("date"))
                        .otherwise(F.col("since"))))


def source_ranges(versions: DataFrame, source: str) -> DataFrame:
    """Every version of a source table with the dates on which its snapshot shows it."""
    key, columns, _ = SOURCE_LAYOUT[source]
    picked = (versions.groupBy(key, F.coalesce("update_dt", "create_dt").alias("since"))
              .agg(F.max(F.struct(*(c for c in columns if c != key))).alias("_v")))
    return date_ranges(picked.select(key, "since", "_v.*").drop("create_dt", "update_dt"), key)


def terminal_ranges(scanned: DataFrame) -> DataFrame:
    """``(terminal, terminal_city)`` with the dates between two changes of the city."""
    daily = (scanned.where(F.col("terminal_id").isNotNull())
             .groupBy(F.col("terminal_id").alias("terminal"), token_date("file_token").alias("since"))
             .agg(F.max(F.struct("terminal_type", "terminal_city", "terminal_address")).alias("_v"))
             .select("terminal", "since", "_v.terminal_city"))
    w = Window.partitionBy("terminal").orderBy("since")
    moves = daily.withColumn("_before", F.lag(F.struct("terminal_city")).over(w))
    moved = F.col("_before").isNull() | ~F.col("_before.terminal_city").eqNullSafe(F.col("terminal_city"))
    return date_ranges(moves.where(moved).drop("_before"), "terminal")


def _overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two histories on ``key`` where their dates overlap."""
    right = right.withColumnsRenamed({"since": "_since", "until": "_until"})
    return (left.join(right, key)
            .where((F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until")))
            .withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
            .drop("_since", "_until"))


def card_history(inputs: RawInputs, blacklist: DataFrame) -> DataFrame:
    """Card profiles (see :func:`fraud.card_profiles`) with the dates on which they held."""
    cards = source_ranges(inputs.cards, "cards")
    accounts = source_ranges(inputs.accounts, "accounts").withColumnRenamed("client", "client_id")
    clients = source_ranges(inputs.clients, "clients")
    listed = blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("listed_from"))
    return (_overlap(_overlap(cards, accounts, "account"), clients, "client_id")
            .join(listed, "passport_num", "left")
            .select("card_num", "since", "until", "valid_to", "passport_num", "passport_valid_to",
                    F.concat_ws(" ", "last_name", "first_name", "patronymic").alias("fio"),
                    "phone", "listed_from"))


def hindsight_events(inputs: RawInputs, state: WarehouseState,
                     policy: fraud.SkewPolicy = fraud.DEFAULT_SKEW) -> DataFrame:
    """Events that only one of the two judgements raises, with the ``side`` that does.

    ``hindsight``: raised only by today's rows; ``missed``: only by the rows of the day.
    A transaction whose card had no account or client on its day is absent from that
    day's judgement.
    """
    profiles = state.profiles()
    facts = stored(state.facts.where(F.col("trans_date").isNotNull())
                   .join(profiles.select("card_num"), "card_num", "left_semi"), "judged-facts")
    widths = fraud.bucket_widths(facts, policy)
    facts = fraud.sequenced(facts, policy, widths)
    now = fraud.enrich(facts, fraud.per_slot(profiles, widths), state.terminals)

    day = F.to_date("trans_date")
    held = (day >= F.col("since")) & (day < F.col("until"))
    then = (facts.join(terminal_ranges(scan_terminals(inputs.terminals)), "terminal").where(held).drop("since", "until")
            .join(fraud.per_slot(card_history(inputs, state.blacklist), widths), ["card_num", "seq_slot"]).where(held)
            .drop("since", "until"))

    def events(rows: DataFrame, side: str) -> DataFrame:
        return (fraud.judge(rows, policy)
                .select("trans_id", F.explode(fraud.event_labels()).alias("event_type"),
                        F.col("trans_date").alias("event_dt"), "card_num", F.lit(side).alias("side")))

    return (events(now, "hindsight").unionByName(events(then, "missed"))
            .groupBy("trans_id", "event_type")
            .agg(F.first("event_dt").alias("event_dt"), F.first("card_num").alias("card_num"),
                 F.first("side").alias("side"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 1).drop("_n"))

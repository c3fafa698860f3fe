"""Warehouse states built straight from the raw inputs.

A *one-shot* state is what a single load of everything up to a cut-off would hold:
source snapshots at the cut-off day, the latest workbook row of every terminal, every
blacklist pair, and one fact per transaction id (first delivery wins) among the lines
whose card and terminal are known. The rule queries and the analytics run on it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.cleaning import token_date
from cardsentry.operators import fraud
from cardsentry.operators.merge import first_per_key
from cardsentry.session import stored
from cardsentry.sources.inputs import RawInputs
from cardsentry.sources.scans import scan_blacklist, scan_terminals, scan_transactions
from cardsentry.sources.snapshots import source_snapshot

SPAN_START = dt.date(2024, 2, 15)
SPAN_END = dt.date(2024, 3, 15)
# Content columns that decide which delivery of a transaction id is kept.
FACT_ORDER = ["trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]
FACT_COLUMNS = ["trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result",
                "terminal"]


@dataclass(frozen=True)
class WarehouseState:
    """Dimensions and facts of one warehouse state, as lazy DataFrames."""

    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    facts: DataFrame
    # Card numbers and times spread like the facts but cheaper to read, used to split
    # busy cards; defaults to the facts themselves.
    card_times: DataFrame | None = None

    def sequenced(self, policy: fraud.SkewPolicy = fraud.DEFAULT_SKEW) -> DataFrame:
        """Enriched facts with their place in their card's sequence."""
        widths = fraud.bucket_widths(self.card_times if self.card_times is not None else self.facts, policy)
        return fraud.enrich(fraud.sequenced(self.facts, policy, widths), fraud.per_slot(self.profiles(), widths), self.terminals)

    def judged(self, policy: fraud.SkewPolicy = fraud.DEFAULT_SKEW, untimed: bool = False) -> DataFrame:
        """Enriched facts with the four rule flags (see :func:`fraud.judge`)."""
        return fraud.judge(self.sequenced(policy), policy, untimed)

    def events(self, rules: list[str] | None = None,
               policy: fraud.SkewPolicy = fraud.DEFAULT_SKEW) -> DataFrame:
        """Rule events ``(event_dt, passport, fio, phone, event_type)``."""
        return fraud.rule_events(self.judged(policy), rules)

    def profiles(self) -> DataFrame:
        """Card profiles including the earliest blacklist date of the passport."""
        return fraud.card_profiles(self.cards, self.accounts, self.clients, self.blacklist)

    def enriched(self, with_listing: bool = True) -> DataFrame:
        """Enriched facts; ``listed_from`` is kept when ``with_listing``."""
        prof = self.profiles()
        if not with_listing:
            prof = prof.drop("listed_from")
        return fraud.enrich(self.facts, prof, self.terminals)


def first_delivery(rows: DataFrame, key: str = "trans_id",
                   order: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: earliest token by date, then by content.

    ``rows`` are scanned transaction lines with ``file_token``. Ids are nearly
    unique, so a single sort per id is cheaper than a combining
    aggregate, and no id is hot enough to skew a partition.
    """
    order = order or FACT_ORDER
    return first_per_key(rows.withColumn("_token_dt", token_date("file_token")), key,
                         ["_token_dt", *order]).drop("_token_dt")


def latest_terminals(scanned_terminals: DataFrame) -> DataFrame:
    """Per stripped terminal id, its row from the latest token by date."""
    cols = ["terminal_type", "terminal_city", "terminal_address"]
    picked = (scanned_terminals.where(F.col("terminal_id").isNotNull())
              .groupBy("terminal_id")
              .agg(F.max(F.struct(token_date("file_token").alias("d"),
                                  *[F.col(c) for c in cols])).alias("_m")))
    return picked.select("terminal_id", *[F.col(f"_m.{c}").alias(c) for c in cols])


def distinct_blacklist(scanned_blacklist: DataFrame) -> DataFrame:
    """Every distinct ``(passport_num, entry_dt)`` pair."""
    return scanned_blacklist.select("passport_num", "entry_dt").distinct()


def known_lines(lines: DataFrame, cards: DataFrame, terminals: DataFrame) -> DataFrame:
    """Scanned lines whose card is a card key (exactly) and whose terminal is known."""
    return (lines
            .join(cards.select("card_num").distinct(), "card_num", "left_semi")
            .join(terminals.select(F.col("terminal_id").alias("terminal")).distinct(),
                  "terminal", "left_semi"))


def one_shot_state(inputs: RawInputs, day: dt.date = SPAN_END,
                   last_token_day: dt.date | None = None) -> WarehouseState:
    """The warehouse a single load would hold.

    Sources are snapshots at the end of ``day``; workbooks and transaction files are
    those whose token date is on or before ``last_token_day`` (all when None).
    """
    tx = scan_transactions(inputs.transactions)
    terms = scan_terminals(inputs.terminals)
    black = scan_blacklist(inputs.blacklist)
    if last_token_day is not None:
        cut = F.lit(last_token_day)
        tx = tx.where(token_date("file_token") <= cut)
        terms = terms.where(token_date("file_token") <= cut)
        black = black.where(token_date("file_token") <= cut)

    clients = source_snapshot(inputs.clients, "clients", day)
    accounts = source_snapshot(inputs.accounts, "accounts", day)
    cards = source_snapshot(inputs.cards, "cards", day)
    terminals = latest_terminals(terms)
    blacklist = distinct_blacklist(black)
    facts = first_delivery(known_lines(tx, cards, terminals)).select(*FACT_COLUMNS)
    return WarehouseState(clients, accounts, cards, terminals, blacklist, facts,
                          card_times=tx.select("card_num", "trans_date"))


def states_around(inputs: RawInputs, cut: dt.date) -> tuple[WarehouseState, WarehouseState, DataFrame]:
    """The one-shot states up to ``cut`` and over everything, and the facts new in the second.

    Both states choose among the same lines, and a card or terminal known by ``cut`` stays
    known. So one pass over the lines picks the facts of both, and they are stored once.
    """
    prev, new = one_shot_state(inputs, day=cut, last_token_day=cut), one_shot_state(inputs)

    def known(now: DataFrame, before: DataFrame, key: str, column: str) -> DataFrame:
        return (now.select(F.col(key).alias(column)).distinct()
                .join(before.select(F.col(key).alias(column), F.lit(True).alias(f"_old_{column}")).distinct(),
                      column, "left"))

    lines = (scan_transactions(inputs.transactions).where(F.col("trans_id").isNotNull())
             .join(known(new.cards, prev.cards, "card_num", "card_num").hint("shuffle_hash"), "card_num")
             .join(known(new.terminals, prev.terminals, "terminal_id", "terminal"), "terminal")
             .withColumn("_token_dt", token_date("file_token")))
    early = ((F.col("_token_dt") <= F.lit(cut)) & F.col("_old_card_num").isNotNull()
             & F.col("_old_terminal").isNotNull())
    order = Window.partitionBy("trans_id").orderBy(*[F.col(c).asc_nulls_last() for c in ["_token_dt", *FACT_ORDER]])
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (lines.select("_token_dt", *FACT_COLUMNS, early.alias("_early"))
              .withColumn("now", F.row_number().over(order) == 1)
              .withColumn("before", F.col("_early") & (F.count(F.when(F.col("_early"), 1)).over(upto) == 1)))
    facts = stored(picked.where("now or before").select(*FACT_COLUMNS, "now", "before"), "facts-around")

    def holding(state: WarehouseState, which: str) -> WarehouseState:
        return replace(state, facts=facts.where(which).select(*FACT_COLUMNS), card_times=None)

    return holding(prev, "before"), holding(new, "now"), facts.where("now and not before").select(*FACT_COLUMNS)


def deduplicated_transactions(inputs: RawInputs) -> DataFrame:
    """Scanned transactions, one per non-NULL id, first delivery winning.

    This is the transaction set of the activity and sketch reports; unlike the
    facts it keeps unknown cards and terminals.
    """
    return first_delivery(scan_transactions(inputs.transactions))

"""Re-judging only what changed between two warehouse states.

Every rule looks at one card's own history and the report only grows, so the new
events after a change can only come from cards touched by it: cards with a new fact,
a changed card, account or client row, a newly listed passport, or any fact at a
changed terminal. Re-judging the whole history of those cards, and of the other cards
sharing their passports (whose events share report keys), gives exactly the events a
full recomputation would add.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators import fraud
from cardsentry.plans.state import FACT_COLUMNS, WarehouseState
from cardsentry.plans.warehouse import card_part
from cardsentry.session import stored

REASONS = ("new_fact", "card_changed", "account_changed", "client_changed", "blacklist",
           "terminal_changed")


def rows_not_in(new: DataFrame, old: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``new`` without an equal row in ``old`` (NULL-safe on ``columns``).

    The join is on ``key`` equality, so each side is shuffled once by key.
    """
    cond = [new[key] == old[key]] + [new[c].eqNullSafe(old[c]) for c in columns if c != key]
    return new.join(old, cond, "left_anti")


def affected_cards(prev: WarehouseState, new: WarehouseState, new_facts: DataFrame | None = None) -> DataFrame:
    """``(card_num, reason)`` for cards of ``new`` whose rule results may change.

    ``new_facts`` are the facts of ``new`` that ``prev`` lacks; they are worked out if not given.
    """
    cards = new.cards.select("card_num", "account_num")
    accounts = new.accounts.select("account_num", F.col("client").alias("client_id"))
    clients = new.clients

    def via_accounts(account_nums: DataFrame, reason: str) -> DataFrame:
        return (cards.join(account_nums.distinct(), "account_num", "left_semi")
                .select("card_num", F.lit(reason).alias("reason")))

    def via_clients(client_ids: DataFrame, reason: str) -> DataFrame:
        accs = accounts.join(client_ids.distinct(), "client_id", "left_semi").select("account_num")
        return via_accounts(accs, reason)

    if new_facts is None:
        new_facts = rows_not_in(new.facts.select(*FACT_COLUMNS), prev.facts.select(*FACT_COLUMNS),
                                "trans_id", FACT_COLUMNS)
    by_fact = new_facts.select("card_num", F.lit("new_fact").alias("reason"))

    card_cols = ["card_num", "account_num"]
    by_card = rows_not_in(new.cards.select(*card_cols), prev.cards.select(*card_cols),
                          "card_num", card_cols).select("card_num", F.lit("card_changed").alias("reason"))

    acc_cols = ["account_num", "valid_to", "client"]
    changed_acc = rows_not_in(new.accounts.select(*acc_cols), prev.accounts.select(*acc_cols),
                              "account_num", acc_cols).select("account_num")
    by_account = via_accounts(changed_acc, "account_changed")

    cli_cols = new.clients.columns
    changed_cli = rows_not_in(new.clients, prev.clients.select(*cli_cols), "client_id",
                              cli_cols).select("client_id")
    by_client = via_clients(changed_cli, "client_changed")

    bl_cols = ["passport_num", "entry_dt"]
    new_pairs = new.blacklist.select(*bl_cols).join(prev.blacklist.select(*bl_cols), bl_cols,
                                                    "left_anti")
    listed_clients = (clients.join(new_pairs.select("passport_num").distinct(), "passport_num",
                                   "left_semi").select("client_id"))
    by_blacklist = via_clients(listed_clients, "blacklist")

    term_cols = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
    changed_terms = rows_not_in(new.terminals.select(*term_cols),
                                prev.terminals.select(*term_cols), "terminal_id", term_cols)
    by_terminal = (new.facts.select("card_num", "terminal")
                   .join(changed_terms.select(F.col("terminal_id").alias("terminal")).distinct(),
                         "terminal", "left_semi")
                   .select("card_num", F.lit("terminal_changed").alias("reason")))

    parts = [by_fact, by_card, by_account, by_client, by_blacklist, by_terminal]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.join(new.cards.select("card_num"), "card_num", "left_semi").distinct()


def judged_for(state: WarehouseState, passports: DataFrame) -> WarehouseState:
    """The same state with only the cards whose client holds one of ``passports``.

    ``passports`` has distinct ``passport_num``, compared NULL-safe. Facts of other cards stay,
    but without a card they have no profile, so no rule judges them.
    """
    prof = fraud.card_profiles(state.cards, state.accounts, state.clients)
    wanted = passports.select(F.col("passport_num").alias("_p"))
    held = stored(prof.join(wanted, prof["passport_num"].eqNullSafe(wanted["_p"]), "left_semi")
                  .select("card_num"), "held-cards")
    return replace(state, cards=state.cards.join(held, "card_num", "left_semi"))


def new_report_rows(prev: WarehouseState, new: WarehouseState, report_dt,
                    skew: fraud.SkewPolicy = fraud.DEFAULT_SKEW,
                    affected: DataFrame | None = None) -> DataFrame:
    """Report rows the new state adds, re-judging only affected cards.

    ``prev``'s report keys are recomputed only for cards holding the passports in
    question, standing in for a stored report. The passports and both sets of cards are
    stored, so that neither judging repeats the search for what changed.
    """
    if affected is None:
        affected = affected_cards(prev, new)
    new_prof = fraud.card_profiles(new.cards, new.accounts, new.clients)
    passports = stored(new_prof.join(affected.select("card_num").distinct(), "card_num", "left_semi")
                       .select("passport_num").distinct(), "affected-passports")
    prev_keys = stored(judged_for(prev, passports).events(policy=skew)
                       .select("event_dt", "passport", "event_type").distinct(), "previous-keys")
    return fraud.append_events(prev_keys, judged_for(new, passports).events(policy=skew), report_dt)


def hour_of(col: str = "trans_date") -> F.Column:
    """Whole hours since 1970-01-01 of a TIMESTAMP_NTZ column."""
    c = F.col(col)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 24 + F.hour(c)


def reached_hours(touched: DataFrame, *per: str) -> DataFrame:
    """``(card_num, hour, target)``: the hours to judge again after ``touched`` rows changed.

    A row can change the flags only of rows within the next hour (no rule looks back
    further), so its hour and the next are *targets*; judging them also needs the hour
    before, whose own flags stay as they are. Rows that differ in a column of ``per`` count apart.
    """
    near = F.explode(F.array(*(F.struct((hour_of() + F.lit(k)).alias("hour"), F.lit(k >= 0).alias("target"))
                               for k in (-1, 0, 1))))
    return (touched.where(F.col("trans_date").isNotNull()).select(*per, "card_num", near.alias("_h"))
            .groupBy(*per, "card_num", F.col("_h.hour").alias("hour")).agg(F.max("_h.target").alias("target")))


def changed_keys(now: DataFrame, before: DataFrame, key: str, columns: list[str], load_ts) -> DataFrame:
    """Keys that a type-1 merge at ``load_ts`` gave another value in one of ``columns``."""
    fresh = now.where(F.col("update_dt") == F.lit(load_ts).cast("timestamp_ntz")).select(
        key, *(F.col(c).alias(f"_{c}") for c in columns))
    differs = reduce(Column.__or__, (~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
    return before.join(fresh, key).where(differs).select(key)


def on_days(days: list) -> Column:
    """A condition on the partition column ``trans_day``; None stands for unknown times."""
    known = F.col("trans_day").isin([d for d in days if d is not None])
    return known | F.col("trans_day").isNull() if None in days else known


# What the rules read of each client-side row, and so what can change old events. Events keep
# the name and phone they were first reported with.
JUDGED_COLUMNS = {"cards": ("card_num", ["account_num"]), "accounts": ("account_num", ["valid_to", "client"]),
                  "clients": ("client_id", ["passport_num", "passport_valid_to"])}


def load_events(state: WarehouseState, before: dict[str, DataFrame], history: Callable[[Column], DataFrame],
                terminal_days: DataFrame, new_facts: DataFrame, new_pairs: DataFrame, load_ts,
                profiles: DataFrame, skew: fraud.SkewPolicy = fraud.DEFAULT_SKEW,
                materialize: Callable[[str, DataFrame], DataFrame] = lambda name, df: stored(df, name)) -> DataFrame:
    """Rule events a load can add, judging only what the load changed.

    ``state`` has the dimensions after the load's merges, stamped with ``load_ts`` where they
    changed, and ``before`` those that it changed as they were (``clients``, ``accounts``,
    ``cards``, ``terminals``). Cards whose passport, expiry, contract, account or client
    changed, or whose passport was newly listed, are judged over their whole history: any
    of their events may change key or flag. A new fact, or a fact at a terminal whose city
    changed, can only change the city-hop and amount-guessing flags of rows within the next
    hour, so for other cards only the hours such rows reach are judged. Every other event
    is unchanged, and is therefore already in the report.

    ``history(where)`` reads all facts, the new ones included, of the partitions that a
    condition on ``trans_day`` and ``card_part`` selects. ``terminal_days`` tells on which
    ``trans_day`` each ``terminal`` has facts. So facts are read only on the days reached,
    and in the parts of cards judged as a whole. Only days and parts reach the driver.
    ``materialize(name, df)`` stores rows and returns them read back; ``profiles`` are the
    state's card profiles without listing dates.
    """
    changed = {"passport_num": new_pairs.select("passport_num")} | {
        key: changed_keys(getattr(state, name), before[name], key, columns, load_ts)
        for name, (key, columns) in JUDGED_COLUMNS.items() if name in before}
    whole = materialize("whole_cards", reduce(DataFrame.unionByName, (
        profiles.join(keys, key, "left_semi").select("card_num") for key, keys in changed.items())).distinct())
    parts = [r[0] for r in whole.select(card_part()).distinct().collect()]

    touched = new_facts.select("card_num", "trans_date")
    if "terminals" in before:
        moved = changed_keys(state.terminals, before["terminals"], "terminal_id", ["terminal_city"], load_ts)
        moved = moved.withColumnRenamed("terminal_id", "terminal")
        days = [r[0] for r in terminal_days.join(moved, "terminal", "left_semi").select("trans_day").distinct().collect()]
        if days:
            touched = touched.unionByName(history(on_days(days)).join(moved, "terminal", "left_semi")
                                          .select("card_num", "trans_date"))
    hours = materialize("hours", reached_hours(touched))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
    days = [r[0] for r in hours.select(day).distinct().collect()]

    rows = (history(on_days(days) | F.col("card_part").isin(parts))
            .where(F.col("trans_date").isNotNull()).withColumn("hour", hour_of())
            .join(whole.withColumn("_whole", F.lit(True)), "card_num", "left")
            .join(hours, ["card_num", "hour"], "left")
            .where(F.col("_whole").isNotNull() | F.col("target").isNotNull())
            .withColumn("counts", F.coalesce("_whole", "target")).drop("_whole", "target"))
    rows = materialize("judged_rows", rows)
    widths = fraud.bucket_widths(rows, skew)
    listed = fraud.per_slot(fraud.with_listing(profiles, state.blacklist), widths)
    enriched = fraud.enrich(fraud.sequenced(rows, skew, widths), listed, state.terminals, keep=("counts",))
    return fraud.rule_events(fraud.judge(enriched, skew).where("counts"))

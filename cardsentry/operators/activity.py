"""Activity reports over transactions and the fraud report.

Every report is a grouped aggregation with partial (map-side) combining, so a very
busy card or terminal is reduced to one row per task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.cleaning import first_by, token_date
from cardsentry.schemas import (EVENT_AMOUNT, EVENT_CITY, EVENT_CONTRACT, EVENT_PASSPORT,
                                REJECT, SUCCESS)


def _zero_amount():
    return F.lit(0).cast("decimal(28,2)")


def _is(result: str):
    return F.col("oper_result") == F.lit(result)


def _success_amount():
    return F.coalesce(F.sum(F.when(_is(SUCCESS), F.col("amt"))).cast("decimal(28,2)"),
                      _zero_amount())


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def card_daily_activity(tx: DataFrame) -> DataFrame:
    """Per card and day: transactions, successes, rejects, successful amount."""
    rows = tx.where(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull())
    return (rows.groupBy("card_num", F.to_date("trans_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 _count_if(_is(SUCCESS)).alias("success_count"),
                 _count_if(_is(REJECT)).alias("reject_count"),
                 _success_amount().alias("success_amount")))


def terminal_daily_volume(tx: DataFrame) -> DataFrame:
    """Per terminal and day: transactions, distinct cards, rejects, successful amount."""
    rows = tx.where(F.col("terminal").isNotNull() & F.col("trans_date").isNotNull())
    return (rows.groupBy("terminal", F.to_date("trans_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_distinct("card_num").alias("cards"),
                 _count_if(_is(REJECT)).alias("reject_count"),
                 _success_amount().alias("success_amount")))


def city_daily_volume(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per terminal city and day, through each terminal's current city."""
    cities = terminals.where(F.col("terminal_city").isNotNull()).select(
        F.col("terminal_id").alias("terminal"), "terminal_city")
    rows = tx.where(F.col("trans_date").isNotNull()).join(cities, "terminal")
    return (rows.groupBy("terminal_city", F.to_date("trans_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_distinct("card_num").alias("cards"),
                 _success_amount().alias("success_amount")))


def reject_rate_by_terminal(tx: DataFrame, min_tx: int = 20) -> DataFrame:
    """Terminals with at least ``min_tx`` transactions and their share of rejects."""
    per = (tx.where(F.col("terminal").isNotNull()).groupBy("terminal")
           .agg(F.count(F.lit(1)).alias("tx_count"),
                _count_if(_is(REJECT)).alias("reject_count")))
    return (per.where(F.col("tx_count") >= F.lit(min_tx))
            .withColumn("reject_rate", F.col("reject_count").cast("double")
                        / F.col("tx_count").cast("double")))


def top_terminals_by_amount(tx: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` terminals by successful amount (ties by terminal)."""
    rows = tx.where(F.col("terminal").isNotNull() & F.col("trans_date").isNotNull())
    per = (rows.groupBy(F.to_date("trans_date").alias("day"), "terminal")
           .agg(F.sum(F.when(_is(SUCCESS), F.col("amt"))).cast("decimal(28,2)")
                .alias("success_amount"))
           .where(F.col("success_amount").isNotNull()))
    w = Window.partitionBy("day").orderBy(F.desc("success_amount"), "terminal")
    return (per.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("day", "rank", "terminal", "success_amount"))


def client_fraud_summary(report: DataFrame) -> DataFrame:
    """Per passport: events by type, first and last event time."""
    def of_type(label: str):
        return _count_if(F.col("event_type") == F.lit(label))

    return (report.groupBy("passport")
            .agg(F.min("fio").alias("fio"),
                 F.count(F.lit(1)).alias("events"),
                 of_type(EVENT_PASSPORT).alias("passport_events"),
                 of_type(EVENT_CONTRACT).alias("contract_events"),
                 of_type(EVENT_CITY).alias("city_events"),
                 of_type(EVENT_AMOUNT).alias("amount_events"),
                 F.min("event_dt").alias("first_event_dt"),
                 F.max("event_dt").alias("last_event_dt")))


def fraud_events_by_day(report: DataFrame) -> DataFrame:
    """Events and distinct passports per event day and event type."""
    return (report.groupBy(F.to_date("event_dt").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("passport").alias("passports")))


def blacklist_hits(blacklist: DataFrame, clients: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per blacklisted passport: its client and the transactions on or after listing.

    Transactions are first reduced to counts per passport and day, so a passport
    with very many transactions sends one row per day to the join.
    """
    first = blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("first_entry_dt"))
    holder = (clients.where(F.col("passport_num").isNotNull()).groupBy("passport_num")
              .agg(F.min("client_id").alias("client_id")))
    per_day = (enriched.where(F.col("trans_date").isNotNull())
               .groupBy("passport_num", F.to_date("trans_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    counted = (per_day.join(first, "passport_num")
               .where(F.col("day") >= F.col("first_entry_dt"))
               .groupBy("passport_num").agg(F.sum("n").alias("transactions")))
    return (first.join(holder, "passport_num", "left")
            .join(counted, "passport_num", "left")
            .select("passport_num", "first_entry_dt", "client_id",
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions")))


def expired_passport_activity(facts_with_client: DataFrame) -> DataFrame:
    """Clients transacting after their passport expired: count and first such time."""
    day = F.to_date("trans_date")
    rows = facts_with_client.where(F.col("passport_valid_to").isNotNull()
                                   & (day > F.col("passport_valid_to")))
    return (rows.groupBy("client_id", "passport_num", "passport_valid_to")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.min("trans_date").alias("first_after")))


def expired_contract_activity(facts_with_account: DataFrame) -> DataFrame:
    """Accounts whose cards were used after the contract ended."""
    day = F.to_date("trans_date")
    rows = facts_with_account.where(F.col("valid_to").isNotNull() & (day > F.col("valid_to")))
    return (rows.groupBy("account_num", "client", "valid_to")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 _success_amount().alias("success_amount")))


def near_miss_chains(judged: DataFrame, limit_seconds: int = 20 * 60,
                     upper_seconds: int = 30 * 60) -> DataFrame:
    """Amount-guessing chains that miss the time limit by at most ten minutes."""
    span = F.col("chain_seconds")
    return (judged.where((span > F.lit(float(limit_seconds))) & (span <= F.lit(float(upper_seconds))))
            .select("card_num", "trans_id", F.col("trans_date").alias("event_dt"),
                    F.floor(span).cast("bigint").alias("span_seconds")))


def retro_blacklist_events(judged: DataFrame, scanned_blacklist: DataFrame) -> DataFrame:
    """Passport events raised only by blacklist entries published after the fact.

    For each listing pair the first workbook that carried it is found; a flagged,
    otherwise valid transaction is kept when every pair dated on or before it was
    first published after its day.
    """
    published = (scanned_blacklist.where(F.col("passport_num").isNotNull())
                 .groupBy("passport_num", "entry_dt")
                 .agg(F.min(token_date("file_token")).alias("published")))
    day = F.to_date("trans_date")
    not_expired = F.col("passport_valid_to").isNull() | (day <= F.col("passport_valid_to"))
    flagged = (judged.where(F.col("is_passport") & not_expired)
               .select("trans_id", "trans_date", "passport_num"))
    joined = (flagged.join(published, "passport_num")
              .where(F.col("entry_dt") <= F.to_date("trans_date")))
    return (joined.groupBy("trans_id", "trans_date", "passport_num")
            .agg(F.min("published").alias("first_listed"))
            .where(F.col("first_listed") > F.to_date("trans_date"))
            .select("trans_id", F.col("trans_date").alias("event_dt"),
                    F.col("passport_num").alias("passport"), "first_listed"))


def terminal_moves(scanned_terminals: DataFrame) -> DataFrame:
    """Consecutive workbook appearances of a terminal whose city differs."""
    rows = (scanned_terminals.where(F.col("terminal_id").isNotNull())
            .withColumn("_d", token_date("file_token")))
    w = Window.partitionBy("terminal_id").orderBy("_d")
    paired = rows.select("terminal_id", "file_token", "terminal_city",
                         F.lag("file_token").over(w).alias("from_token"),
                         F.lag("terminal_city").over(w).alias("old_city"))
    return (paired.where(F.col("from_token").isNotNull()
                         & ~F.col("old_city").eqNullSafe(F.col("terminal_city")))
            .select("terminal_id", "from_token", F.col("file_token").alias("to_token"),
                    "old_city", F.col("terminal_city").alias("new_city")))


def card_last_activity(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Per source card: transaction count and last successful use."""
    per = (tx.where(F.col("card_num").isNotNull()).groupBy("card_num")
           .agg(F.count(F.lit(1)).alias("tx_count"),
                F.max(F.when(_is(SUCCESS), F.col("trans_date"))).alias("last_success_dt")))
    return (cards.select("card_num").join(per, "card_num", "left")
            .select("card_num", F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
                    "last_success_dt"))


def client_card_portfolio(clients: DataFrame, accounts: DataFrame, cards: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Per client: accounts, contracts still open on ``as_of``, and cards."""
    acc = accounts.select("account_num", "client", "valid_to")
    per_acc = (acc.groupBy(F.col("client").alias("client_id"))
               .agg(F.count(F.lit(1)).alias("accounts"),
                    _count_if(F.col("valid_to").isNull()
                              | (F.col("valid_to") >= F.lit(as_of))).alias("open_accounts")))
    per_card = (cards.select("account_num").join(acc, "account_num")
                .groupBy(F.col("client").alias("client_id"))
                .agg(F.count(F.lit(1)).alias("cards")))
    zero = F.lit(0).cast("bigint")
    return (clients.select("client_id")
            .join(per_acc, "client_id", "left")
            .join(per_card, "client_id", "left")
            .select("client_id", F.coalesce("accounts", zero).alias("accounts"),
                    F.coalesce("open_accounts", zero).alias("open_accounts"),
                    F.coalesce("cards", zero).alias("cards")))


def late_transactions(scanned: DataFrame) -> DataFrame:
    """Per file and lateness in days: lines dated before the file's own day."""
    late = F.datediff(token_date("file_token"), F.to_date("trans_date")).cast("int")
    return (scanned.where(F.col("trans_date").isNotNull())
            .select("file_token", late.alias("days_late"))
            .where(F.col("days_late") >= 1)
            .groupBy("file_token", "days_late").agg(F.count(F.lit(1)).alias("rows")))


CONTENT = ["trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal"]


def repeated_deliveries(scanned: DataFrame) -> DataFrame:
    """Identical lines delivered more than once, within a file or across files."""
    keys = ["trans_id", *CONTENT]
    return (scanned.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("file_token").alias("tokens"))
            .where(F.col("deliveries") >= 2))


def trans_id_conflicts(scanned: DataFrame) -> DataFrame:
    """Ids delivered with different contents, and which delivery a first-wins load keeps.

    Two aggregation levels: first per (id, content), then per id, so a heavily
    repeated id is combined before it is shuffled.
    """
    tok = F.struct(token_date("file_token").alias("d"), F.col("file_token").alias("t"))
    per_content = (scanned.where(F.col("trans_id").isNotNull())
                   .groupBy("trans_id", *CONTENT)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min(tok).alias("first_tok"), F.max(tok).alias("last_tok")))
    order = ["trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal"]
    kept = F.struct(first_by([F.col("first_tok.d"), *[F.col(c) for c in order]]).alias("k"),
                    F.col("amt").alias("amt"))
    per_id = (per_content.groupBy("trans_id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.sum("n").alias("deliveries"),
                   F.min("first_tok").alias("first_tok"),
                   F.max("last_tok").alias("last_tok"),
                   F.min(kept).alias("kept")))
    return (per_id.where(F.col("versions") >= 2)
            .select("trans_id", "versions", F.col("deliveries").cast("bigint"),
                    F.col("first_tok.t").alias("first_token"),
                    F.col("last_tok.t").alias("last_token"),
                    F.col("kept.amt").alias("kept_amt")))

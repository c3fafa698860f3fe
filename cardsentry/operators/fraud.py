"""Transaction enrichment and the four fraud rules.

All four rules are evaluated in one pass over the enriched transactions:

* the passport and contract rules are row predicates;
* the city-hop and amount-guessing rules look back along one card's time-ordered
  sequence, so they share one window ordered by ``(trans_date, trans_id)``.

A card's sequence is normally one window partition. Cards that hold a large share of
all rows (a settlement card may hold a tenth of them) are split into time buckets
instead, the narrower the more rows they have. Each bucket also receives a *halo*: the
rows of the hour before it. Every rule looks back at most one hour, so each row of a
bucket sees exactly the predecessors it needs; halo rows only serve as predecessors and
are dropped after the window. Rows get their bucket before they meet their card's profile,
which is there once per *slot* of a split card: so both the join and the window spread a
busy card over many tasks, and the rows are shuffled only once for the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cardsentry.functions.cleaning import first_by
from cardsentry.schemas import (EVENT_AMOUNT, EVENT_CITY, EVENT_CONTRACT, EVENT_PASSPORT,
                                REJECT, SUCCESS)

ENRICHED_COLUMNS = ["trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result",
                    "terminal", "terminal_city", "valid_to", "passport_num",
                    "passport_valid_to", "fio", "phone"]
EVENT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type"]

# Rule horizons, in seconds.
CITY_HOP_SECONDS = 3600
AMOUNT_CHAIN_SECONDS = 20 * 60
CHAIN_LENGTH = 3

# Columns that place a row in its card's sequence, and the parts in which a split card is joined.
SEQUENCE_COLUMNS = ("seq_slot", "seq_bucket", "seq_halo")
SLOTS = 64


@dataclass(frozen=True)
class SkewPolicy:
    """How to split the sequences of busy cards.

    Every card with more than ``task_rows`` rows is cut into time buckets of about that
    many rows. A bucket is never shorter than its halo of ``halo_seconds``, which covers
    the longest rule horizon.
    """

    task_rows: int = 200_000
    halo_seconds: int = 3600

    def __post_init__(self) -> None:
        if self.halo_seconds < CITY_HOP_SECONDS:
            raise ValueError("halo must cover the one-hour city-hop horizon")


DEFAULT_SKEW = SkewPolicy()


def card_profiles(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                  blacklist: DataFrame | None = None) -> DataFrame:
    """Per card: contract end, passport, passport expiry, full name and phone.

    Joins the three client-side dimensions once, before any fact is touched, so the
    large fact table meets a single card-keyed table. A card whose account or client
    is missing (or NULL) has no profile. The card's ``account_num`` and ``client_id``
    are kept for reports that group by them. With ``blacklist`` the earliest listing date
    of the client's passport is added as ``listed_from``.
    """
    acc = accounts.select("account_num", "valid_to", F.col("client").alias("client_id"))
    cli = clients.select(
        "client_id", "passport_num", "passport_valid_to", "phone",
        F.concat_ws(" ", "last_name", "first_name", "patronymic").alias("fio"))
    prof = (cards.select("card_num", "account_num")
            .join(acc, "account_num")
            .join(cli, "client_id")
            .select("card_num", "valid_to", "passport_num", "passport_valid_to", "fio",
                    "phone", "account_num", "client_id"))
    return prof if blacklist is None else with_listing(prof, blacklist)


def with_listing(profiles: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``listed_from``, the earliest listing date of each profile's passport."""
    first_listed = blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("listed_from"))
    return profiles.join(first_listed, "passport_num", "left")


def enrich(facts: DataFrame, profiles: DataFrame, terminals: DataFrame,
           keep: tuple[str, ...] = (), during: Column | None = None) -> DataFrame:
    """Attach the card profile and the terminal's city to every fact.

    Facts without a profile are dropped (inner join); an unknown terminal gives a
    NULL city (left join). Extra profile columns such as ``listed_from`` pass through,
    and so do the fact columns named in ``keep``. If ``terminals`` holds several states of each,
    ``during`` is the condition under which a fact meets one. Facts that have their place in a
    sequence (see :func:`sequenced`) keep it; they need profiles :func:`per_slot`.
    """
    term = terminals.withColumnRenamed("terminal_id", "_terminal")
    meets = F.col("terminal") == F.col("_terminal")
    place = [c for c in SEQUENCE_COLUMNS if c in facts.columns]
    extra = [c for c in profiles.columns if c not in (*ENRICHED_COLUMNS, *place)]
    # Cards come last: rows are then narrow in both joins, and lie as the rules' window needs them.
    # That window sorts them, so the join before it looks profiles up instead of sorting as well.
    profiles = profiles.hint("shuffle_hash") if place else profiles
    return (facts.join(term if during is not None else term.select("_terminal", "terminal_city"),
                       meets if during is None else meets & during, "left")
            .join(profiles, ["card_num", *place[:1]])
            .select(*ENRICHED_COLUMNS, *extra, *place, *keep))


def _epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of time zones."""
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def _micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def bucket_widths(rows: DataFrame, policy: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """``(card_num, seq_seconds)``: the bucket width of every card that is split.

    ``rows`` are any rows with ``card_num`` and ``trans_date`` that are spread like those to
    judge. Which cards are split never changes results, only how evenly the work spreads.
    """
    seconds = _epoch_seconds(F.col("trans_date")).cast("double")
    per_card = (rows.where(F.col("trans_date").isNotNull()).groupBy("card_num")
                .agg(F.count(F.lit(1)).alias("_n"), F.stddev_pop(seconds).alias("_spread")))
    # Evenly spread times cover sqrt(12) standard deviations; a few odd dates hardly count.
    width = F.col("_spread") * F.lit(12 ** 0.5 * policy.task_rows) / F.col("_n")
    return (per_card.where(F.col("_n") > F.lit(policy.task_rows))
            .select("card_num", F.greatest(F.ceil(width), F.lit(policy.halo_seconds))
                    .cast("long").alias("seq_seconds")))


def per_slot(profiles: DataFrame, widths: DataFrame) -> DataFrame:
    """``profiles`` with ``seq_slot``: every slot for the cards in ``widths``, slot 0 for the others."""
    slots = F.when(F.col("seq_seconds").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(SLOTS - 1)))
    return (profiles.join(F.broadcast(widths), "card_num", "left")
            .withColumn("seq_slot", F.explode(slots)).drop("seq_seconds"))


def sequence_window(*per: str) -> WindowSpec:
    """The rows of one card's sequence, or of one bucket of it, in order of time."""
    return Window.partitionBy("card_num", *per, "seq_slot", "seq_bucket").orderBy("trans_date", "trans_id")


def sequenced(rows: DataFrame, policy: SkewPolicy = DEFAULT_SKEW, widths: DataFrame | None = None) -> DataFrame:
    """Assign each row to a sequence partition ``(card_num, seq_slot, seq_bucket)``.

    Rows of ordinary cards get bucket 0. Rows of split cards get their time bucket, and
    rows within ``halo_seconds`` of the next bucket's start are copied into that bucket
    with ``seq_halo`` set. Rows without a time have no place in a sequence; they are spread
    over partitions of their own. ``widths`` are the :func:`bucket_widths`, worked out from
    ``rows`` if not given. Rows that have their place already stay as they are.
    """
    if "seq_bucket" in rows.columns:
        return rows
    # One row per card above ``task_rows``, so this is small.
    rows = rows.join(F.broadcast(bucket_widths(rows, policy) if widths is None else widths), "card_num", "left")
    sec, width = _epoch_seconds(F.col("trans_date")), F.col("seq_seconds")
    base = F.floor(sec / width)
    near_next = (base + 1) * width - sec <= F.lit(policy.halo_seconds)
    offsets = F.when(near_next, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (rows
            .withColumn("_off", F.explode(offsets))
            .withColumn("seq_bucket", F.when(F.col("trans_date").isNull(), -1 - F.pmod(F.xxhash64("trans_id"), F.lit(64)))
                        .otherwise(F.coalesce(base + F.col("_off"), F.lit(0))))
            .withColumn("seq_slot", F.when(width.isNull(), F.lit(0)).otherwise(F.pmod("seq_bucket", F.lit(SLOTS)).cast("int")))
            .withColumn("seq_halo", F.col("_off") == 1)
            .drop("_off", "seq_seconds"))


def judge(enriched: DataFrame, policy: SkewPolicy = DEFAULT_SKEW, untimed: bool = False,
          per: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate the four rules; one row per enriched transaction with a time.

    Adds boolean ``is_passport``, ``is_contract``, ``is_city_hop`` and
    ``is_amount_guess`` and ``chain_seconds``: for a success that ends three rejects
    with strictly falling amounts, the seconds from the oldest reject to it (NULL
    otherwise). ``enriched`` may carry ``listed_from`` (earliest blacklist date of
    the passport); without it the blacklist part of the passport rule is skipped.
    Rows without a time raise no event and are left out unless ``untimed`` is set. A card's
    rows that differ in a column of ``per`` are separate sequences.
    """
    rows = enriched if untimed else enriched.where(F.col("trans_date").isNotNull())
    seq = sequenced(rows, policy)
    w = sequence_window(*per)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    is_success = F.col("oper_result") == F.lit(SUCCESS)
    prev_success = F.last(F.when(is_success, F.struct(
        F.col("trans_date").alias("t"), F.col("terminal_city").alias("city"))),
        ignorenulls=True).over(before)

    lags = {k: (F.lag("oper_result", k).over(w), F.lag("amt", k).over(w))
            for k in range(1, CHAIN_LENGTH + 1)}
    oldest_time = F.lag("trans_date", CHAIN_LENGTH).over(w)

    windowed = seq.select(
        "*",
        prev_success.alias("_prev"),
        *[lags[k][0].alias(f"_res{k}") for k in lags],
        *[lags[k][1].alias(f"_amt{k}") for k in lags],
        oldest_time.alias("_t3"),
    ).where(~F.col("seq_halo"))

    day = F.to_date("trans_date")
    passport_expired = F.col("passport_valid_to").isNotNull() & (day > F.col("passport_valid_to"))
    if "listed_from" in enriched.columns:
        listed = F.col("listed_from").isNotNull() & (F.col("listed_from") <= day)
        is_passport = passport_expired | listed
    else:
        is_passport = passport_expired
    is_contract = F.col("valid_to").isNotNull() & (day > F.col("valid_to"))

    hop = (is_success & F.col("_prev").isNotNull()
           & F.col("terminal_city").isNotNull() & F.col("_prev.city").isNotNull()
           & (F.col("terminal_city") != F.col("_prev.city"))
           & (_micros_between(F.col("_prev.t"), F.col("trans_date"))
              <= F.lit(CITY_HOP_SECONDS * 1_000_000)))

    chain = is_success
    for k in range(1, CHAIN_LENGTH + 1):
        chain = chain & (F.col(f"_res{k}") == F.lit(REJECT))
    chain = chain & (F.col("amt") < F.col("_amt1"))
    for k in range(1, CHAIN_LENGTH):
        chain = chain & (F.col(f"_amt{k}") < F.col(f"_amt{k + 1}"))
    chain = F.coalesce(chain & F.col("_t3").isNotNull(), F.lit(False))
    span = _micros_between(F.col("_t3"), F.col("trans_date"))
    span_seconds = span.cast("double") / F.lit(1e6)
    guess = chain & (span <= F.lit(AMOUNT_CHAIN_SECONDS * 1_000_000))

    base_cols = [c for c in enriched.columns if c not in SEQUENCE_COLUMNS]
    return windowed.select(
        *base_cols,
        F.coalesce(is_passport, F.lit(False)).alias("is_passport"),
        F.coalesce(is_contract, F.lit(False)).alias("is_contract"),
        F.coalesce(hop, F.lit(False)).alias("is_city_hop"),
        guess.alias("is_amount_guess"),
        F.when(chain, span_seconds).alias("chain_seconds"),
    )


RULE_FLAGS = {
    "passport": ("is_passport", EVENT_PASSPORT),
    "contract": ("is_contract", EVENT_CONTRACT),
    "city_hop": ("is_city_hop", EVENT_CITY),
    "amount_guessing": ("is_amount_guess", EVENT_AMOUNT),
}


def event_labels(rules: list[str] | None = None) -> Column:
    """The labels of all ``rules`` (default: every rule) that flag a judged row."""
    return F.filter(F.array(*[F.when(F.col(RULE_FLAGS[r][0]), F.lit(RULE_FLAGS[r][1]))
                              for r in rules or RULE_FLAGS]), lambda x: x.isNotNull())


def rule_events(judged: DataFrame, rules: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One event row per (flagged transaction, rule), all rules in one pass."""
    return judged.select(
        *keep,
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio", "phone",
        F.explode(event_labels(rules)).alias("event_type"))


def collapse_events(events: DataFrame, report_dt) -> DataFrame:
    """One row per ``(event_dt, passport, event_type)``.

    Among events sharing a key, name and phone come from the first by
    ``(fio, phone)`` ascending, NULLs last. Partial aggregation runs before the
    shuffle, so a passport with many equal events never moves them all.
    """
    picked = (events.groupBy("event_dt", "passport", "event_type")
              .agg(F.min(first_by(["fio", "phone"])).alias("_p")))
    return picked.select(
        "event_dt", "passport", F.col("_p.v0").alias("fio"), F.col("_p.v1").alias("phone"),
        "event_type", F.lit(report_dt).cast("timestamp_ntz").alias("report_dt"))


def append_events(report: DataFrame, events: DataFrame, report_dt) -> DataFrame:
    """New report rows: collapsed events whose key is not stored yet.

    Stored rows keep their name, phone and report time.
    """
    return unseen_events(report, collapse_events(events, report_dt)).select(*EVENT_COLUMNS, "report_dt")


def unseen_events(report: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of ``fresh`` whose key the report lacks; reads only the report's key columns."""
    keys = ["event_dt", "passport", "event_type"]
    stored = report.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = [fresh[k].eqNullSafe(stored[f"_s_{k}"]) for k in keys]
    return fresh.join(stored, cond, "left_anti")

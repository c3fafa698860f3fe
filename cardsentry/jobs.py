"""Ready-made jobs over an input folder.

Every function here takes a session and the folder holding the raw input tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; nothing is collected
except small control values (marks, tokens, counts). Defaults follow the bank's
reporting period: sources as they stood at the end of 2024-03-15, report time
2024-03-16 00:00:00.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.functions.cleaning import token_date
from cardsentry.operators import (activity, blocking, checks, fraud, graph, holders, learning,
                                  proximity, quality, scoring, sequences, sketches, tuning)
from cardsentry.operators import summaries as terminal_summaries
from cardsentry.plans import costs, dimensions, hindsight, incremental, loads, reconcile
from cardsentry.plans.state import (SPAN_END, SPAN_START, WarehouseState,
                                    deduplicated_transactions, latest_terminals, one_shot_state,
                                    states_around)
from cardsentry.plans.warehouse import Warehouse
from cardsentry.session import input_path, scratch_path, stored
from cardsentry.sources import deliveries, landing, scans, snapshots
from cardsentry.sources.inputs import read_inputs

REPORT_TIME = dt.datetime(2024, 3, 16)
DAY_BEFORE = dt.date(2024, 3, 14)  # the state that the last day's changes are found against


def _state(spark: SparkSession, folder: str, **kw) -> WarehouseState:
    return one_shot_state(read_inputs(spark, folder), **kw)


# ---- scans ------------------------------------------------------------------------

def scan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows of every transaction file line."""
    return scans.scan_transactions(read_inputs(spark, folder).transactions)


def scan_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, stripped staging rows of every terminal workbook row."""
    return scans.scan_terminals(read_inputs(spark, folder).terminals)


def scan_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows of every blacklist workbook row."""
    return scans.scan_blacklist(read_inputs(spark, folder).blacklist)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read per token from each of the three daily files."""
    raw = read_inputs(spark, folder)
    return scans.load_summary(raw.transactions, raw.terminals, raw.blacklist)


# ---- fraud rules on the one-shot state --------------------------------------------

def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored transaction with city, contract end, passport, name and phone."""
    return _state(spark, folder).enriched().select(*fraud.ENRICHED_COLUMNS)


def _rule(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    return _state(spark, folder).events([rule])


def fraud_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions made with an expired or blacklisted passport."""
    return _rule(spark, folder, "passport")


def fraud_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions made after the account's contract ended."""
    return _rule(spark, folder, "contract")


def fraud_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Successes in another city within an hour of the card's previous success."""
    return _rule(spark, folder, "city_hop")


def fraud_amount_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Successes ending three falling rejects on one card within twenty minutes."""
    return _rule(spark, folder, "amount_guessing")


def fraud_report(spark: SparkSession, folder: str, report_dt: dt.datetime = REPORT_TIME
                 ) -> DataFrame:
    """All four rules over the one-shot state, appended to an empty report."""
    events = _state(spark, folder).events()
    empty = spark.createDataFrame([], "event_dt timestamp_ntz, passport string, "
                                      "event_type string")
    return fraud.append_events(empty, events, report_dt)


def fraud_report_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the full state's events to a report built up to 29 February.

    The stored report keeps its rows; only unseen keys are added, at the new time.
    """
    raw = read_inputs(spark, folder)
    cut = dt.date(2024, 2, 29)
    early, full, _ = states_around(raw, cut)
    empty = spark.createDataFrame([], "event_dt timestamp_ntz, passport string, "
                                      "event_type string")
    report = stored(fraud.append_events(empty, early.events(), dt.datetime(2024, 3, 1)), "report")
    return report.unionByName(fraud.append_events(report, full.events(), REPORT_TIME))


def affected_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose rule results may change when 15 March arrives, with the reason."""
    return incremental.affected_cards(*states_around(read_inputs(spark, folder), DAY_BEFORE))


def fraud_report_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows added by 15 March, re-judging only the affected cards."""
    prev, new, new_facts = states_around(read_inputs(spark, folder), DAY_BEFORE)
    return incremental.new_report_rows(prev, new, REPORT_TIME,
                                       affected=incremental.affected_cards(prev, new, new_facts))


# ---- sources and landing ----------------------------------------------------------

def source_snapshot(spark: SparkSession, folder: str, day: dt.date = SPAN_END) -> DataFrame:
    """The source client table as it stood at the end of ``day``."""
    return snapshots.source_snapshot(read_inputs(spark, folder).clients, "clients", day)


def source_incremental(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 2, 29),
                       mark: dt.datetime = dt.datetime(2024, 2, 20)) -> DataFrame:
    """Client rows changed after ``mark`` in the snapshot at ``day``, with the next mark."""
    snap = snapshots.source_snapshot(read_inputs(spark, folder).clients, "clients", day)
    rows, nxt = snapshots.source_incremental(snap, mark)
    return rows.withColumn("next_mark", F.lit(nxt).cast("timestamp_ntz"))


def complete_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose three files are all in the landing folder, by calendar date."""
    return landing.complete_batches(read_inputs(spark, folder).landing).drop("ready_at")


def pending_batches(spark: SparkSession, folder: str, loaded: list[str] | None = None) -> DataFrame:
    """Complete days not yet loaded, given the tokens already loaded.

    By default the days from 15 to 29 February count as loaded.
    """
    if loaded is None:
        loaded = [(dt.date(2024, 2, 15) + dt.timedelta(days=i)).strftime("%d%m%Y")
                  for i in range(15)]
    ledger = spark.createDataFrame([(t, "SUCCESS") for t in loaded],
                                   "file_token string, status string")
    return landing.pending_batches(read_inputs(spark, folder).landing, ledger)


# ---- checks -----------------------------------------------------------------------

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids repeated inside one day's file."""
    return checks.check_unique(scan_transactions(spark, folder), ["file_token", "trans_id"])


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Child values naming no parent: accounts→clients, cards→accounts, lines→cards/terminals."""
    raw = read_inputs(spark, folder)
    clients = snapshots.source_snapshot(raw.clients, "clients", SPAN_END, rename=False)
    accounts = snapshots.source_snapshot(raw.accounts, "accounts", SPAN_END, rename=False)
    cards = snapshots.source_snapshot(raw.cards, "cards", SPAN_END, rename=False)
    lines = scans.scan_transactions(raw.transactions)
    terms = scans.scan_terminals(raw.terminals)
    return (checks.check_references(accounts, "client", clients, "client_id", "accounts_client")
            .unionByName(checks.check_references(cards, "account", accounts, "account",
                                                 "cards_account"))
            .unionByName(checks.check_references(lines, "card_num", cards, "card_num",
                                                 "transactions_card"))
            .unionByName(checks.check_references(lines, "terminal", terms, "terminal_id",
                                                 "transactions_terminal")))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing required values and over-long texts per input column."""
    raw = read_inputs(spark, folder)
    rows = {s: snapshots.source_snapshot(raw.source(s), s, SPAN_END, rename=False) for s in schemas.SOURCES}
    rows |= {"transactions": scans.scan_transactions(raw.transactions),
             "terminals": scans.scan_terminals(raw.terminals),
             "blacklist": scans.scan_blacklist(raw.blacklist)}
    return reduce(DataFrame.unionByName, (checks.column_violations(rows[table], table, *rules)
                                          for table, rules in schemas.COLUMN_RULES.items()))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lines breaking a column rule, with reasons, kept in their own table."""
    bad = checks.quarantine_reasons(read_inputs(spark, folder).transactions)
    path = scratch_path(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---- activity over the deduplicated transactions ------------------------------------

def _dedup(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicated_transactions(read_inputs(spark, folder))


def card_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and day: transactions, successes, rejects and successful amount."""
    return activity.card_daily_activity(_dedup(spark, folder))


def terminal_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal and day: transactions, distinct cards, rejects, successful amount."""
    return activity.terminal_daily_volume(_dedup(spark, folder))


def city_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and day through the terminals' current city."""
    raw = read_inputs(spark, folder)
    terms = latest_terminals(scans.scan_terminals(raw.terminals))
    return activity.city_daily_volume(deduplicated_transactions(raw), terms)


def reject_rate_by_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals with at least 20 transactions, by share of declines."""
    return activity.reject_rate_by_terminal(_dedup(spark, folder))


def top_terminals_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ten terminals with the largest successful amount."""
    return activity.top_terminals_by_amount(_dedup(spark, folder))


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and lateness: lines dated days before the file's own day."""
    return activity.late_transactions(scan_transactions(spark, folder))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Identical transaction lines delivered more than once."""
    return activity.repeated_deliveries(scan_transactions(spark, folder))


def trans_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered with different contents and the amount a first-wins load keeps."""
    return activity.trans_id_conflicts(scan_transactions(spark, folder))


def terminal_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals whose city changed between consecutive workbooks."""
    return activity.terminal_moves(scan_terminals(spark, folder))


def card_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per source card: transactions and last successful use."""
    raw = read_inputs(spark, folder)
    cards = snapshots.source_snapshot(raw.cards, "cards", SPAN_END)
    return activity.card_last_activity(cards, deduplicated_transactions(raw))


def client_card_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: accounts, open contracts and cards at the end of the span."""
    raw = read_inputs(spark, folder)
    return activity.client_card_portfolio(
        snapshots.source_snapshot(raw.clients, "clients", SPAN_END),
        snapshots.source_snapshot(raw.accounts, "accounts", SPAN_END),
        snapshots.source_snapshot(raw.cards, "cards", SPAN_END), SPAN_END)


# ---- reports over the one-shot state ------------------------------------------------

def client_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per passport: events by type, first and last event time."""
    return activity.client_fraud_summary(fraud_report(spark, folder))


def fraud_events_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct passports per day and event type."""
    return activity.fraud_events_by_day(fraud_report(spark, folder))


def blacklist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per blacklisted passport: its client and transactions on or after listing."""
    st = _state(spark, folder)
    return activity.blacklist_hits(st.blacklist, st.clients, st.enriched())


def expired_passport_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clients who kept transacting after their passport expired."""
    return activity.expired_passport_activity(_state(spark, folder).enriched())


def expired_contract_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose cards were used after the contract ended."""
    st = _state(spark, folder)
    with_client = st.enriched().join(
        st.accounts.select("account_num", "client"), "account_num")
    return activity.expired_contract_activity(with_client)


def near_miss_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-guessing chains that took between 20 and 30 minutes."""
    return activity.near_miss_chains(_state(spark, folder).judged())


def retro_blacklist_events(spark: SparkSession, folder: str) -> DataFrame:
    """Passport events raised only by back-dated blacklist entries."""
    raw = read_inputs(spark, folder)
    return activity.retro_blacklist_events(one_shot_state(raw).judged(),
                                           scans.scan_blacklist(raw.blacklist))


def chain_length_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-guessing events that each chain length from 2 to 5 would raise."""
    return tuning.chain_length_events(_state(spark, folder).sequenced())


def terminal_fraud_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals whose share of flagged transactions stands out from other terminals."""
    return tuning.terminal_hotspots(_state(spark, folder).judged(untimed=True))


def sequence_rules(spark: SparkSession, folder: str,
                   rules: tuple[sequences.SequenceRule, ...] = sequences.DEFAULT_RULES) -> DataFrame:
    """Transactions that complete a pattern over their card's sequence; rules are given as data."""
    policy = sequences.halo_policy(rules)
    return sequences.sequence_matches(_state(spark, folder).sequenced(policy), rules, policy)


def blocking_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What each rule would have stopped, had it blocked the card for a day."""
    raw = read_inputs(spark, folder)
    return blocking.blocking_backtest(one_shot_state(raw).judged(), raw.cases)


def fraud_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """How close every card, client and terminal is to cards with confirmed fraud."""
    raw = read_inputs(spark, folder)
    used = stored(one_shot_state(raw).enriched().select("trans_id", "card_num", "client_id", "terminal"), "used")
    return proximity.fraud_proximity(used, raw.cases)


def card_holder_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who held each card when, with account, contract end, passport and phone."""
    raw = read_inputs(spark, folder)
    return holders.card_holder_history(raw.clients, raw.accounts, raw.cards)


def hindsight_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that exist, or are missing, only because today's data judge old transactions."""
    raw = read_inputs(spark, folder)
    return hindsight.hindsight_events(raw, one_shot_state(raw))


# ---- sketches and scores ------------------------------------------------------------

def approx_cards_per_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cards per terminal."""
    return sketches.approx_cards_per_terminal(_dedup(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of successful amounts per type."""
    return sketches.approx_amount_quantiles(_dedup(spark, folder))


def approx_heavy_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards holding at least one percent of all transactions."""
    return sketches.heavy_cards(_dedup(spark, folder))


def terminal_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each terminal's last seven days, from daily summaries that are stored first."""
    summaries = stored(terminal_summaries.daily_summaries(deduplicated_transactions(read_inputs(spark, folder))), "summaries")
    return terminal_summaries.rolling_profiles(summaries)


def sample_for_review(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """A reproducible sample: 1% of successes, 10% of the rest."""
    return sketches.sample_for_review(_dedup(spark, folder), seed)


def amount_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust z-score of every amount against its card's successful amounts."""
    return scoring.amount_anomaly_scores(_dedup(spark, folder))


def rule_precision_from_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's precision against investigated case outcomes."""
    raw = read_inputs(spark, folder)
    return scoring.rule_precision(spark, raw.cases, one_shot_state(raw).judged())


def shared_identity_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Clients linked through shared phones or passports in any row version."""
    return graph.shared_identity_rings(read_inputs(spark, folder).clients)


def card_terminal_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Densely connected groups of cards and terminals."""
    return graph.card_terminal_communities(_dedup(spark, folder))


# ---- the day-by-day warehouse ----------------------------------------------------------
# Runs are idempotent: a second catch-up over the same warehouse finds every token in
# the ledger and loads nothing. Within one process each input folder therefore keeps
# one warehouse per kind of run, and later jobs read it instead of loading again.
_RUNS: dict[tuple[str, str], tuple[str, loads.RunResult | None]] = {}


def _warehouse_root(spark: SparkSession, folder: str, kind: str) -> tuple[str, bool]:
    key = (os.path.abspath(folder), kind)
    if key in _RUNS:
        return _RUNS[key][0], True
    return scratch_path(spark, f"warehouse-{kind}"), False


def caught_up(spark: SparkSession, folder: str) -> tuple[Warehouse, loads.RunResult]:
    """The warehouse after loading every complete day, oldest first, from empty.

    The catch-up runs once after the span, so every load reads the sources as they
    stood at the end of 15 March.
    """
    root, _ = _warehouse_root(spark, folder, "catch_up")
    raw = read_inputs(spark, folder)
    wh = Warehouse(spark, root)
    run = loads.catch_up(loads.DailyLoader(wh, raw), raw.landing, source_day=SPAN_END).checked()
    _RUNS[(os.path.abspath(folder), "catch_up")] = (root, run)
    return wh, run


def catch_up_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report after loading every complete pending day from the landing folder."""
    wh, _ = caught_up(spark, folder)
    return wh.read("rep_fraud")


def batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The processed-batch ledger after the catch-up."""
    wh, _ = caught_up(spark, folder)
    return wh.ledger()


def batch_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger ordered by token text, as the quality run lists it."""
    return batch_ledger(spark, folder).orderBy("file_token")


def source_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The per-source high-water marks after the catch-up."""
    wh, _ = caught_up(spark, folder)
    return wh.read("meta_source_load").orderBy("source_table")


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in quality.COUNTED_TABLES}


def qa_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the dimensions, facts and report after the catch-up."""
    wh, _ = caught_up(spark, folder)
    return quality.row_counts(_tables(wh))


def qa_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated keys in both facts and the report after the catch-up."""
    wh, _ = caught_up(spark, folder)
    return quality.duplicate_keys(_tables(wh))


def qa_fraud_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Report events per event type after the catch-up, largest first."""
    wh, _ = caught_up(spark, folder)
    return quality.fraud_breakdown(wh.read("rep_fraud"))


def qa_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Time of the latest report batch after the catch-up."""
    wh, _ = caught_up(spark, folder)
    return quality.latest_report(wh.read("rep_fraud"))


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """All six post-load quality queries as one table."""
    wh, _ = caught_up(spark, folder)
    return quality.quality_run(_tables(wh), wh.read("meta_source_load"), wh.ledger())


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact after the catch-up."""
    wh, _ = caught_up(spark, folder)
    return wh.read("dwh_fact_transactions")


def dropped_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines of loaded days that the fact load dropped, and why."""
    wh, _ = caught_up(spark, folder)
    return (reconcile.with_references(wh, scan_transactions(spark, folder)).where(F.col("reason").isNotNull())
            .select("trans_id", "file_token", "card_num", "terminal", "reason"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every delivered transaction line, in lines and money per file."""
    wh, _ = caught_up(spark, folder)
    return reconcile.reconcile(wh, scan_transactions(spark, folder))


def recover_missed_transactions(spark: SparkSession, folder: str,
                                report_dt: dt.datetime = dt.datetime(2024, 3, 17)) -> DataFrame:
    """Fraud events found by storing what the catch-up dropped or never loaded.

    Runs on a branch, so the caught-up warehouse stays as it is for other jobs.
    """
    base, _ = caught_up(spark, folder)
    wh = base.branch(scratch_path(spark, "warehouse-recovered"))
    return loads.DailyLoader(wh, read_inputs(spark, folder)).recover_missed(report_dt)


def load_cost_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded day: cards and hours stored, appended, and judged again by the report."""
    wh, _ = caught_up(spark, folder)
    return costs.load_costs(wh)


def replay_vs_oneshot(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys found only day by day, or only in a one-shot run over the final state."""
    keys = ["event_dt", "passport", "event_type"]
    daily = catch_up_load(spark, folder).select(*keys).withColumn("_a", F.lit(True))
    once = fraud_report(spark, folder).select(*keys).withColumn("_b", F.lit(True))
    both = daily.join(once, keys, "full")
    side = (F.when(F.col("_b").isNull(), F.lit("catch_up_only"))
            .when(F.col("_a").isNull(), F.lit("one_shot_only")))
    return both.select(*keys, side.alias("side")).where(F.col("side").isNotNull())


def reset_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up, reset the file-fed tables, and load every retained day again.

    The replay runs on a branch of the caught-up warehouse, which shares its
    immutable folders and leaves it as it was.
    """
    root, done = _warehouse_root(spark, folder, "reset_replay")
    wh = Warehouse(spark, root)
    if not done:
        base, _ = caught_up(spark, folder)
        wh = base.branch(root)
        wh.reset()
        raw = read_inputs(spark, folder)
        run = loads.catch_up(loads.DailyLoader(wh, raw), raw.landing, source_day=SPAN_END).checked()
        _RUNS[(os.path.abspath(folder), "reset_replay")] = (root, run)
    return wh.read("rep_fraud")


def resume_after_failure(spark: SparkSession, folder: str,
                         stop_at: tuple[str, str] = ("01032024", "facts")) -> DataFrame:
    """Stop a catch-up part-way through a day, restart it, and return the report.

    The run up to the interrupted day is the caught-up warehouse's own history (a
    branch taken just before that day); the day is then stopped after the given
    step, and a second catch-up finishes the work.
    """
    kind = "resume-" + "-".join(stop_at)
    root, done = _warehouse_root(spark, folder, kind)
    wh = Warehouse(spark, root)
    if not done:
        base, _ = caught_up(spark, folder)
        raw = read_inputs(spark, folder)
        wh = base.branch(root, before_token=stop_at[0])
        loads.catch_up(loads.DailyLoader(wh, raw), raw.landing, source_day=SPAN_END,
                       stop_at=stop_at)
        wh = Warehouse(spark, root)
        run = loads.catch_up(loads.DailyLoader(wh, raw), raw.landing, source_day=SPAN_END).checked()
        _RUNS[(os.path.abspath(folder), kind)] = (root, run)
        wh = Warehouse(spark, root)
    return wh.read("rep_fraud")


def load_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load complete days from the delivered files themselves; the report afterwards.

    The first day with an unreadable file or a broken column rule ends the run.
    """
    wh = Warehouse(spark, scratch_path(spark, "delivered"))
    sources = {s: spark.read.parquet(input_path(folder, f"src_{s}")) for s in schemas.SOURCES}
    loads.load_files(wh, _delivered(spark, folder), sources)
    return wh.read("rep_fraud")


def check_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered day file: its rows, and how many values break the load's rules."""
    return deliveries.check_files(stored(deliveries.decode_files(_delivered(spark, folder)), "decoded"))


def _delivered(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, "delivered_files"))


def daily_load(spark: SparkSession, folder: str, token: str = "15022024") -> DataFrame:
    """Load one day into an empty warehouse; the report afterwards."""
    root, _ = _warehouse_root(spark, folder, f"daily_{token}")
    raw = read_inputs(spark, folder)
    wh = Warehouse(spark, root)
    loads.DailyLoader(wh, raw).load_day(token)
    _RUNS[(os.path.abspath(folder), f"daily_{token}")] = (root, None)
    return wh.read("rep_fraud")


def staging_replace(spark: SparkSession, folder: str, token: str = "01032024") -> DataFrame:
    """Staging after replacing it with one day's batch (a previous day staged first)."""
    raw = read_inputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "staging"))
    loader = loads.DailyLoader(wh, raw)
    previous = (loads.token_day(token) - dt.timedelta(days=1)).strftime("%d%m%Y")
    for t in (previous, token):
        loader.replace_staging(t)
    return wh.read("stg_transactions")


def fact_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct blacklist pair over all workbooks, applied in calendar order."""
    raw = read_inputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "blacklist"))
    loader = loads.DailyLoader(wh, raw)
    tokens = [r.file_token for r in scans.scan_blacklist(raw.blacklist).select("file_token")
              .distinct().orderBy(token_date("file_token")).collect()]
    for t in tokens:
        loader.append_blacklist(t)
    return wh.read("dwh_fact_passport_blacklist")


def _source_history(spark: SparkSession, folder: str, upto: str = "cards") -> dimensions.DimensionHistory:
    warehouse = Warehouse(spark, scratch_path(spark, f"history-{upto}"))
    return dimensions.source_history(
        read_inputs(spark, folder), warehouse, dimensions.days_between(SPAN_START, SPAN_END),
        schemas.SOURCES[:schemas.SOURCES.index(upto) + 1])


def scd1_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The client dimension after merging each day's source snapshot over the span."""
    return _source_history(spark, folder, "clients").final("clients")


def scd1_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension after merging each day's source snapshot over the span.

    Clients are merged first each day, since every account's client is checked
    against them; a dangling reference fails that day.
    """
    return _source_history(spark, folder, "accounts").final("accounts")


def scd1_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The card dimension after merging each day's source snapshot over the span."""
    return _source_history(spark, folder, "cards").final("cards")


def scd1_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and day: rows extracted, inserted, updated and left untouched."""
    return dimensions.change_summary(_source_history(spark, folder))


def scd1_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """The terminal dimension after merging every daily workbook in order."""
    raw = read_inputs(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "terminals"))
    return dimensions.terminal_history(raw, wh).final("terminals")


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty warehouse and list its tables with their row counts and columns.

    Running it twice over the same root adds nothing; the three source marks start
    at 1900-01-01.
    """
    wh = Warehouse(spark, scratch_path(spark, "setup"))
    loads.setup(wh)
    loads.setup(wh)
    return quality.table_listing(wh)


# ---- learned views ------------------------------------------------------------------

def fraud_case_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A fraud score for every investigated case, learned from closed cases."""
    raw = read_inputs(spark, folder)
    st = one_shot_state(raw)
    feats = learning.transaction_features(deduplicated_transactions(raw), st.judged(),
                                          st.cards, st.terminals)
    return learning.fraud_case_scores(raw.cases, feats)


def spend_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cards grouped into spending segments by time of day, amounts, types and cities."""
    raw = read_inputs(spark, folder)
    terms = latest_terminals(scans.scan_terminals(raw.terminals))
    return learning.spend_profile_clusters(
        learning.spend_profiles(deduplicated_transactions(raw), terms))

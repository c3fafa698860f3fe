"""The daily load and the runs built from it: catch-up, reset and replay, resume.

One day's load, all or nothing:

1. skip the token if the ledger already marks it SUCCESS;
2. stage the day's three files (transactions, terminals, blacklist);
3. extract source rows changed since each stored high-water mark;
4. upsert clients, accounts, cards and terminals (type 1), checking keys and
   references first;
5. append unseen blacklist pairs and transactions with a known card and terminal;
6. judge the fraud rules and append unseen events;
7. store the new marks, then publish everything with one commit record.

Every step reads what the previous one wrote, so each day's plans stay short and a
lost executor only recomputes the step it was in. Each day's report depends on the
dimensions as that day left them. A catch-up over many days takes each step for all of
them in one pass, with the same tables for every day (see :mod:`~cardsentry.plans.together`).
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.operators import fraud
from cardsentry.operators.checks import (LoadError, check_references, check_unique,
                                         column_violations, require_none)
from cardsentry.operators.merge import append_unseen, first_per_key, scd1_merge
from cardsentry.plans import incremental, together
from cardsentry.plans.state import FACT_ORDER, WarehouseState, first_delivery, known_lines
from cardsentry.plans.warehouse import FACTS, Commit, Warehouse
from cardsentry.session import scratch_path, stored
from cardsentry.sources import deliveries, scans
from cardsentry.sources.inputs import RawInputs
from cardsentry.sources.landing import complete_batches
from cardsentry.sources.snapshots import SOURCE_LAYOUT, extract_changed, source_snapshot

log = logging.getLogger(__name__)

# Dimension layout: key, tracked columns, staging table.
DIMENSIONS = {
    "clients": ("dwh_dim_clients", "client_id",
                ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                 "passport_valid_to", "phone"], "stg_clients"),
    "accounts": ("dwh_dim_accounts", "account_num", ["valid_to", "client"], "stg_accounts"),
    "cards": ("dwh_dim_cards", "card_num", ["account_num"], "stg_cards"),
    "terminals": ("dwh_dim_terminals", "terminal_id",
                  ["terminal_type", "terminal_city", "terminal_address"], "stg_terminals"),
}
STAGED_FILES = (("transactions", "stg_transactions"), ("terminals", "stg_terminals"),
                ("blacklist", "stg_passport_blacklist"))
# Per terminal and day the range of its stored transactions' ids, written by each load.
FACT_DAYS = "trans_day date, terminal string, first_id string, last_id string"
CLIENT_SIDE = ("dwh_dim_clients", "dwh_dim_accounts", "dwh_dim_cards")


class LoadInterrupted(RuntimeError):
    """Raised on purpose to stop a load after a given step (for recovery drills)."""


@dataclass
class DayResult:
    token: str
    loaded: bool
    changes: dict[str, dict[str, int]] = field(default_factory=dict)
    extracted: dict[str, int] = field(default_factory=dict)


def in_parallel(tasks: list) -> list:
    """Run independent Spark actions from several threads; Spark schedules their jobs
    side by side. Results come back in order; the first error is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def latest_change(versions: DataFrame, day: dt.date | None) -> dt.datetime | None:
    """Greatest ``coalesce(update_dt, create_dt)`` of the snapshot at ``day``.

    Each key's snapshot row is its latest version not after ``day``, so the greatest
    over the snapshot equals the greatest over all such versions: a plain scan with
    a pushed-down filter, no shuffle.
    """
    changed = F.coalesce(F.col("update_dt"), F.col("create_dt"))
    rows = versions if day is None else versions.where(changed <= F.lit(day))
    latest = rows.agg(F.max(changed).alias("m")).first()["m"]
    return None if latest is None else dt.datetime.combine(latest, dt.time())


def token_day(token: str) -> dt.date:
    return dt.datetime.strptime(token, "%d%m%Y").date()


def load_time_of(token: str) -> dt.datetime:
    """Default load time of a token: its day plus one, at midnight."""
    return dt.datetime.combine(token_day(token) + dt.timedelta(days=1), dt.time())


class DailyLoader:
    """Loads days of raw inputs into a :class:`Warehouse`."""

    def __init__(self, warehouse: Warehouse, inputs: RawInputs,
                 skew: fraud.SkewPolicy = fraud.DEFAULT_SKEW, count_changes: bool = False,
                 judge_all: bool = False, live_source: bool = False, checked_files: DataFrame | None = None):
        self.wh = warehouse
        self.inputs = inputs
        self.skew = skew
        self.count_changes = count_changes
        # A load judges what it changed (see incremental.load_events); ``judge_all`` goes
        # through every stored fact instead, for example after a rule has changed.
        self.judge_all = judge_all
        # Read the sources as they are now, not as they stood at the end of a day.
        self.live_source = live_source
        # Outcome of deliveries.check_files: a day with a file not accepted fails before
        # anything is written, and extracted source rows must keep the column rules too.
        self.checked_files = checked_files
        self._profiles: tuple[list[str | None], DataFrame] | None = None
        self._latest: dict[tuple[str, dt.date | None], dt.datetime | None] = {}
        self._split: tuple[set[str], DataFrame | None] = set(), None  # see split_by_day
        self._scanned = {
            "transactions": scans.scan_transactions(inputs.transactions),
            "terminals": scans.scan_terminals(inputs.terminals),
            "blacklist": scans.scan_blacklist(inputs.blacklist),
        }

    def split_by_day(self, tokens: list[str]) -> None:
        """Store the raw transaction lines of ``tokens`` in a folder per day, in one pass.

        Each day's load then reads its own lines instead of going through all of them. The
        lines stay unparsed, so a bad amount still fails only its own day.
        """
        if set(tokens) <= self._split[0]:
            return
        lines = self.inputs.transactions
        path = scratch_path(self.wh.spark, "lines-by-day")
        lines.where(F.col("file_token").isin(tokens)).write.partitionBy("file_token").parquet(path)
        self._split = set(tokens), scans.scan_transactions(self.wh.spark.read.schema(lines.schema).parquet(path))

    # ---- steps ----------------------------------------------------------------------
    def _current(self, table: str, written: dict[str, str]) -> DataFrame:
        """This load's version of ``table`` if it wrote one, else the committed one."""
        if table in written:
            return self.wh.read_path(table, written[table])
        return self.wh.read(table)

    def _day_rows(self, kind: str, token: str) -> DataFrame:
        tokens, lines = self._split
        rows = lines if kind == "transactions" and token in tokens else self._scanned[kind]
        return rows.where(F.col("file_token") == F.lit(token)).drop("file_token")

    def _stage(self, token: str, load_id: int, written: dict[str, str]) -> None:
        paths = in_parallel([
            (lambda k=kind, t=table: self.wh.write(t, self._day_rows(k, token), load_id))
            for kind, table in STAGED_FILES])
        for (_, table), path in zip(STAGED_FILES, paths):
            written[table] = path

    def _latest_change(self, source: str, source_day: dt.date | None) -> dt.datetime | None:
        if self.live_source or (source, source_day) not in self._latest:
            self._latest[source, source_day] = latest_change(self.inputs.source(source), source_day)
        return self._latest[source, source_day]

    def _source_marks(self) -> dict[str, dt.datetime]:
        return {r.source_table: r.last_update_dt for r in self.wh.read("meta_source_load").collect()}

    def sources_changed(self, source_day: dt.date | None) -> bool:
        """Whether a source may have rows newer than its stored mark."""
        marks = self._source_marks()
        if not marks.keys() >= set(schemas.SOURCES):
            return True
        latest = {source: self._latest_change(source, source_day) for source in schemas.SOURCES}
        return any(day is None or day > marks[source] for source, day in latest.items())

    def _extract(self, source_day: dt.date | None) -> dict[str, tuple[DataFrame | None, dt.datetime]]:
        """Per source the rows changed since its mark (None if there can't be any) and the next mark.

        Where files were checked, the rows must keep the column rules too.
        """
        marks = self._source_marks()

        def one(source: str) -> tuple[DataFrame | None, dt.datetime]:
            versions = self.inputs.source(source)
            mark = marks.get(source, schemas.SEED_MARK)
            latest = self._latest_change(source, source_day)
            if latest is not None and latest <= mark:
                return None, latest  # no row can be newer than the mark: nothing to stage
            rows = extract_changed(source_snapshot(versions, source, source_day), mark, latest)
            if self.checked_files is not None:
                renamed = SOURCE_LAYOUT[source][2]
                required, limits = schemas.COLUMN_RULES[source]
                require_none(column_violations(rows, source, [renamed.get(c, c) for c in required],
                                               {renamed.get(c, c): n for c, n in limits.items()}),
                             "source rows break a column rule")
            return rows, (mark if latest is None else latest)

        return dict(zip(schemas.SOURCES, in_parallel([(lambda s=source: one(s)) for source in schemas.SOURCES])))

    def _stage_sources(self, extracts: dict[str, tuple[DataFrame | None, dt.datetime]], load_id: int,
                       written: dict[str, str]) -> None:
        tables = {DIMENSIONS[source][3]: rows for source, (rows, _) in extracts.items() if rows is not None}
        written.update(zip(tables, in_parallel(
            [(lambda t=table, r=rows: self.wh.write(t, r, load_id)) for table, rows in tables.items()])))

    def _merge(self, load_ts: dt.datetime, load_id: int, written: dict[str, str],
               result: DayResult) -> None:
        dims: dict[str, DataFrame] = {}
        for name in ("clients", "accounts", "cards", "terminals"):
            table, key, tracked, stg = DIMENSIONS[name]
            if stg not in written:
                # Nothing to apply: the dimension stays as the last load committed it.
                dims[name] = self.wh.read(table)
                if self.count_changes:
                    result.changes[name], result.extracted[name] = {}, 0
                continue
            batch = self.wh.read_path(stg, written[stg])
            checks = [(check_unique(batch, [key]), f"{key} twice in the {name} batch")]
            if name == "accounts":
                checks.append((check_references(batch, "client", dims["clients"], "client_id",
                                                "accounts_client"), "account names unknown client"))
            if name == "cards":
                checks.append((check_references(batch, "account_num", dims["accounts"], "account_num",
                                                "cards_account"), "card names unknown account"))
            current = self.wh.read(table)
            merged, outcomes = scd1_merge(current, batch.select(key, *tracked), key, tracked,
                                          load_ts)
            # The rows written beside the checks stay unpublished if one of them fails.
            *_, written[table] = in_parallel(
                [(lambda c=check: require_none(*c)) for check in checks]
                + [lambda: self.wh.write(table, merged, load_id)])
            dims[name] = self.wh.read_path(table, written[table])
            if self.count_changes:
                counts = {r.status: r["n"] for r in
                          outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
                result.changes[name] = counts
                result.extracted[name] = sum(counts.values())

    def _append_blacklist(self, load_id: int, written: dict[str, str]) -> None:
        staged_black = self.wh.read_path("stg_passport_blacklist",
                                         written["stg_passport_blacklist"])
        pairs = staged_black.select("passport_num", "entry_dt").distinct()
        require_none(pairs.where(F.col("passport_num").isNull() | F.col("entry_dt").isNull()),
                     "blacklist pair with a NULL member")
        stored = self.wh.read("dwh_fact_passport_blacklist")
        written["dwh_fact_passport_blacklist"] = self.wh.write(
            "dwh_fact_passport_blacklist",
            append_unseen(stored, pairs, ["passport_num", "entry_dt"]), load_id)

    def _facts(self, load_id: int, written: dict[str, str]) -> None:
        staged = self.wh.read_path("stg_transactions", written["stg_transactions"])
        cards = self._current("dwh_dim_cards", written)
        terms = self._current("dwh_dim_terminals", written)
        known = (staged.join(cards.select("card_num"), "card_num", "left_semi")
                 .join(terms.select(F.col("terminal_id").alias("terminal")), "terminal",
                       "left_semi"))
        first = first_per_key(known, "trans_id", FACT_ORDER)
        # A stored row can only have one of these ids if its day has ids in their range.
        ranges = staged.groupBy(F.to_date("trans_date")).agg(
            F.min("trans_id").alias("low"), F.max("trans_id").alias("high")).where("low is not null").collect()
        meets = reduce(Column.__or__, ((F.col("last_id") >= r.low) & (F.col("first_id") <= r.high) for r in ranges), F.lit(False))
        days = [r[0] for r in self.wh.read_scratch("fact_days", FACT_DAYS).where(meets).select("trans_day").distinct().collect()]
        again = self.wh.facts(incremental.on_days(days)).select("trans_id").join(staged.select("trans_id"), "trans_id", "left_semi")
        self._store_facts(append_unseen(again, first, ["trans_id"]), load_id, written)

    def _store_facts(self, facts: DataFrame, load_id: int, written: dict[str, str]) -> None:
        written[FACTS] = self.wh.write(FACTS, facts, load_id)
        self.wh.write_scratch("fact_days", self._fact_days(self.wh.read_path(FACTS, written[FACTS])), load_id, written)

    @staticmethod
    def _fact_days(facts: DataFrame, *per: str) -> DataFrame:
        return facts.groupBy(*per, F.to_date("trans_date").alias("trans_day"), "terminal").agg(
            F.min("trans_id").alias("first_id"), F.max("trans_id").alias("last_id"))

    def _card_profiles(self, state: WarehouseState, load_id: int, written: dict[str, str]) -> DataFrame:
        """Card profiles, stored once for as long as their three tables stay the same."""
        versions = [written.get(t) or self.wh.folder_of(t) for t in CLIENT_SIDE]
        if self._profiles is None or self._profiles[0] != versions:
            profiles = fraud.card_profiles(state.cards, state.accounts, state.clients)
            self._profiles = versions, self.wh.write_scratch("profiles", profiles, load_id)
        return self._profiles[1]

    def _report(self, load_ts: dt.datetime, load_id: int, written: dict[str, str]) -> None:
        def now(table: str) -> DataFrame:
            return self._current(table, written)

        new_facts = now(FACTS)
        blacklist = self.wh.read("dwh_fact_passport_blacklist").unionByName(
            now("dwh_fact_passport_blacklist"))
        state = WarehouseState(now("dwh_dim_clients"), now("dwh_dim_accounts"),
                               now("dwh_dim_cards"), now("dwh_dim_terminals"), blacklist,
                               self.wh.facts(also=written[FACTS]))
        if self.judge_all or self.wh.folder_of(FACTS) is None:  # nothing stored before: all is new
            events = state.events(policy=self.skew)
        else:
            events = incremental.load_events(
                state, {name: self.wh.read(table) for name, (table, *_) in DIMENSIONS.items() if table in written},
                lambda where: self.wh.facts(where, also=written[FACTS]), self.wh.read_scratch("fact_days", FACT_DAYS),
                new_facts, now("dwh_fact_passport_blacklist"), load_ts, self._card_profiles(state, load_id, written),
                self.skew, lambda name, df: self.wh.write_scratch(name, df, load_id, written))
        self._store_events(events, load_ts, load_id, written)

    def _store_events(self, events: DataFrame, load_ts: dt.datetime, load_id: int, written: dict[str, str]) -> None:
        report = self.wh.read("rep_fraud")
        written["rep_fraud"] = self.wh.write(
            "rep_fraud", fraud.append_events(report, events, load_ts), load_id)
        # Checked on the written rows, which stay unpublished if the check fails.
        require_none(self._current("rep_fraud", written).where(F.col("passport").isNull()),
                     "event without a passport")

    def _marks(self, marks: dict[str, dt.datetime], load_ts: dt.datetime, load_id: int,
               written: dict[str, str]) -> None:
        rows = [(s, marks[s], load_ts) for s in sorted(marks)]
        written["meta_source_load"] = self.wh.write(
            "meta_source_load", self.wh.spark.createDataFrame(rows, schemas.META_SOURCE_LOAD),
            load_id)

    # ---- single steps, published on their own ------------------------------------------
    def replace_staging(self, token: str) -> None:
        """Replace all six staging tables with ``token``'s files (sources emptied)."""
        load_id = self.wh.next_load_id()
        written: dict[str, str] = {}
        self._stage(token, load_id, written)
        self.wh.commit(load_id, "stage", written, file_token=token,
                       cleared=[DIMENSIONS[s][3] for s in schemas.SOURCES])

    def append_blacklist(self, token: str) -> None:
        """Stage ``token``'s blacklist workbook and append its unseen pairs."""
        load_id = self.wh.next_load_id()
        written = {"stg_passport_blacklist": self.wh.write(
            "stg_passport_blacklist", self._day_rows("blacklist", token), load_id)}
        self._append_blacklist(load_id, written)
        self.wh.commit(load_id, "blacklist", written, file_token=token)

    def recover_missed(self, report_ts: dt.datetime) -> DataFrame:
        """Store the transactions that no load stored though their card and terminal are known by now.

        A load drops lines that name an unknown card or terminal and never looks at them again,
        and files of incomplete days are not loaded at all. This reads every file's lines; of an
        id delivered more than once the earliest day's line counts. Then all rules judge all
        stored transactions, since a recovered one may also turn its card's next one into an
        event. Returns the events that the report lacked. Everything is published at once, and
        a second run adds nothing.
        """
        load_id = self.wh.next_load_id()
        written: dict[str, str] = {}
        dims = [self.wh.read(f"dwh_dim_{name}") for name in ("clients", "accounts", "cards", "terminals")]
        lines = self._scanned["transactions"].where(F.col("trans_id").isNotNull())
        missed = append_unseen(self.wh.facts(), known_lines(lines, *dims[2:]), ["trans_id"])
        self._store_facts(first_delivery(missed), load_id, written)
        state = WarehouseState(*dims, self.wh.read("dwh_fact_passport_blacklist"), self.wh.facts(also=written[FACTS]))
        self._store_events(state.events(policy=self.skew), report_ts, load_id, written)
        self.wh.commit(load_id, "recovery", written, processed_dt=report_ts)
        return self.wh.read_path("rep_fraud", written["rep_fraud"])

    # ---- the day --------------------------------------------------------------------
    def load_day(self, token: str, load_ts: dt.datetime | None = None,
                 source_day: dt.date | None = None,
                 stop_after: str | None = None) -> DayResult:
        """Load ``token`` (see the module notes). Returns whether it was loaded.

        ``source_day`` is the day the source tables are read as of (default: the
        token's own day). ``stop_after`` names a step after which the load is
        interrupted on purpose, leaving its partial folders unpublished.
        """
        result = DayResult(token, False)
        if token in self.wh.loaded_tokens():
            return result
        if self.checked_files is not None:
            require_none(self.checked_files.where((F.col("file_token") == token) & ~F.col("accepted")),
                         "delivered file not accepted")
        load_ts = load_ts or load_time_of(token)
        source_day = None if self.live_source else source_day or token_day(token)
        load_id = self.wh.next_load_id()
        written: dict[str, str] = {}

        def step(name: str) -> None:
            if stop_after == name:
                raise LoadInterrupted(f"{token} stopped after {name}")

        extracts = self._extract(source_day)
        self._stage(token, load_id, written)
        step("stage")
        self._stage_sources(extracts, load_id, written)
        step("extract")
        self._merge(load_ts, load_id, written, result)
        step("merge")
        in_parallel([lambda: self._append_blacklist(load_id, written), lambda: self._facts(load_id, written)])
        step("facts")
        self._report(load_ts, load_id, written)
        step("report")
        self._marks({source: mark for source, (_, mark) in extracts.items()}, load_ts, load_id, written)
        step("marks")
        unchanged = [DIMENSIONS[s][3] for s in schemas.SOURCES if DIMENSIONS[s][3] not in written]
        self.wh.commit(load_id, "day", written, file_token=token, processed_dt=load_ts, cleared=unchanged)
        result.loaded = True
        return result

    def _usual_loads(self, loads: list[int], tokens: list[str]) -> DataFrame:
        """The load of each ``day``'s own files, for days that were loaded in order of date."""
        usual: list[tuple[dt.date, int]] = []
        for load, token in [(c.load_id, c.file_token) for c in self.wh.day_loads()] + list(zip(loads, tokens)):
            if not usual or token_day(token) > usual[-1][0]:
                usual.append((token_day(token), load))
        return self.wh.spark.createDataFrame(usual, "day date, usual long")

    def load_days(self, tokens: list[str], source_day: dt.date | None = None) -> list[DayResult]:
        """Load ``tokens`` in this order, each step for all of them at once.

        Every day gets the tables and the commit record that :meth:`load_day` would give it, and
        all are published together: if a check fails, none is loaded. The sources must have
        nothing new, or a :class:`LoadError` is raised.
        """
        if self.checked_files is not None:
            require_none(self.checked_files.where(F.col("file_token").isin(tokens) & ~F.col("accepted")),
                         "delivered file not accepted")
        extracts = self._extract(source_day)
        if self.judge_all or self.count_changes or any(rows is not None for rows, _ in extracts.values()):
            raise LoadError("days with source changes, or counted or judged as a whole, load one by one")
        wh, spark = self.wh, self.wh.spark
        start = wh.next_load_id()
        loads = list(range(start, start + len(tokens)))
        written: dict[int, dict[str, str]] = {i: {} for i in loads}
        numbers = spark.createDataFrame(list(zip(loads, tokens)), "load long, file_token string")
        times = spark.createDataFrame([(i, load_time_of(t)) for i, t in zip(loads, tokens)],
                                      "load long, load_ts timestamp_ntz")

        def staged(kind: str) -> DataFrame:
            rows = self._split[1] if kind == "transactions" and set(tokens) <= self._split[0] else self._scanned[kind]
            return rows.where(F.col("file_token").isin(tokens)).join(F.broadcast(numbers), "file_token")

        lines, books, listings = in_parallel([
            (lambda t=table, k=kind: wh.write_loads(t, staged(k), written)) for kind, table in STAGED_FILES])

        table, key, tracked, _ = DIMENSIONS["terminals"]
        require_none(check_unique(books, ["load", key]), f"{key} twice in the terminals batch")
        dims = [wh.read(DIMENSIONS[name][0]) for name in ("clients", "accounts", "cards", "terminals")]
        versions = stored(together.terminal_versions(dims[3], books, key, tracked, times, loads), "terminal-versions")

        require_none(listings.where(F.col("passport_num").isNull() | F.col("entry_dt").isNull()),
                     "blacklist pair with a NULL member")
        known_pairs, known_facts = wh.read("dwh_fact_passport_blacklist"), wh.facts(keep=("load",))
        pairs, facts, _ = in_parallel([
            lambda: wh.write_loads("dwh_fact_passport_blacklist", together.new_pairs(known_pairs, listings), written),
            lambda: wh.write_loads(FACTS, together.new_facts(known_facts, lines, dims[2], versions), written),
            lambda: wh.write_loads(table, together.on_each_load(versions, loads, F.col("until")), written)])

        profiles = self._card_profiles(WarehouseState(*dims, known_pairs, known_facts), start, {})
        older, _ = in_parallel([
            lambda: wh.write_loads("judged_rows", together.older_rows(
                known_facts.unionByName(facts), facts, pairs, versions, profiles, self._usual_loads(loads, tokens)), written),
            lambda: wh.write_loads("fact_days", self._fact_days(facts, "load"), written)])
        rows = facts.where(F.col("trans_date").isNotNull()).withColumn("counts", F.lit(True)).unionByName(older)
        pairs = pairs.unionByName(known_pairs.withColumn("load", F.lit(start - 1).cast("long")))
        report = wh.write_loads("rep_fraud", together.report_rows(
            wh.read("rep_fraud"), rows, pairs, versions, profiles, times, self.skew), written)
        require_none(report.where(F.col("passport").isNull()), "event without a passport")

        marks = spark.createDataFrame([(s, mark) for s, (_, mark) in sorted(extracts.items())],
                                      "source_table string, last_update_dt timestamp_ntz")
        wh.write_loads("meta_source_load", marks.crossJoin(times.withColumnRenamed("load_ts", "processed_dt")), written)
        staging = [stg for *_, stg in DIMENSIONS.values()] + [stg for _, stg in STAGED_FILES]
        wh.commit_all([Commit(i, "day", token, load_time_of(token), written[i],
                              [stg for stg in dict.fromkeys(staging) if stg not in written[i]])
                       for i, token in zip(loads, tokens)])
        return [DayResult(token, True) for token in tokens]


def setup(wh: Warehouse, setup_ts: dt.datetime = schemas.SEED_MARK) -> bool:
    """Create every table empty, with the three source marks at the seed; repeatable.

    Returns False when the warehouse already exists.
    """
    if wh.commits():
        return False
    load_id = wh.next_load_id()
    written = {t: wh.write(t, wh.empty(t), load_id)
               for t in schemas.TABLES if t != "meta_file_load"}
    marks = wh.spark.createDataFrame([(s, schemas.SEED_MARK, setup_ts)
                                      for s in sorted(schemas.SOURCES)],
                                     schemas.META_SOURCE_LOAD)
    written["meta_source_load"] = wh.write("meta_source_load", marks, load_id)
    wh.commit(load_id, "setup", written, processed_dt=setup_ts)
    return True


def complete_tokens(listing: DataFrame) -> list[str]:
    """Complete tokens of a landing listing, oldest first (only tokens reach the driver)."""
    return [r.file_token for r in complete_batches(listing).select("file_token").collect()]


@dataclass
class RunResult:
    loaded: list[str]
    failed: str | None = None
    error: str | None = None
    days: list[DayResult] = field(default_factory=list)

    def checked(self) -> RunResult:
        """This run, if no day failed."""
        if self.failed:
            raise LoadError(f"{self.failed}: {self.error}")
        return self


def catch_up(loader: DailyLoader, listing: DataFrame, source_day: dt.date | None = None,
             stop_at: tuple[str, str] | None = None) -> RunResult:
    """Load every complete pending day, oldest first; stop at the first day that fails a check.

    Errors of Spark itself, such as an amount that does not parse, are raised. Days
    loaded before one stay, and a second call goes on from there.

    ``source_day`` fixes the day the sources are read as of for every load (the
    catch-up runs once, after the span). Then only the first load can find changes in them, and
    the days after it load together, with the first if the sources are unchanged. If that fails, each half of them is loaded on its own, and
    so on down to the day that fails. ``stop_at = (token, step)`` interrupts that token's load
    after that step.
    """
    run = RunResult([])
    tokens = complete_tokens(listing)
    done = loader.wh.loaded_tokens()
    pending = [t for t in tokens if t not in done]
    steady = (loader.live_source or source_day is not None) and not stop_at
    if not steady:
        parts = [[t] for t in pending]
        if len(pending) > 1:
            loader.split_by_day(pending)
    elif len(pending) > 1 and not loader.sources_changed(source_day):
        parts = [pending]
    else:
        parts = [part for part in (pending[:1], pending[1:]) if part]
    results = {t: DayResult(t, False) for t in tokens if t in done}
    while parts:
        days = parts.pop(0)
        try:
            if len(days) > 1:
                loaded = loader.load_days(days, source_day)
            else:
                stop = stop_at[1] if stop_at and stop_at[0] == days[0] else None
                loaded = [loader.load_day(days[0], source_day=source_day, stop_after=stop)]
        except Exception as exc:
            if len(days) > 1:
                log.info("%s to %s were not loaded together: %s", days[0], days[-1], exc)
                loader.split_by_day(days)  # the smaller parts need not go through all lines
                half = len(days) // 2
                parts[:0] = [days[:half], days[half:]]
                continue
            if not isinstance(exc, (LoadError, LoadInterrupted)):
                raise
            run.failed, run.error = days[0], str(exc)
            break
        results.update({day.token: day for day in loaded})
        run.loaded += [day.token for day in loaded if day.loaded]
    run.days = [results[t] for t in tokens if t in results]
    return run


def load_files(wh: Warehouse, files: DataFrame, sources: dict[str, DataFrame]) -> RunResult:
    """Load every complete pending day from a table of delivered files, oldest first.

    ``sources`` holds the client, account and card tables as they are now. The result names
    the day that failed, if any, and why; it is logged as well.
    """
    decoded = stored(deliveries.decode_files(files), "decoded")
    checked = stored(deliveries.check_files(decoded), "checked-files")
    inputs = RawInputs(**{kind: deliveries.raw_rows(decoded, kind) for kind in deliveries.COLUMNS}, **sources)
    loader = DailyLoader(wh, inputs, live_source=True, checked_files=checked)
    run = catch_up(loader, deliveries.listing_of(files))
    if run.failed:
        log.warning("day %s was not loaded: %s", run.failed, run.error)
    return run

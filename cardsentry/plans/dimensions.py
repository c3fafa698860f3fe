"""Day-by-day type-1 histories of the client-side and terminal dimensions.

A type-1 merge only ever looks at the row a key had before. So one pass over each key's
batch rows, in load order, tells from when to when each state of the key stood. These
intervals give every load's snapshot, and all snapshots of a table are written in one job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.functions.cleaning import token_date
from cardsentry.operators.checks import LoadError
from cardsentry.operators.merge import INSERTED, UNTOUCHED, UPDATED
from cardsentry.plans.loads import DIMENSIONS, load_time_of, token_day
from cardsentry.plans.warehouse import Commit, Warehouse
from cardsentry.session import stored
from cardsentry.sources.inputs import RawInputs
from cardsentry.sources.scans import scan_terminals
from cardsentry.sources.snapshots import SOURCE_LAYOUT, source_snapshot


@dataclass
class DimensionHistory:
    """A warehouse with every load's snapshots, and the merged states they come from."""
    warehouse: Warehouse
    days: list[dt.date]
    states: dict[str, DataFrame]

    def final(self, source: str) -> DataFrame:
        return self.warehouse.read(DIMENSIONS[source][0])


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def source_batches(versions: DataFrame, source: str, days: list[dt.date]) -> DataFrame:
    """The rows each day's extract brings: ``load`` (0 for the first day), key and columns.

    The first extract takes the whole snapshot, later ones what changed since the latest
    change before. While no row has a date, every extract takes all rows again.
    """
    first, last = days[0], days[-1]
    _, key, tracked, _ = DIMENSIONS[source]
    changed = F.coalesce("update_dt", "create_dt")
    source_key, _, renames = SOURCE_LAYOUT[source]
    versions = versions.where(F.col(source_key).isNotNull())
    whole = source_snapshot(versions, source, first).select(F.lit(0).alias("load"), key, *tracked)
    later = (versions.where((changed > F.lit(first)) & (changed <= F.lit(last))).distinct()
             .withColumn("load", F.datediff(changed, F.lit(first))).withColumnsRenamed(renames)
             .select("load", key, *tracked))
    dated = versions.agg(F.min(changed)).first()[0]
    idle = (min(dated or last, last) - first).days
    if idle > 0:
        again = whole.withColumn("load", F.explode(F.sequence(F.lit(1), F.lit(idle))))
        later = later.unionByName(again.join(later, ["load", key], "left_anti"))
    return whole.unionByName(later)


def merged_states(batches: DataFrame, key: str, tracked: list[str], times: list[dt.datetime]) -> DataFrame:
    """What type-1 merges of the batches leave, one load after the other.

    ``batches`` hold a key at most once per ``load``, which counts the loads from 0 at
    ``times``. Each batch row becomes the state of its key from ``load`` to ``until``, with
    ``create_dt``, ``update_dt`` and ``status``: how the merge treated the row.
    """
    loads = batches.sparkSession.createDataFrame(list(enumerate(times)), "load int, _time timestamp_ntz")
    order = Window.partitionBy(key).orderBy("load")
    now = F.struct(*tracked)
    before = F.lag(now).over(order)
    rows = (batches.join(F.broadcast(loads), "load")
            .withColumn("status", F.when(before.isNull(), INSERTED).when(before.eqNullSafe(now), UNTOUCHED).otherwise(UPDATED))
            .withColumn("until", F.coalesce(F.lead("load").over(order) - 1, F.lit(len(times) - 1)))
            .withColumn("create_dt", F.first("_time").over(order)))
    return rows.withColumn("update_dt", F.max(F.when(F.col("status") == UPDATED, F.col("_time"))).over(order)).drop("_time")


def write_snapshots(warehouse: Warehouse, table: str, states: DataFrame, loads: int) -> dict[int, str]:
    """Write the first ``loads`` loads' snapshots in one job; returns each one's folder.

    Loads before the table's first row have none.
    """
    until = F.least("until", F.lit(loads - 1))
    columns = [f.name for f in schemas.TABLES[table].fields]
    daily = (states.where(F.col("load") < loads)
             .withColumn("day", F.explode(F.sequence("load", until))).select("day", *columns))
    folder = warehouse.new_folder(table, "history")
    daily.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    first = states.agg(F.min("load")).first()[0]
    return {} if first is None else {i: f"{folder}/day={i}" for i in range(first, loads)}


def _publish(warehouse: Warehouse, states: dict[str, DataFrame], times: list[dt.datetime],
             tokens: list[str | None], problems: list[tuple[str, DataFrame]]) -> None:
    """Commit every load's snapshots; a load with a problem fails, and those after it too.

    ``problems`` are violations with their ``load``.
    """
    found = [(row["load"], f"{what}: {row.asDict()}") for what, rows in problems
             for row in rows.orderBy("load").limit(1).collect()]
    done, error = min(found, default=(len(times), None))
    if done:
        folders = {table: write_snapshots(warehouse, table, rows, done) for table, rows in states.items()}
        start = warehouse.next_load_id()
        warehouse.commit_all([
            Commit(start + i, "dimensions", tokens[i], times[i], {t: f[i] for t, f in folders.items() if i in f}, [])
            for i in range(done)])
    if error:
        raise LoadError(error)


def _repeated(batches: DataFrame, key: str) -> DataFrame:
    return batches.groupBy("load", key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def _dangling(batches: DataFrame, column: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Batch rows whose ``column`` names no parent that is known by then."""
    known = parents.groupBy(F.col(parent_key).alias(column)).agg(F.min("load").alias("since"))
    named = batches.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("load").alias("load"))
    return named.join(known, column, "left").where(F.col("since").isNull() | (F.col("since") > F.col("load")))


def source_history(inputs: RawInputs, warehouse: Warehouse, days: list[dt.date],
                   sources: tuple[str, ...] = schemas.SOURCES) -> DimensionHistory:
    """Merge each day's extracts of the sources: clients, then accounts, then cards.

    ``sources`` may stop early: accounts need clients, and cards need accounts. A day on
    which a key comes twice, or names an unknown client or account, raises
    :class:`LoadError`; the days before it are committed.
    """
    times = [dt.datetime.combine(day + dt.timedelta(days=1), dt.time()) for day in days]
    batches = {s: stored(source_batches(inputs.source(s), s, days), f"{s}-batches") for s in sources}
    problems = [(f"{DIMENSIONS[s][1]} twice in the {s} batch", _repeated(batches[s], DIMENSIONS[s][1])) for s in sources]
    for child, column, parent, what in (("accounts", "client", "clients", "account names unknown client"),
                                        ("cards", "account_num", "accounts", "card names unknown account")):
        if child in sources:
            problems.append((what, _dangling(batches[child], column, batches[parent], DIMENSIONS[parent][1])))
    states = {s: merged_states(batches[s], DIMENSIONS[s][1], DIMENSIONS[s][2], times) for s in sources}
    _publish(warehouse, {DIMENSIONS[s][0]: rows for s, rows in states.items()}, times, [None] * len(days), problems)
    return DimensionHistory(warehouse, days, states)


def terminal_history(inputs: RawInputs, warehouse: Warehouse) -> DimensionHistory:
    """Merge every terminal workbook in calendar order into the terminal dimension."""
    table, key, tracked, _ = DIMENSIONS["terminals"]
    scanned = scan_terminals(inputs.terminals)
    tokens = [r[0] for r in scanned.select("file_token").distinct().orderBy(token_date("file_token")).collect()]
    numbers = inputs.terminals.sparkSession.createDataFrame(list(enumerate(tokens)), "load int, file_token string")
    batches = stored(scanned.where(F.col(key).isNotNull()).join(F.broadcast(numbers), "file_token")
                     .select("load", key, *tracked), "terminal-batches")
    times = [load_time_of(token) for token in tokens]
    states = merged_states(batches, key, tracked, times)
    _publish(warehouse, {table: states}, times, tokens, [(f"{key} twice in a workbook", _repeated(batches, key))])
    return DimensionHistory(warehouse, [token_day(t) for t in tokens], {"terminals": states})


def change_summary(history: DimensionHistory) -> DataFrame:
    """``(source_table, batch_date, extracted, inserted, updated, untouched)``, for every day."""
    parts = None
    for source, states in history.states.items():
        days = states.sparkSession.createDataFrame(list(enumerate(history.days)), "load int, batch_date date")
        counted = states.groupBy("load").agg(F.count(F.lit(1)).alias("extracted"), *(
            F.count(F.when(F.col("status") == s, F.lit(1))).alias(s) for s in (INSERTED, UPDATED, UNTOUCHED)))
        part = days.join(counted, "load", "left").na.fill(0).select(
            F.lit(source).alias("source_table"), "batch_date", "extracted", INSERTED, UPDATED, UNTOUCHED)
        parts = part if parts is None else parts.unionByName(part)
    return parts

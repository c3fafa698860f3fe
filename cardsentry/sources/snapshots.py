"""Source-system snapshots and incremental extraction.

A source table is kept as row versions. The table as it stood at the end of a day
holds, per key, the version with the latest ``coalesce(update_dt, create_dt)`` not
after that day; a version with no dates at all is always present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.schemas import SEED_MARK

# Source table → (key column, source columns, staging rename).
SOURCE_LAYOUT = {
    "clients": ("client_id",
                ["client_id", "last_name", "first_name", "patronymic", "date_of_birth",
                 "passport_num", "passport_valid_to", "phone", "create_dt", "update_dt"],
                {}),
    "accounts": ("account",
                 ["account", "valid_to", "client", "create_dt", "update_dt"],
                 {"account": "account_num"}),
    "cards": ("card_num",
              ["card_num", "account", "create_dt", "update_dt"],
              {"account": "account_num"}),
}


def _changed(df: DataFrame) -> F.Column:
    return F.coalesce(F.col("update_dt"), F.col("create_dt"))


def source_snapshot(versions: DataFrame, source: str, day: dt.date | None,
                    rename: bool = True) -> DataFrame:
    """The source table as it stood at the end of ``day`` (all versions if None).

    One aggregation per key picks the latest qualifying version: a dated version
    beats an undated one, and later dates beat earlier ones. Exact repeats of a
    version collapse because they are equal. Nothing is stripped or converted.
    """
    key, columns, renames = SOURCE_LAYOUT[source]
    changed = _changed(versions)
    rows = versions
    if day is not None:
        rows = rows.where(changed.isNull() | (changed <= F.lit(day)))
    payload = [c for c in columns if c != key]
    picked = rows.groupBy(key).agg(
        F.max(F.struct(changed.isNotNull().alias("_dated"), changed.alias("_changed"),
                       *[F.col(c) for c in payload])).alias("_v"))
    out = picked.select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in payload])
    out = out.select(*columns)
    if rename:
        for old, new in renames.items():
            out = out.withColumnRenamed(old, new)
    return out


def changed_at(df: DataFrame) -> F.Column:
    """A snapshot row's change time: ``coalesce(update_dt, create_dt)`` at midnight."""
    return _changed(df).cast("timestamp_ntz")


def extract_changed(snapshot: DataFrame, mark: dt.datetime, latest: dt.datetime | None) -> DataFrame:
    """Rows of ``snapshot`` changed strictly after ``mark``.

    ``latest`` is the snapshot's latest change time (None when no row is dated): then
    every row is extracted. At the seed mark nothing has been loaded yet, so the
    first extract takes the whole snapshot, undated rows included; after that an
    undated row is never extracted again. The filter is written so that it can be
    pushed to the scan: ``update_dt > m OR (update_dt IS NULL AND create_dt > m)``.
    """
    if latest is None:
        return snapshot
    m = F.lit(mark)
    changed = ((F.col("update_dt").cast("timestamp_ntz") > m)
               | (F.col("update_dt").isNull() & (F.col("create_dt").cast("timestamp_ntz") > m)))
    if mark <= SEED_MARK:
        changed = changed | (F.col("update_dt").isNull() & F.col("create_dt").isNull())
    return snapshot.where(changed)


def source_incremental(snapshot: DataFrame, mark: dt.datetime = SEED_MARK
                       ) -> tuple[DataFrame, dt.datetime]:
    """Changed rows since ``mark`` and the mark to store once the load commits."""
    latest = snapshot.agg(F.max(changed_at(snapshot)).alias("m")).first()["m"]
    extracted = extract_changed(snapshot, mark, latest)
    return extracted, (mark if latest is None else latest)


def effective_on(versions: DataFrame, source: str, day: dt.date) -> DataFrame:
    """Snapshot rows that changed on ``day``: the versions dated exactly that day.

    A version dated ``day`` is always the latest one not after it (a key's versions
    have distinct dates), so no per-key aggregation is needed; exact repeats
    collapse. Renamed to staging columns like :func:`source_snapshot`.
    """
    _, columns, renames = SOURCE_LAYOUT[source]
    rows = (versions.where(_changed(versions) == F.lit(day))
            .select(*columns).dropDuplicates())
    for old, new in renames.items():
        rows = rows.withColumnRenamed(old, new)
    return rows


def version_intervals(versions: DataFrame, source: str) -> DataFrame:
    """Every row version with the days on which :func:`source_snapshot` returns it.

    ``key`` is the source's key. ``since`` is the version's first day, NULL for an undated
    one, which was always there; ``until`` is the day on which the next one replaces it.
    """
    key, columns, _ = SOURCE_LAYOUT[source]
    payload = [c for c in columns if c != key]
    dated = (versions.groupBy(F.col(key).alias("key"), _changed(versions).alias("since"))
             .agg(F.max(F.struct(*payload)).alias("v")))
    following = F.lead("since").over(Window.partitionBy("key").orderBy(F.asc_nulls_first("since")))
    return dated.select("key", "since", following.alias("until"), "v.*")

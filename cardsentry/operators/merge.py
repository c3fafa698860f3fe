"""Warehouse merges: type-1 dimension upserts and insert-if-absent appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERTED, UPDATED, UNTOUCHED = "inserted", "updated", "untouched"


def scd1_merge(target: DataFrame, batch: DataFrame, key: str, tracked: list[str],
               load_ts) -> tuple[DataFrame, DataFrame]:
    """Apply ``batch`` to a type-1 dimension; return ``(new_target, outcomes)``.

    A new key is inserted with ``create_dt = load_ts`` and NULL ``update_dt``. A key
    whose tracked values differ (NULL-safe, exact) is overwritten, keeps its
    ``create_dt`` and gets ``update_dt = load_ts``. Other keys, and keys absent from
    the batch, are untouched; nothing is deleted. ``batch`` must hold each key once.

    Only the target rows whose keys occur in the batch are joined with it (a
    semi-join, broadcast when the batch is small), and the unchanged rest is carried
    over with an anti-join on the changed keys, so a small daily batch never
    shuffles the whole dimension. ``outcomes`` is ``(key, status)`` per batch row.
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    matched = (target.join(batch.select(key), key, "left_semi")
               .select(key, *[F.col(c).alias(f"_old_{c}") for c in tracked],
                       F.col("create_dt").alias("_old_create"), F.lit(True).alias("_exists")))
    joined = batch.select(key, *tracked).join(matched, key, "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in tracked])
    status = (F.when(~exists, F.lit(INSERTED)).when(differs, F.lit(UPDATED))
              .otherwise(F.lit(UNTOUCHED)))
    judged = joined.withColumn("_status", status)
    changed = (judged.where(F.col("_status") != F.lit(UNTOUCHED))
               .select(key, *tracked,
                       F.when(exists, F.col("_old_create")).otherwise(ts).alias("create_dt"),
                       F.when(exists, ts).otherwise(F.lit(None).cast("timestamp_ntz"))
                       .alias("update_dt")))
    kept = target.join(changed.select(key), key, "left_anti")
    new_target = kept.select(key, *tracked, "create_dt", "update_dt").unionByName(changed)
    return new_target, judged.select(key, F.col("_status").alias("status"))


def append_unseen(existing: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not stored yet (insert-if-absent); reads only key columns."""
    return rows.join(existing.select(*keys), keys, "left_anti")


def first_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL key: the first by ``order`` ascending, NULLs last.

    It is the row with none before it. Asking for rank 1 instead would have Spark sort every
    input split as a whole before the shuffle, for nothing where keys are nearly unique.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (rows.where(F.col(key).isNotNull())
            .withColumn("_before", F.lag(key).over(w))
            .where(F.col("_before").isNull()).drop("_before"))

"""Integrity checks that stand in for keys, foreign keys and column rules.

Parquet tables enforce no constraints, so each constraint is a query returning its
violations; a load fails when a check it runs returns any row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.cleaning import (FILE_TIME_PATTERN, amount_is_bad, strip_text)


class LoadError(RuntimeError):
    """A check failed; the load it guards must not commit."""


def check_unique(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with their row count.

    A key with any NULL member forms no group, as with SQL unique constraints.
    """
    present = rows
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def check_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                     name: str) -> DataFrame:
    """Child values that name no parent row: ``(check_name, value, rows)``.

    Child values are counted before the anti-join, so the shuffle carries one row
    per distinct value; NULL children pass.
    """
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_column).alias("value")).distinct()
    return (counts.join(parents, "value", "left_anti")
            .select(F.lit(name).alias("check_name"), "value", "rows"))


def require_none(violations: DataFrame, what: str) -> None:
    """Raise :class:`LoadError` if ``violations`` has any row (reads at most one)."""
    found = violations.limit(1).collect()
    if found:
        raise LoadError(f"{what}: {found[0].asDict()}")


def column_violations(rows: DataFrame, table: str, required: list[str],
                      limits: dict[str, int]) -> DataFrame:
    """Counts of NULLs in ``required`` and of texts longer than ``limits``.

    One pass computes every count; the counts are then unpivoted and zero counts
    dropped: ``(table_name, column_name, rule, violations)``.
    """
    aggs: list[Column] = []
    labels: list[tuple[str, str, str]] = []
    for c in required:
        alias = f"r_{len(labels)}"
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(alias))
        labels.append((alias, c, "required"))
    for c, n in limits.items():
        alias = f"r_{len(labels)}"
        aggs.append(F.count(F.when(F.length(c) > F.lit(n), F.lit(1))).alias(alias))
        labels.append((alias, c, "max_length"))
    counted = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(alias).alias("violations"))
        for alias, col, rule in labels]))
    return (counted.select(stacked.alias("v"))
            .select(F.lit(table).alias("table_name"), "v.column_name", "v.rule",
                    "v.violations")
            .where(F.col("violations") > 0))


QUARANTINE_REASONS = ["null_id", "missing_time", "bad_time", "bad_amount", "long_value",
                      "missing_ref"]


def quarantine_reasons(raw: DataFrame, limit: int = 32) -> DataFrame:
    """Raw transaction lines that break a staging or fact column rule, with reasons.

    ``reasons`` lists the broken rules in a fixed order; lines breaking none are
    left out. A NULL amount is allowed; result texts are not judged.
    """
    tid, tdate = F.col("transaction_id"), F.col("transaction_date")
    card, term = strip_text("card_num"), strip_text("terminal")
    blank_time = tdate.isNull() | (strip_text(tdate) == "")
    checks = {
        "null_id": tid.isNull() | (tid == ""),
        "missing_time": blank_time,
        "bad_time": ~blank_time & ~F.coalesce(
            tdate.rlike(FILE_TIME_PATTERN) & tdate.try_cast("timestamp_ntz").isNotNull(),
            F.lit(False)),
        "bad_amount": amount_is_bad("amount"),
        "long_value": F.coalesce(
            (F.length(tid) > limit) | (F.length("oper_type") > limit)
            | (F.length("oper_result") > limit) | (F.length(card) > limit)
            | (F.length(term) > limit), F.lit(False)),
        "missing_ref": F.coalesce(card == "", F.lit(True)) | F.coalesce(term == "", F.lit(True)),
    }
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in checks.items()]),
                       lambda x: x.isNotNull())
    return (raw.select("transaction_id", "file_token", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))

"""Fraud rules given as data: patterns over each card's sequence of transactions.

A rule lists steps that successive rows must fill in turn. For every row the latest place
where a match of the first ``k`` steps could have begun follows from those of ``k - 1``
steps a few rows earlier, so all rules are worked out in windows over one sorted sequence.
The latest beginning is the only one that counts: a longer match takes more time and
holds every pair of amounts that the shorter one holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators import fraud
from cardsentry.schemas import REJECT, SUCCESS

ORDERS = ("falling", "rising", "any")


@dataclass(frozen=True)
class Step:
    """Between ``least`` and ``greatest`` successive rows of a type, a result or both."""

    least: int
    greatest: int
    oper_type: str | None = None
    oper_result: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.least <= self.greatest or self.greatest == 0:
            raise ValueError(f"a step can't take {self.least} to {self.greatest} rows")

    def accepts(self) -> Column:
        """Whether a row may belong to this step."""
        asked = {"oper_type": self.oper_type, "oper_result": self.oper_result}
        return reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(v)) for c, v in asked.items() if v is not None),
                      F.lit(True))


@dataclass(frozen=True)
class SequenceRule:
    """Steps to fill within ``seconds``, with amounts ``falling``, ``rising`` or in ``any`` order."""

    name: str
    seconds: int
    order: str
    steps: tuple[Step, ...]

    def __post_init__(self) -> None:
        if self.order not in ORDERS:
            raise ValueError(f"the amount order must be one of {', '.join(ORDERS)}")
        if all(s.least == 0 for s in self.steps):
            raise ValueError("a rule needs a step that asks for a row")


DEFAULT_RULES = (
    SequenceRule("amount_guessing", fraud.AMOUNT_CHAIN_SECONDS, "falling",
                 (Step(fraud.CHAIN_LENGTH, fraud.CHAIN_LENGTH, oper_result=REJECT), Step(1, 1, oper_result=SUCCESS))),
    SequenceRule("cash_out", 3600, "any",
                 (Step(1, 1, "DEPOSIT", SUCCESS), Step(1, 5, "WITHDRAW", SUCCESS))),
)


def halo_policy(rules: tuple[SequenceRule, ...]) -> fraud.SkewPolicy:
    """A policy for busy cards whose halo covers the longest rule."""
    return fraud.SkewPolicy(halo_seconds=max(fraud.CITY_HOP_SECONDS, *(r.seconds for r in rules)))


def _begin(rows: DataFrame, rule: SequenceRule, w: Window) -> DataFrame:
    """Add ``begin``, the first row of the shortest match that ends with each row.

    Neither the time limit nor the order of amounts is looked at here.
    """
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    # A shortest match never spends a row on optional steps at its beginning.
    first = next(k for k, s in enumerate(rule.steps) if s.least)
    rows = rows.withColumn("begin", F.lit(None).cast(rows.schema["me"].dataType))
    for k, step in enumerate(rule.steps[first:]):
        accepts = step.accepts() if rule.order == "any" else step.accepts() & F.col("amt").isNotNull()
        other = F.coalesce(F.max(F.when(~accepts, F.col("no"))).over(before), F.lit(0))
        rows = rows.withColumn("run", F.col("no") - other)
        if k == 0:
            begin = F.when(F.col("run") >= step.least, F.lag("me", step.least - 1).over(w))
        else:
            least = max(step.least, 1)
            ends = F.collect_list(F.when(F.col("begin").isNotNull(), F.struct("no", "begin"))).over(
                w.rowsBetween(-step.greatest, -least))
            begin = F.array_max(F.transform(
                F.filter(ends, lambda e: e["no"] >= F.col("no") - F.col("run")), lambda e: e["begin"]))
            if step.least == 0:
                begin = F.greatest(begin, F.col("begin"))
        rows = rows.withColumn("begin", begin)
    return rows


def sequence_matches(enriched: DataFrame, rules: tuple[SequenceRule, ...] = DEFAULT_RULES,
                     policy: fraud.SkewPolicy | None = None) -> DataFrame:
    """``(rule, trans_id, card_num, event_dt, first_trans_id, chain_rows)`` per match.

    A card's rows are ordered by ``(trans_date, trans_id)``. A row is flagged if successive
    rows that end with it fill the rule's steps, their amounts strictly follow its order and
    the first is at most ``seconds`` older. Of several matches the shortest counts. Rows
    without a time take no part; rows without an amount only if the order is ``any``.
    """
    rows = enriched.where(F.col("trans_date").isNotNull()).select(
        "card_num", "trans_date", "trans_id", "amt", "oper_type", "oper_result",
        *(c for c in enriched.columns if c in fraud.SEQUENCE_COLUMNS))
    w = fraud.sequence_window()
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    last = F.lag("amt").over(w)
    rows = (fraud.sequenced(rows, policy or halo_policy(rules))
            .withColumn("no", F.row_number().over(w))
            .withColumn("me", F.struct("no", F.col("trans_date").alias("at"), F.col("trans_id").alias("id")))
            .withColumn("falls", F.coalesce(F.col("amt") < last, F.lit(False)))
            .withColumn("rises", F.coalesce(F.col("amt") > last, F.lit(False)))
            # The latest row whose amount doesn't follow the one before it.
            .withColumn("falling", F.max(F.when(~F.col("falls"), F.col("no"))).over(before))
            .withColumn("rising", F.max(F.when(~F.col("rises"), F.col("no"))).over(before)))
    matches = []
    for rule in rules:
        rows = _begin(rows, rule, w)
        age = F.timestamp_diff("MICROSECOND", F.col("begin.at"), F.col("trans_date"))
        holds = age <= F.lit(rule.seconds * 1_000_000)
        if rule.order != "any":
            holds = holds & (F.col("begin.no") >= F.coalesce(F.col(rule.order), F.lit(0)))
        matches.append(F.when(holds, F.struct(
            F.lit(rule.name).alias("rule"), F.col("begin.id").alias("first_trans_id"),
            (F.col("no") - F.col("begin.no") + 1).alias("chain_rows"))))
        rows = rows.withColumn(f"match{len(matches)}", matches[-1])
    found = F.array_compact(F.array(*(f"match{k + 1}" for k in range(len(matches)))))
    return (rows.where(~F.col("seq_halo"))
            .select("trans_id", "card_num", F.col("trans_date").alias("event_dt"), F.explode(found).alias("m"))
            .select("m.rule", "trans_id", "card_num", "event_dt", "m.first_trans_id", "m.chain_rows"))

"""What blocking a card for a day after each flagged transaction would have done."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.fraud import RULE_FLAGS
from cardsentry.schemas import SUCCESS
from cardsentry.session import stored

BLOCK = "INTERVAL '24' HOUR"


def card_blocks(flagged: DataFrame) -> DataFrame:
    """``(rule, card_num, blocks)``: the flagged rows, in order, that start a block.

    ``flagged`` has ``rule``, ``card_num``, ``trans_date`` and ``trans_id``. A flagged row
    starts a block unless the block before it still holds. Only a card's distinct flagged
    times are gathered, at most one for each second of history.
    """
    times = flagged.groupBy("rule", "card_num", F.col("trans_date").alias("at")).agg(F.min("trans_id").alias("id"))
    runs = times.groupBy("rule", "card_num").agg(F.array_sort(F.collect_list(F.struct("at", "id"))).alias("times"))
    free = F.expr(f"""aggregate(times, slice(times, 1, 1), (blocks, t) ->
                      if(t.at > element_at(blocks, -1).at + {BLOCK}, concat(blocks, array(t)), blocks))""")
    return runs.select("rule", "card_num", free.alias("blocks"))


def blocking_backtest(judged: DataFrame, cases: DataFrame) -> DataFrame:
    """Per rule: blocks, blocked rows and money, and confirmed fraud stopped or missed.

    A flagged row goes through and blocks the card's later rows for 24 hours. Blocked rows
    start no block, but what other rows are flagged for stays as it was. ``any`` blocks
    whatever at least one rule flags. Every rule has a row, with zeros if it blocks nothing.
    """
    fraud = cases.where("is_fraud = 1").select(F.col("transaction_id").alias("trans_id")).distinct()
    flags = {rule: F.col(flag) for rule, (flag, _) in RULE_FLAGS.items()}
    flags["any"] = reduce(F.Column.__or__, flags.values())
    rules = F.array_compact(F.array(*(F.when(f, F.lit(r)) for r, f in flags.items())))
    paid = F.when(F.col("oper_result") == SUCCESS, F.col("amt"))
    rows = stored(judged.where(F.col("trans_date").isNotNull())
                  .join(fraud.withColumn("is_fraud", F.lit(True)), "trans_id", "left")
                  .select("card_num", "trans_date", "trans_id", paid.alias("paid"),
                          F.col("is_fraud").isNotNull().alias("is_fraud"), rules.alias("rules")), "judged")

    blocks = stored(card_blocks(rows.select("card_num", "trans_date", "trans_id", F.explode("rules").alias("rule"))),
                    "blocks")
    started = blocks.groupBy("rule").agg(F.sum(F.size("blocks")).alias("blocks"))
    # Blocks are over a day apart, so only the last one before a row can hold it.
    last = F.expr("element_at(filter(blocks, b -> b < struct(trans_date AS at, trans_id AS id)), -1)")
    blocked = (rows.join(blocks, "card_num")
               .where(F.expr("exists(blocks, b -> b < struct(trans_date AS at, trans_id AS id))"))
               .withColumn("last", last).where(F.expr(f"trans_date <= last.at + {BLOCK}"))
               .groupBy("rule").agg(F.count(F.lit(1)).alias("blocked_tx"), F.sum("paid").alias("blocked_amount"),
                                    F.count_if("is_fraud").alias("prevented_fraud")))
    total = rows.agg(F.count_if("is_fraud").alias("fraud"))
    per_rule = (total.select("fraud", F.explode(F.array(*map(F.lit, flags))).alias("rule"))
                .join(started, "rule", "left").join(blocked, "rule", "left"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("blocks", "blocked_tx", "prevented_fraud")}
    return per_rule.select(
        "rule", counts["blocks"].alias("blocks"), counts["blocked_tx"].alias("blocked_tx"),
        F.coalesce("blocked_amount", F.lit(0)).cast("decimal(28,2)").alias("blocked_amount"),
        counts["prevented_fraud"].alias("prevented_fraud"),
        (F.col("fraud") - counts["prevented_fraud"]).alias("missed_fraud"))

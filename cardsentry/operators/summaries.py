"""Small daily summaries of each terminal, which answer for any range of days.

A summary holds an exact count and two mergeable sketches, so its size is bounded however
many transactions the day has. Merging the summaries of several days gives the same
answers as one summary over all their transactions, within the sketches' error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import SUCCESS

CARD_BITS = 14  # distinct cards within about 0.8 % (one standard deviation)
AMOUNT_ITEMS = 800  # amounts within about 0.5 % of their rank


def daily_summaries(tx: DataFrame) -> DataFrame:
    """``(terminal, day, tx_count, cards, amounts)`` of transactions with a time, card and terminal.

    ``cards`` is a HyperLogLog sketch of the card numbers, ``amounts`` a KLL sketch of the
    successful amounts.
    """
    rows = tx.where(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
    amount = F.when(F.col("oper_result") == SUCCESS, F.col("amt").cast("double"))
    return rows.groupBy("terminal", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.hll_sketch_agg("card_num", CARD_BITS).alias("cards"),
        F.kll_sketch_agg_double(amount, AMOUNT_ITEMS).alias("amounts"))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """One profile per ``keys`` from all their summaries.

    ``tx_count`` is exact, ``cards_estimate`` the distinct cards, and ``p50`` and ``p95`` are
    successful amounts (null if there are none).
    """
    whole = summaries.groupBy(*keys).agg(
        F.sum("tx_count").alias("tx_count"), F.hll_union_agg("cards").alias("cards"),
        F.kll_merge_agg_double("amounts").alias("amounts"))
    some = F.kll_sketch_get_n_double("amounts") > 0
    quantile = {name: F.when(some, F.kll_sketch_get_quantile_double("amounts", F.lit(q))) for name, q in (("p50", 0.5), ("p95", 0.95))}
    return whole.select(*keys, "tx_count", F.hll_sketch_estimate("cards").cast("double").alias("cards_estimate"),
                        *(column.alias(name) for name, column in quantile.items()))


def range_profile(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each terminal's profile over the days from ``first`` to ``last``."""
    return merged(summaries.where(F.col("day").between(F.lit(first), F.lit(last))), "terminal")


def rolling_profiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every terminal and ``last_day`` with traffic, the profile of the ``days`` ending with it."""
    ends = summaries.select("terminal", F.col("day").alias("last_day"))
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return merged(summaries.withColumn("last_day", reached).join(ends, ["terminal", "last_day"]), "terminal", "last_day")

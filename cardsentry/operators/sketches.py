"""Approximate and sampled views of the transactions.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, frequent items for
heavy cards), so each task
keeps a fixed-size summary however many rows a terminal or operation type has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import SUCCESS


def approx_cards_per_terminal(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cards per terminal (relative standard deviation ``rsd``)."""
    return (tx.where(F.col("terminal").isNotNull()).groupBy("terminal")
            .agg(F.approx_count_distinct("card_num", rsd).cast("double").alias("cards_estimate")))


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of successful amounts per operation type.

    Rank error is at most ``1 / accuracy`` of each group's size; every returned value
    is an amount that occurs in the group.
    """
    rows = tx.where((F.col("oper_result") == F.lit(SUCCESS)) & F.col("amt").isNotNull())
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("oper_type").agg(q.alias("_q"))
            .select("oper_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_cards(tx: DataFrame, min_share: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """Cards holding at least ``min_share`` of all transactions, with their estimated share.

    One pass with a frequent-items sketch of at most ``tracked`` cards per task. Its error
    stays below four rows in ``tracked``, and cards that miss the share by no more than that
    may be reported too.
    """
    slack = 4 / tracked
    most = int(1 / (min_share - slack)) + 1
    top = (tx.where(F.col("card_num").isNotNull())
           .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(card_num, {most}, {tracked})").alias("top")))
    return (top.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("card_num"), (F.col("t.count") / F.col("n")).alias("est_share"))
            .where(F.col("est_share") >= min_share - slack))


def uniform_draw(seed: int, key: str):
    """A reproducible number in [0, 1) per key, independent of partitioning."""
    bits = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_for_review(tx: DataFrame, seed: int = 7, success_rate: float = 0.01,
                      other_rate: float = 0.1) -> DataFrame:
    """A reproducible stratified sample: successes at one rate, the rest at another.

    Each transaction is drawn independently from a hash of its id and the seed, so
    the same seed and input give the same sample on any cluster layout.
    """
    rate = F.when(F.col("oper_result") == F.lit(SUCCESS), F.lit(success_rate)) \
        .otherwise(F.lit(other_rate))
    return (tx.where(uniform_draw(seed, "trans_id") < rate)
            .select("trans_id", "trans_date", "amt", "card_num", "oper_result", "terminal"))

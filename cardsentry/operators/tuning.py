"""Reports that help to tune the fraud rules and to follow up what they flag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators import fraud
from cardsentry.schemas import REJECT, SUCCESS
from cardsentry.session import stored


def chain_length_events(enriched: DataFrame, lengths: tuple[int, ...] = (2, 3, 4, 5),
                        policy: fraud.SkewPolicy = fraud.DEFAULT_SKEW) -> DataFrame:
    """Amount-guessing events that each number of declined attempts would raise.

    One success may count for several lengths, since a longer run also ends in a shorter
    one. Every length has a row, with 0 where nothing matches.
    """
    rows = (enriched.where(F.col("trans_date").isNotNull())
            .select("card_num", "trans_date", "trans_id", "amt", "oper_result",
                    *(c for c in enriched.columns if c in fraud.SEQUENCE_COLUMNS)))
    w = fraud.sequence_window()
    before = [F.struct("oper_result", "amt", "trans_date")] + [
        F.lag(F.struct("oper_result", "amt", "trans_date"), k).over(w)
        for k in range(1, max(lengths) + 1)]
    runs = (fraud.sequenced(rows, policy)
            .select("seq_halo", *(c.alias(f"r{k}") for k, c in enumerate(before)))
            .where(~F.col("seq_halo") & (F.col("r0.oper_result") == SUCCESS)))

    def ends_run(length: int) -> F.Column:
        falling = [(F.col(f"r{k}.oper_result") == REJECT) & (F.col(f"r{k - 1}.amt") < F.col(f"r{k}.amt"))
                   for k in range(1, length + 1)]
        span = F.timestamp_diff("MICROSECOND", F.col(f"r{length}.trans_date"), F.col("r0.trans_date"))
        return reduce(F.Column.__and__, falling, span <= fraud.AMOUNT_CHAIN_SECONDS * 1_000_000)

    counts = runs.agg(*(F.count_if(ends_run(n)).alias(f"n{n}") for n in lengths))
    return counts.select(F.explode(F.array(*(
        F.struct(F.lit(n).alias("chain_length"), F.col(f"n{n}").alias("events"))
        for n in lengths))).alias("v")).select("v.*")


def terminal_hotspots(judged: DataFrame, min_tx: int = 20) -> DataFrame:
    """Terminals whose share of flagged transactions stands out from the others.

    A share stands out above the upper quartile by one and a half times the distance
    between the quartiles. Terminals with fewer than ``min_tx`` rows are left out
    throughout. ``flagged_cards`` tells a bad device from one bad card. ``judged`` should
    hold untimed rows too; they count as transactions that no rule flags.
    """
    flagged = reduce(F.Column.__or__, (F.col(flag) for flag, _ in fraud.RULE_FLAGS.values()))
    per_card = judged.groupBy("terminal", "card_num").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(flagged).alias("hits"))
    shares = stored(
        per_card.groupBy("terminal")
        .agg(F.sum("n").alias("tx_count"), F.sum("hits").alias("flagged_count"),
             F.count_if(F.col("hits") > 0).alias("flagged_cards"))
        .where(F.col("tx_count") >= min_tx)
        .withColumn("flagged_share", F.col("flagged_count") / F.col("tx_count")), "terminal-shares")
    # Equal shares are counted first, so the quartiles see one row per distinct share.
    same = shares.groupBy("flagged_share").agg(F.count(F.lit(1)).alias("n"))
    low, high = same.agg(F.percentile("flagged_share", [0.25, 0.75], F.col("n")).alias("q")).first()["q"] or (0.0, 0.0)
    return shares.where(F.col("flagged_share") > high + 1.5 * (high - low))

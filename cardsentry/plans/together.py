"""What several days' loads write, each step worked out for all days in one pass.

A day's load sees what the loads before it left. Here every row carries the ``load`` that
brings it, so "as it stood then" becomes a condition between two load numbers instead of a
run of jobs per day. The client side must stay the same over all these loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.cleaning import first_by
from cardsentry.operators import fraud
from cardsentry.operators.merge import append_unseen, first_per_key
from cardsentry.plans.incremental import hour_of, reached_hours
from cardsentry.plans.state import FACT_ORDER
from cardsentry.session import stored


def on_each_load(rows: DataFrame, loads: list[int], until: Column | None = None) -> DataFrame:
    """Repeat ``rows`` for every load from their own ``load`` to ``until`` (default: the last)."""
    since, last = F.greatest("load", F.lit(loads[0])), F.lit(loads[-1]) if until is None else until
    return rows.where(since <= last).withColumn("load", F.explode(F.sequence(since, last)))


def terminal_versions(stored: DataFrame, staged: DataFrame, key: str, tracked: list[str],
                      times: DataFrame, loads: list[int]) -> DataFrame:
    """The states of every terminal under type-1 merges, with the loads from ``load`` to ``until``.

    ``stored`` is the dimension before the first load, ``staged`` the rows of each ``load`` and
    ``times`` the loads' ``load_ts``. ``moved`` marks states whose city differs from the one
    before. As in a single merge, a row without a key is added anew.
    """
    columns = ["load", key, *tracked, "create_dt", "update_dt"]
    old = stored.withColumn("load", F.lit(loads[0] - 1).cast("long")).select(*columns)
    new = (staged.join(F.broadcast(times), "load").withColumn("create_dt", F.col("load_ts"))
           .withColumn("update_dt", F.lit(None).cast("timestamp_ntz")).select(*columns))
    rows = old.unionByName(new)
    last = F.lit(loads[-1]).cast("long")
    keyless = rows.where(F.col(key).isNull()).withColumn("until", last).withColumn("moved", F.lit(False))

    order = Window.partitionBy(key).orderBy("load")
    now, before = F.struct(*tracked), F.lag(F.struct(*tracked)).over(order)
    changes = (rows.where(F.col(key).isNotNull()).withColumn("_before", before)
               .where(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before"))))
    updated = F.max(F.when(F.col("_before").isNull(), F.col("update_dt")).otherwise(F.col("create_dt"))).over(order)
    states = (changes.withColumn("until", F.coalesce(F.lead("load").over(order) - 1, last))
              .withColumn("moved", F.col("_before").isNotNull()
                          & ~F.col("terminal_city").eqNullSafe(F.col("_before.terminal_city")))
              .withColumn("update_dt", updated).withColumn("create_dt", F.first("create_dt").over(order)))
    return states.drop("_before").unionByName(keyless)


def new_pairs(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Unseen blacklist pairs with the first ``load`` that lists them."""
    keys = ["passport_num", "entry_dt"]
    return append_unseen(stored, staged.groupBy(*keys).agg(F.min("load").alias("load")), keys)


def new_facts(stored: DataFrame, staged: DataFrame, cards: DataFrame, terminals: DataFrame) -> DataFrame:
    """Unseen transactions whose card and terminal are known to their ``load``; an id's first load counts."""
    since = terminals.groupBy(F.col("terminal_id").alias("terminal")).agg(F.min("load").alias("_since"))
    known = (staged.join(cards.select("card_num"), "card_num", "left_semi")
             .join(since, "terminal").where(F.col("_since") <= F.col("load")).drop("_since"))
    return append_unseen(stored, first_per_key(known, "trans_id", ["load", *FACT_ORDER]), ["trans_id"])


def older_rows(facts: DataFrame, added: DataFrame, pairs: DataFrame, terminals: DataFrame,
               profiles: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of earlier loads that a load judges again, or only needs beside others (``counts`` is false).

    Together with the load's own rows they are those that :func:`incremental.load_events` would
    choose. ``facts`` are all transactions with the ``load`` that stored them, ``added`` those of
    the loads at hand. ``days`` names the ``usual`` load of each ``day``, later days having later
    loads. Two rows that both came with their day's load and lie within an hour can only differ in
    load around midnight. So only rows after midnight, late or early ones and rows beside early
    ones can meet an earlier load's rows, and nobody looks for company of the others.
    """
    def placed(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("trans_date").isNotNull())
                .join(F.broadcast(days), F.to_date("trans_date") == F.col("day"), "left"))

    held = facts.where(F.col("trans_date").isNotNull()).withColumnRenamed("load", "since").withColumn("hour", hour_of())
    whole = profiles.join(pairs, "passport_num").select("load", "card_num").distinct()
    moved = terminals.where("moved").select("load", F.col("terminal_id").alias("terminal"))

    touch = ["load", "card_num", "trans_date"]
    usual = F.coalesce(F.col("load") == F.col("usual"), F.lit(False))
    early = stored(reached_hours(placed(facts).where(F.col("usual").isNull() | (F.col("load") < F.col("usual"))))
                   .select("card_num", "hour"), "early-hours")
    alone = usual & (F.hour("trans_date") > 0)
    touched = (placed(added).where(~alone).select(*touch)
               .unionByName(added.withColumn("hour", hour_of()).join(early, ["card_num", "hour"], "left_semi").select(*touch))
               .unionByName(held.join(moved, "terminal").where("since <= load").select(*touch)))
    hours = reached_hours(touched, "load").join(whole, ["load", "card_num"], "left_anti")
    near = held.join(hours, ["card_num", "hour"]).withColumnRenamed("target", "counts")
    every = held.join(whole, "card_num").withColumn("counts", F.lit(True))
    return near.unionByName(every).where("since < load").drop("since", "hour")


def report_rows(report: DataFrame, rows: DataFrame, pairs: DataFrame, terminals: DataFrame, profiles: DataFrame,
                times: DataFrame, skew: fraud.SkewPolicy) -> DataFrame:
    """Events that the loads add to ``report``, each with the first ``load`` that raises it.

    ``rows`` are the loads' own rows and :func:`older_rows`, ``terminals`` the
    :func:`terminal_versions`, and ``pairs`` all blacklist pairs with the load that brought them.
    """
    # A passport has few listing dates, so they travel with the card's profile.
    listings = pairs.groupBy("passport_num").agg(F.collect_list(F.struct("load", "entry_dt")).alias("listings"))
    known = F.filter("listings", lambda x: x["load"] <= F.col("load"))
    widths = fraud.bucket_widths(rows, skew)
    cities = terminals.select("terminal_id", "terminal_city", F.col("load").alias("from_load"), F.col("until").alias("to_load"))
    enriched = (fraud.enrich(fraud.sequenced(rows, skew, widths),
                             fraud.per_slot(profiles.join(listings, "passport_num", "left"), widths), cities,
                             keep=("counts", "load"), during=F.col("load").between(F.col("from_load"), F.col("to_load")))
                .withColumn("listed_from", F.array_min(F.transform(known, lambda x: x["entry_dt"]))).drop("listings"))
    events = fraud.rule_events(fraud.judge(enriched, skew, per=("load",)).where("counts"), keep=("load",))
    first = (events.groupBy("event_dt", "passport", "event_type")
             .agg(F.min(F.struct("load", first_by(["fio", "phone"]).alias("p"))).alias("_f"))
             .select("event_dt", "passport", "event_type", F.col("_f.load").alias("load"),
                     F.col("_f.p.v0").alias("fio"), F.col("_f.p.v1").alias("phone"))
             .join(F.broadcast(times.withColumnRenamed("load_ts", "report_dt")), "load"))
    return fraud.unseen_events(report, first)

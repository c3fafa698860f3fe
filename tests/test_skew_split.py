"""Splitting busy cards into time buckets never changes the rule results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import fraud
from cardsentry.plans.state import one_shot_state
from cardsentry.sources.inputs import read_inputs
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_forced_split_matches_plain_sequences(spark):
    state = one_shot_state(read_inputs(spark, data_dir("sf0.001")))
    plain = state.events(policy=fraud.DEFAULT_SKEW)
    for rows in (1, 5):
        split = fraud.SkewPolicy(task_rows=rows)
        assert rows_of_spark(state.events(policy=split)) == rows_of_spark(plain)


def test_every_busy_card_is_split_the_finer_the_more_rows_it_has(spark):
    rows = spark.range(6000).selectExpr(
        "if(id < 4000, 'A', if(id < 5990, 'B', 'C')) as card_num",
        "timestamp_ntz'2024-03-01' + make_dt_interval(0, 0, 0, (id % 1000) * 2000) as trans_date")
    widths = {r.card_num: r.seq_seconds for r in
              fraud.bucket_widths(rows, fraud.SkewPolicy(task_rows=500)).collect()}
    assert set(widths) == {"A", "B"}
    assert abs(widths["A"] - 2_000_000 / 8) < 2500 and abs(widths["B"] - 2_000_000 / 4) < 5000


@pytest.fixture
def shuffled_joins(spark):
    """Small tables are joined as large ones are: by shuffling both sides, without merging partitions."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_busy_card_is_joined_and_judged_by_many_tasks(spark, shuffled_joins):
    facts = spark.range(2000).selectExpr(
        "cast(id as string) as trans_id", "timestamp_ntz'2024-03-01' + make_dt_interval(0, 0, 0, id * 600) as trans_date",
        "'A' as card_num", "'PAYMENT' as oper_type", "cast(1 as decimal(18,2)) as amt", "'SUCCESS' as oper_result",
        "'T' || id % 2 as terminal")
    profiles = spark.sql("SELECT 'A' AS card_num, CAST(NULL AS DATE) AS valid_to, 'P' AS passport_num,"
                         " CAST(NULL AS DATE) AS passport_valid_to, 'N' AS fio, '1' AS phone")
    terminals = spark.sql("SELECT 'T0' AS terminal_id, 'X' AS terminal_city UNION ALL SELECT 'T1', 'Y'")
    policy = fraud.SkewPolicy(task_rows=20)
    widths = fraud.bucket_widths(facts, policy)
    judged = fraud.judge(fraud.enrich(fraud.sequenced(facts, policy, widths), fraud.per_slot(profiles, widths), terminals), policy)
    seen = judged.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_if("is_city_hop").alias("hops")).collect()
    assert sum(r.n for r in seen) == 2000 and sum(r.hops for r in seen) == 1999
    assert len(seen) > 1 and max(r.n for r in seen) < 1500

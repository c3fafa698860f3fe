"""Two states a day apart, on the made-up rows of the load tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

from cardsentry import jobs
from cardsentry.plans.state import FACT_COLUMNS, one_shot_state, states_around
from tests.compare import rows_of_spark
from tests.test_loads import build_inputs

CUT = dt.date(2024, 3, 1)


def test_one_pass_finds_the_facts_of_both_states(spark):
    raw = build_inputs(spark, tempfile.mkdtemp())
    late_card = spark.createDataFrame([("C9", "A1", dt.date(2024, 3, 2), None)], raw.cards.schema)
    raw = replace(raw, cards=raw.cards.unionByName(late_card))
    prev, new, fresh = states_around(raw, CUT)
    assert rows_of_spark(prev.facts) == rows_of_spark(one_shot_state(raw, CUT, CUT).facts.select(*FACT_COLUMNS))
    assert rows_of_spark(new.facts) == rows_of_spark(one_shot_state(raw).facts.select(*FACT_COLUMNS))
    assert {r.trans_id for r in fresh.collect()} == {"6", "7"}  # C9 became known; 7 was delivered later


def test_new_report_rows_do_not_read_the_lines_again(spark):
    folder = tempfile.mkdtemp()
    build_inputs(spark, folder)
    files = jobs.fraud_report_incremental(spark, folder).inputFiles()
    assert files and not [f for f in files if "card_transactions" in os.fspath(f)]

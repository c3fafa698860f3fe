"""Reports on a loaded warehouse, worked out by hand for two small days (see test_loads)."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from cardsentry import jobs
from cardsentry.operators.fraud import RULE_FLAGS
from tests.test_loads import build_inputs

PASSPORT, HOP, GUESS = (RULE_FLAGS[rule][1] for rule in ("passport", "city_hop", "amount_guessing"))


@pytest.fixture(scope="module")
def folder(spark):
    made = tempfile.mkdtemp()
    build_inputs(spark, made)
    return made


def test_quality_queries_after_a_catch_up(spark, folder):
    def rows(name):
        return [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]

    counts = [("dwh_dim_accounts", 1), ("dwh_dim_cards", 1), ("dwh_dim_clients", 1), ("dwh_dim_terminals", 2),
              ("dwh_fact_passport_blacklist", 1), ("dwh_fact_transactions", 6), ("rep_fraud", 8)]
    assert rows("qa_row_counts") == counts
    assert sorted(rows("qa_duplicates")) == [("dup_passport_blacklist", 0), ("dup_rep_fraud", 0), ("dup_trans_id", 0)]
    assert rows("qa_fraud_breakdown") == [(PASSPORT, 6), *sorted([(HOP, 1), (GUESS, 1)])]
    assert rows("qa_latest_report") == [(dt.datetime(2024, 3, 3),)]
    assert [r[0] for r in rows("batch_history")] == ["01032024", "02032024"]
    assert [r[:2] for r in rows("source_marks")] == [(s, dt.datetime(2020, 1, 1)) for s in ("accounts", "cards", "clients")]
    assert [r.trans_id for r in jobs.dropped_transactions(spark, folder).collect()] == ["6"]
    # Each day was judged with the same dimensions, so one load of everything finds the same events.
    assert rows("replay_vs_oneshot") == []
    run: dict[str, list] = {}
    for query, _, row in sorted(rows("quality_run")):
        run.setdefault(query, []).append(tuple(json.loads(row).values()))
    assert run["row_counts"] == counts and run["fraud_breakdown"] == rows("qa_fraud_breakdown")
    assert [r[0] for r in run["batch_history"]] == ["01032024", "02032024"]
    assert {q: len(r) for q, r in run.items()} == {"row_counts": 7, "duplicates": 3, "fraud_breakdown": 3, "latest_report": 1,
                                                   "source_marks": 3, "batch_history": 2}


def test_staging_holds_one_day(spark, folder):
    got = jobs.staging_replace(spark, folder, "02032024").collect()
    assert sorted(r.trans_id for r in got) == ["5", "7"]

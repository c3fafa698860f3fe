"""Delivered lines against stored ones, and the recovery of dropped ones (made-up rows, see test_loads)."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from cardsentry import jobs, jobs_sql
from cardsentry.operators.fraud import RULE_FLAGS
from cardsentry.plans import loads
from cardsentry.plans.warehouse import Warehouse
from cardsentry.sources.inputs import read_inputs
from cardsentry.sources.scans import scan_transactions
from tests.compare import assert_same, rows_of_spark
from tests.test_loads import TX, build_inputs

PASSPORT, HOP = (RULE_FLAGS[rule][1] for rule in ("passport", "city_hop"))
LATER = dt.datetime(2024, 3, 17)


@pytest.fixture(scope="module")
def folder(spark):
    made = tempfile.mkdtemp()
    build_inputs(spark, made)
    spark.createDataFrame([("T3", "POS", "Gamma", "addr 3", "02032024")],
                          "terminal_id string, terminal_type string, terminal_city string, "
                          "terminal_address string, file_token string").write.mode("append").parquet(f"{made}/terminal_snapshots.parquet")
    spark.createDataFrame([
        # T3 is not known before the second day; id 11 comes again with another amount.
        ("10", "2024-03-01 12:00:00", "5,00", "C1", "PAYMENT", "SUCCESS", "T3", "01032024"),
        ("11", "2024-03-01 13:00:00", "6,00", "C1", "PAYMENT", "REJECT", "T3", "01032024"),
        ("7", "2024-03-02 09:00:00", "70,00", "C1", "PAYMENT", "SUCCESS", "T1", "02032024"),
        ("1", "2024-03-01 10:00:00", "400,00", "C1", "PAYMENT", "REJECT", "T1", "02032024"),
        (None, "2024-03-02 09:30:00", None, "C1", "PAYMENT", "SUCCESS", "T1", "02032024"),
        (None, "2024-03-02 09:30:00", None, "C1", "PAYMENT", "SUCCESS", "T1", "02032024"),
        # The third day lacks its workbooks, so it is never loaded.
        ("11", "2024-03-01 13:00:00", "7,00", "C1", "PAYMENT", "REJECT", "T3", "03032024"),
        ("12", "2024-03-02 08:30:00", "8,00", "C1", "PAYMENT", "SUCCESS", "T2", "03032024"),
        ("13", "2024-03-03 08:30:00", "9,00", "C404", "PAYMENT", "SUCCESS", "T2", "03032024"),
    ], TX).write.mode("append").parquet(f"{made}/card_transactions.parquet")
    return made


def test_every_line_has_one_outcome(spark, folder):
    got = {(r.file_token, r.outcome): (r["lines"], r.amount) for r in jobs.load_reconciliation(spark, folder).collect()}
    assert got == {
        ("01032024", "stored"): (5, Decimal("1050.00")), ("01032024", "unknown_reference"): (3, Decimal("21.00")),
        ("02032024", "stored"): (1, Decimal("70.00")), ("02032024", "repeat"): (2, Decimal("470.00")),
        ("02032024", "conflict"): (1, Decimal("55.00")), ("02032024", "no_id"): (2, Decimal("0.00")),
        ("03032024", "not_loaded"): (3, Decimal("24.00"))}
    assert Counter(r.trans_id for r in jobs.dropped_transactions(spark, folder).collect()) == {"6": 1, "10": 1, "11": 1}


def test_outcomes_match_sql(spark, folder):
    assert_same(jobs.load_reconciliation(spark, folder), folder, jobs_sql.LOAD_RECONCILIATION_SQL)


def test_missed_transactions_are_stored_once(spark, folder):
    base, _ = jobs.caught_up(spark, folder)
    before = rows_of_spark(base.read("rep_fraud"))
    wh = base.branch(tempfile.mkdtemp() + "/wh")
    loader = loads.DailyLoader(wh, read_inputs(spark, folder))
    added = loader.recover_missed(LATER)
    facts = {r.trans_id: r.amt for r in wh.facts().collect()}
    assert set(facts) == {"1", "2", "3", "4", "5", "7", "10", "11", "12"} and facts["11"] == Decimal("6.00")
    # Id 12 in another city half an hour earlier turns the stored id 7 into a city hop.
    assert {(r.event_dt, r.event_type) for r in added.collect()} == {
        (dt.datetime(2024, 3, 1, 12), PASSPORT), (dt.datetime(2024, 3, 1, 13), PASSPORT),
        (dt.datetime(2024, 3, 2, 8, 30), PASSPORT), (dt.datetime(2024, 3, 2, 9), HOP)}
    assert {r.report_dt for r in added.collect()} == {LATER}
    report = rows_of_spark(Warehouse(spark, wh.root).read("rep_fraud"))
    assert report == before + rows_of_spark(added)
    assert wh.loaded_tokens() == base.loaded_tokens()
    assert loader.recover_missed(LATER).count() == 0 and wh.facts().count() == 9
    assert rows_of_spark(jobs.recover_missed_transactions(spark, folder)) == rows_of_spark(added)

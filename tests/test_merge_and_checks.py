"""Type-1 merges, insert-if-absent appends and the integrity checks on small rows.

All values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.operators.checks import (check_references, check_unique, column_violations,
                                         quarantine_reasons)
from cardsentry.operators.merge import append_unseen, first_per_key, scd1_merge
from tests.compare import rows_of_spark

T1 = dt.datetime(2024, 3, 2)
T2 = dt.datetime(2024, 3, 3)
DIM = "account_num string, valid_to date, client string, create_dt timestamp_ntz, update_dt timestamp_ntz"
BATCH = "account_num string, valid_to date, client string"


def test_scd1_insert_update_untouched(spark):
    target = spark.createDataFrame([
        ("A1", dt.date(2030, 1, 1), "K1", T1, None),
        ("A2", None, "K2", T1, None),
        ("A3", dt.date(2030, 1, 1), "K3", T1, None)], DIM)
    batch = spark.createDataFrame([
        ("A1", dt.date(2030, 1, 1), "K1"),        # unchanged
        ("A2", dt.date(2025, 1, 1), "K2"),        # NULL -> value: a change
        ("A4", None, "K4")], BATCH)               # new
    merged, outcomes = scd1_merge(target, batch, "account_num", ["valid_to", "client"], T2)
    got = {r.account_num: r for r in merged.collect()}
    assert got["A1"].update_dt is None and got["A1"].create_dt == T1
    assert got["A2"].update_dt == T2 and got["A2"].create_dt == T1
    assert got["A3"].update_dt is None                      # absent from batch: untouched
    assert got["A4"].create_dt == T2 and got["A4"].update_dt is None
    assert {r.account_num: r.status for r in outcomes.collect()} == {
        "A1": "untouched", "A2": "updated", "A4": "inserted"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A1", "A2", "A3", "A4"]),
                          st.sampled_from([None, "K1", "K2"])), min_size=1, max_size=4,
                unique_by=lambda t: t[0]))
def test_scd1_applying_a_batch_twice_changes_nothing(spark, rows):
    target = spark.createDataFrame([("A1", None, "K1", T1, None), ("A2", None, None, T1, None)], DIM)
    batch = spark.createDataFrame([(k, None, c) for k, c in rows], BATCH)
    once, _ = scd1_merge(target, batch, "account_num", ["valid_to", "client"], T2)
    once = spark.createDataFrame(once.collect(), DIM)
    twice, outcomes = scd1_merge(once, batch, "account_num", ["valid_to", "client"], T2)
    assert rows_of_spark(twice) == rows_of_spark(once)
    assert {r.status for r in outcomes.collect()} == {"untouched"}


def test_first_per_key_sorts_no_rows_before_the_shuffle(spark):
    rows = spark.range(10).selectExpr("cast(id as string) as trans_id", "id as amt")
    plan = first_per_key(rows, "trans_id", ["amt"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "WindowGroupLimit" not in plan


def test_append_unseen_and_first_per_key(spark):
    stored = spark.createDataFrame([("1", 10)], "trans_id string, amt int")
    rows = spark.createDataFrame([("1", 99), ("2", 5), ("2", 3), (None, 1)],
                                 "trans_id string, amt int")
    first = first_per_key(rows, "trans_id", ["amt"])
    assert sorted(tuple(r) for r in first.collect()) == [("1", 99), ("2", 3)]
    assert [tuple(r) for r in append_unseen(stored, first, ["trans_id"]).collect()] == [("2", 3)]


def test_unique_and_reference_checks_ignore_nulls(spark):
    rows = spark.createDataFrame([("t", "1"), ("t", "1"), ("t", None), ("t", None), ("u", "1")],
                                 "file_token string, trans_id string")
    dup = [tuple(r) for r in check_unique(rows, ["file_token", "trans_id"]).collect()]
    assert dup == [("t", "1", 2)]
    child = spark.createDataFrame([("K1",), ("K9",), ("K9",), (None,)], "client string")
    parent = spark.createDataFrame([("K1",)], "client_id string")
    got = [tuple(r) for r in check_references(child, "client", parent, "client_id", "x").collect()]
    assert got == [("x", "K9", 2)]


def test_column_violations_count_per_rule(spark):
    rows = spark.createDataFrame([(None, "a" * 17), ("K1", "b")], "client_id string, client string")
    got = {(r.column_name, r.rule): r.violations for r in
           column_violations(rows, "accounts", ["client_id"], {"client": 16}).collect()}
    assert got == {("client_id", "required"): 1, ("client", "max_length"): 1}


def test_quarantine_reasons_in_fixed_order(spark):
    # Deliberately broken lines, made up for the test.
    raw = spark.createDataFrame([
        ("", "31/02/2024 12:00", "12,3,4", "   ", "PAYMENT", "SUCCESS", "T1", "01032024"),
        ("2", "  ", None, "C1", "PAYMENT", "SUCCESS", "T" * 40, "01032024"),
        ("3", "2024-03-01 10:00:00", "1,50", "C1", "PAYMENT", "SUCCESS", "T1", "01032024"),
    ], "transaction_id string, transaction_date string, amount string, card_num string, "
       "oper_type string, oper_result string, terminal string, file_token string")
    got = {r.transaction_id: r.reasons for r in quarantine_reasons(raw).collect()}
    assert got == {"": ["null_id", "bad_time", "bad_amount", "missing_ref"],
                   "2": ["missing_time", "long_value"]}

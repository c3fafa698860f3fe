"""Boundary cases of the four fraud rules, on small hand-built enriched rows.

Every case runs twice: with ordinary card sequences and with every card forced into
one-hour buckets with halos, the layout used for very busy cards. Both must flag the
same transactions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardsentry.operators import fraud

SCHEMA = ("trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
          "amt decimal(18,2), oper_result string, terminal string, terminal_city string, "
          "valid_to date, passport_num string, passport_valid_to date, fio string, "
          "phone string, listed_from date")

SPLIT_ALL = fraud.SkewPolicy(task_rows=1)
POLICIES = {"plain": fraud.DEFAULT_SKEW, "split": SPLIT_ALL}


def ts(day: int, hh: int, mm: int = 0, ss: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm, ss)


def row(tid, when, result="SUCCESS", city="A", amt="100", card="C1", valid_to=None,
        passport_valid_to=None, listed_from=None):
    return (tid, when, card, "PAYMENT", Decimal(amt) if amt is not None else None, result,
            "T1", city, valid_to, "P1", passport_valid_to, "Name", "+7", listed_from)


def flagged(spark, rows, flag, policy):
    df = spark.createDataFrame(rows, SCHEMA)
    judged = fraud.judge(df, POLICIES[policy])
    return sorted(r.trans_id for r in judged.where(flag).select("trans_id").collect())


@pytest.fixture(params=sorted(POLICIES))
def policy(request):
    return request.param


def test_passport_expiry_day_is_valid(spark, policy):
    d10 = dt.date(2024, 1, 10)
    rows = [row("a", ts(10, 23, 59, 59), passport_valid_to=d10),
            row("b", ts(11, 0), result="REJECT", passport_valid_to=d10)]
    assert flagged(spark, rows, "is_passport", policy) == ["b"]


def test_blacklisted_from_listing_day(spark, policy):
    rows = [row("a", ts(9, 23, 59, 59), listed_from=dt.date(2024, 1, 10)),
            row("b", ts(10, 0), listed_from=dt.date(2024, 1, 10))]
    assert flagged(spark, rows, "is_passport", policy) == ["b"]


def test_contract_end_day_is_valid_and_null_never_ends(spark, policy):
    d10 = dt.date(2024, 1, 10)
    rows = [row("a", ts(10, 23, 59, 59), valid_to=d10),
            row("b", ts(11, 0), result="REJECT", valid_to=d10),
            row("c", ts(12, 0), card="C2", valid_to=None)]
    assert flagged(spark, rows, "is_contract", policy) == ["b"]


@pytest.mark.parametrize("rows,expected", [
    ([row("a", ts(1, 10), city="A"), row("b", ts(1, 11), city="B")], ["b"]),
    ([row("a", ts(1, 10), city="A"), row("b", ts(1, 11, 0, 1), city="B")], []),
    ([row("a", ts(1, 10), city="A"), row("b", ts(1, 10, 10), "REJECT", city="B"),
      row("c", ts(1, 10, 20), city="B")], ["c"]),
    ([row("a", ts(1, 10), city="A"), row("b", ts(1, 10, 10), city="B"),
      row("c", ts(1, 10, 20), city="B")], ["b"]),
    ([row("a", ts(1, 10), city="A"), row("b", ts(1, 10, 10), city=None),
      row("c", ts(1, 10, 20), city="B")], []),
    ([row("a", ts(1, 10), city="A"), row("b", ts(1, 10, 10), city="B", card="C2")], []),
    # across a bucket boundary: midnight and the start of an hour
    ([row("a", ts(1, 23, 30), city="A"), row("b", ts(2, 0, 10), city="B")], ["b"]),
    ([row("a", ts(1, 9, 59), city="A"), row("b", ts(1, 10, 0, 30), city="B"),
      row("c", ts(1, 10, 59), city="A")], ["b", "c"]),
    # the exact city text counts
    ([row("a", ts(1, 10), city="A"), row("b", ts(1, 10, 5), city="a")], ["b"]),
])
def test_city_hop(spark, policy, rows, expected):
    assert flagged(spark, rows, "is_city_hop", policy) == expected


def chain(amounts, results, minutes, start=(1, 10, 0)):
    base = ts(*start)
    return [row(f"r{i}", base + dt.timedelta(minutes=m), result=res, amt=a)
            for i, (a, res, m) in enumerate(zip(amounts, results, minutes))]


R, S = "REJECT", "SUCCESS"


@pytest.mark.parametrize("rows,expected", [
    (chain(["400", "300", "200", "100"], [R, R, R, S], [0, 5, 10, 20]), ["r3"]),
    (chain(["400", "300", "200", "100"], [R, R, R, S], [0, 5, 10, 20.0166667]), []),
    (chain(["400", "300", "300", "100"], [R, R, R, S], [0, 1, 2, 3]), []),
    (chain(["300", "200", "100"], [R, R, S], [0, 1, 2]), []),
    (chain(["50", "400", "300", "200", "100"], [R, R, R, R, S], [0, 1, 2, 3, 4]), ["r4"]),
    (chain(["400", "300", "250", "200", "100"], [R, R, "PENDING", R, S], [0, 1, 2, 3, 4]), []),
    (chain(["400", "300", "200", None], [R, R, R, S], [0, 1, 2, 3]), []),
    # a chain that spans midnight
    (chain(["400", "300", "200", "100"], [R, R, R, S], [0, 5, 10, 15], start=(1, 23, 50)),
     ["r3"]),
])
def test_amount_guessing(spark, policy, rows, expected):
    assert flagged(spark, rows, "is_amount_guess", policy) == expected


def test_one_event_per_key_even_on_two_cards(spark):
    # An expired passport and two transactions in the same second on two cards.
    d = dt.date(2024, 1, 1)
    rows = [row("a", ts(5, 10), card="C1", passport_valid_to=d),
            row("b", ts(5, 10), card="C2", passport_valid_to=d)]
    events = fraud.rule_events(fraud.judge(spark.createDataFrame(rows, SCHEMA)))
    report = fraud.collapse_events(events, dt.datetime(2024, 2, 1))
    assert report.count() == 1


def test_rows_without_time_raise_nothing(spark, policy):
    rows = [row("a", None, passport_valid_to=dt.date(2020, 1, 1), valid_to=dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, SCHEMA)
    assert fraud.judge(df, POLICIES[policy]).count() == 0


def test_split_plan_has_no_cartesian_or_python(spark):
    rows = [row("a", ts(1, 10)), row("b", ts(1, 11), city="B")]
    plan = fraud.judge(spark.createDataFrame(rows, SCHEMA), SPLIT_ALL)._jdf \
        .queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan

"""Old transactions judged by the data of their own day, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from cardsentry import schemas
from cardsentry.plans.hindsight import hindsight_events
from cardsentry.plans.state import one_shot_state
from cardsentry.sources.inputs import RawInputs

D = dt.date


def inputs(spark, lines, terminals, clients, accounts) -> RawInputs:
    """Made-up inputs: one card per account, named like it."""
    return RawInputs(
        spark.createDataFrame([(*x, "01032024") for x in lines],
                              "transaction_id string, transaction_date string, amount string, card_num string, "
                              "oper_type string, oper_result string, terminal string, file_token string"),
        spark.createDataFrame([(t, "POS", city, None, token) for t, city, token in terminals],
                              "terminal_id string, terminal_type string, terminal_city string, "
                              "terminal_address string, file_token string"),
        spark.createDataFrame([], "entry_date date, passport string, file_token string"),
        spark.createDataFrame([(c, "A", "B", None, None, f"p-{c}", valid, None, D(2024, 1, 1), upd)
                               for c, valid, upd in clients],
                              "client_id string, last_name string, first_name string, patronymic string, "
                              "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
                              "create_dt date, update_dt date"),
        spark.createDataFrame([(a, valid, c, D(2024, 1, 1), upd) for a, valid, c, upd in accounts],
                              "account string, valid_to date, client string, create_dt date, update_dt date"),
        spark.createDataFrame([(a, a, D(2024, 1, 1), None) for a in sorted({a for a, *_ in accounts})],
                              "card_num string, account string, create_dt date, update_dt date"))


def test_each_side_is_found(spark):
    raw = inputs(
        spark,
        [("1", "2024-02-20 10:00:00", "5", "renewed", "PAYMENT", "SUCCESS", "T1"),
         ("2", "2024-02-20 10:00:00", "5", "closed", "PAYMENT", "SUCCESS", "T1"),
         ("3", "2024-02-20 10:00:00", "5", "expired", "PAYMENT", "SUCCESS", "T1"),
         ("4", "2024-02-20 10:10:00", "5", "expired", "PAYMENT", "SUCCESS", "T2"),
         ("5", "no time", "5", "renewed", "PAYMENT", "SUCCESS", "T1")],
        # T2 stood in T1's city until the end of February.
        [("T1", "X", "15022024"), ("T2", "X", "15022024"), ("T1", "X", "01032024"), ("T2", "Y", "01032024")],
        # The first client's passport had expired and was renewed later.
        [("c1", D(2024, 2, 1), None), ("c1", D(2034, 1, 1), D(2024, 3, 1)), ("c2", None, None),
         ("c3", D(2024, 2, 1), None)],
        # The second account's end was moved back after the transaction.
        [("renewed", None, "c1", None), ("closed", None, "c2", None),
         ("closed", D(2024, 2, 10), "c2", D(2024, 3, 5)), ("expired", None, "c3", None)])
    got = {(r.trans_id, r.event_type): r.side for r in hindsight_events(raw, one_shot_state(raw)).collect()}
    assert got == {("1", schemas.EVENT_PASSPORT): "missed", ("2", schemas.EVENT_CONTRACT): "hindsight",
                   ("4", schemas.EVENT_CITY): "hindsight"}

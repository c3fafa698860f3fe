"""Histories in one pass against merging one batch after the other.

All keys and values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from dataclasses import replace

import pytest

from cardsentry.operators.checks import LoadError
from cardsentry.operators.merge import scd1_merge
from cardsentry.plans.dimensions import change_summary, merged_states, source_history
from cardsentry.plans.warehouse import Warehouse
from cardsentry.sources.inputs import RawInputs
from tests.compare import rows_of_spark

D = dt.date
DAYS = [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3)]
TIMES = [dt.datetime(2024, 3, d) for d in (2, 3, 4)]
CLIENT = ("client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
          "passport_num string, passport_valid_to date, phone string, create_dt date, update_dt date")


def test_states_equal_merging_each_batch(spark):
    rnd = random.Random(4)
    rows = [(load, f"k{k}", rnd.choice([None, "a", "b"]), rnd.choice([None, 1]))
            for load in range(3) for k in range(30) if rnd.random() < 0.6]
    batches = spark.createDataFrame(rows, "load int, k string, x string, y int")
    states = merged_states(batches, "k", ["x", "y"], TIMES)
    target = spark.createDataFrame([], "k string, x string, y int, create_dt timestamp_ntz, update_dt timestamp_ntz")
    for load, time in enumerate(TIMES):
        target, outcomes = scd1_merge(target, batches.where(f"load = {load}").drop("load"), "k", ["x", "y"], time)
        now = states.where(f"load <= {load} and until >= {load}")
        assert rows_of_spark(now.select(target.columns)) == rows_of_spark(target)
        assert rows_of_spark(states.where(f"load = {load}").select("k", "status")) == rows_of_spark(outcomes)


@pytest.fixture
def inputs(spark):
    clients = [("K1", "Old", None, None, None, "P1", None, None, D(2020, 1, 1), None),
               ("K1", "New", None, None, None, "P1", None, None, D(2020, 1, 1), D(2024, 3, 3)),
               ("K2", "Late", None, None, None, "P2", None, None, D(2024, 3, 2), None),
               ("K3", "Undated", None, None, None, "P3", None, None, None, None)]
    accounts = [("A1", None, "K1", D(2020, 1, 1), None), ("A2", None, "K2", D(2024, 3, 2), None)]
    return RawInputs(None, None, None, spark.createDataFrame(clients, CLIENT),
                     spark.createDataFrame(accounts, "account string, valid_to date, client string, create_dt date, update_dt date"),
                     spark.createDataFrame([("C1", "A1", None, None)], "card_num string, account string, create_dt date, update_dt date"))


def test_every_load_leaves_its_snapshot(spark, inputs):
    wh = Warehouse(spark, tempfile.mkdtemp() + "/wh")
    history = source_history(inputs, wh, DAYS)
    names = [{r.client_id: r.last_name for r in wh.read_path("dwh_dim_clients", c.written["dwh_dim_clients"]).collect()}
             for c in Warehouse(spark, wh.root).commits()]
    assert names == [{"K1": "Old", "K3": "Undated"}, {"K1": "Old", "K2": "Late", "K3": "Undated"},
                     {"K1": "New", "K2": "Late", "K3": "Undated"}]
    counts = {(r.source_table, r.batch_date.day): tuple(r)[2:] for r in change_summary(history).collect()}
    assert counts[("clients", 1)] == (2, 2, 0, 0) and counts[("clients", 3)] == (1, 0, 1, 0)
    # Without any dated card, every extract takes all cards again.
    assert [counts[("cards", d)] for d in (1, 2, 3)] == [(1, 1, 0, 0), (1, 0, 0, 1), (1, 0, 0, 1)]


@pytest.mark.parametrize("fault", ["client", "repeat"])
def test_a_failing_day_keeps_the_days_before(spark, inputs, fault):
    if fault == "client":
        extra = spark.createDataFrame([("A3", None, "K2", D(2024, 3, 1), None), ("A4", None, "K9", D(2024, 3, 2), None)], inputs.accounts.schema)
        # A3 names a client that is only known a day later.
        broken, days = replace(inputs, accounts=inputs.accounts.union(extra)), 0
    else:
        extra = spark.createDataFrame([("K2", "Other", None, None, None, "P9", None, None, D(2024, 3, 2), None)], CLIENT)
        broken, days = replace(inputs, clients=inputs.clients.union(extra)), 1
    wh = Warehouse(spark, tempfile.mkdtemp() + "/wh")
    with pytest.raises(LoadError, match="unknown client" if fault == "client" else "twice"):
        source_history(broken, wh, DAYS)
    assert len(Warehouse(spark, wh.root).commits()) == days

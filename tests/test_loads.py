"""Day-by-day loads on a tiny hand-built input folder.

All names, cards and passports below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.checks import LoadError
from cardsentry.plans import loads
from cardsentry.plans.warehouse import Warehouse
from cardsentry.sources.inputs import read_inputs
from tests.compare import rows_of_spark

D = dt.date
TX = ("transaction_id string, transaction_date string, amount string, card_num string, "
      "oper_type string, oper_result string, terminal string, file_token string")


def build_inputs(spark, folder, client_of_account="K1"):
    tx = [
        ("1", "2024-03-01 10:00:00", "400,00", "C1", "PAYMENT", "REJECT", "T1", "01032024"),
        ("2", "2024-03-01 10:05:00", "300,00", "C1", "PAYMENT", "REJECT", "T1", "01032024"),
        ("3", "2024-03-01 10:10:00", "200,00", "C1", "PAYMENT", "REJECT", "T1", "01032024"),
        ("4", "2024-03-01 10:15:00", "100,00", " C1 ", "PAYMENT", "SUCCESS", "T1", "01032024"),
        ("5", "2024-03-01 10:40:00", "50,00", "C1", "PAYMENT", "SUCCESS", "T2", "01032024"),
        ("6", "2024-03-01 11:00:00", "10,00", "C9", "PAYMENT", "SUCCESS", "T1", "01032024"),
        # day two: a corrected amount for id 5 and a new transaction
        ("5", "2024-03-01 10:40:00", "55,00", "C1", "PAYMENT", "SUCCESS", "T2", "02032024"),
        ("7", "2024-03-02 09:00:00", "70,00", "C1", "PAYMENT", "SUCCESS", "T1", "02032024"),
    ]
    terms = [("T1", "POS", "Alpha", "addr 1", "01032024"), ("T2", "ATM", "Beta", "addr 2", "01032024"),
             ("T1", "POS", "Alpha", "addr 1", "02032024"), ("T2", "ATM", "Beta", "addr 2", "02032024")]
    black = [(D(2024, 2, 1), "P1", "01032024"), (D(2024, 2, 1), "P1", "02032024")]
    clients = [("K1", "Ivanov", "Ivan", None, D(1980, 1, 1), "P1", D(2030, 1, 1), "+70000000001",
                D(2020, 1, 1), None)]
    accounts = [("A1", D(2030, 1, 1), client_of_account, D(2020, 1, 1), None)]
    cards = [("C1", "A1", D(2020, 1, 1), None)]
    landing = [(f"{kind}_{tok}.{ext}", 10, dt.datetime(2024, 3, int(tok[:2]) + 1, h))
               for tok in ("01032024", "02032024")
               for kind, ext, h in (("transactions", "txt", 1), ("terminals", "xlsx", 2),
                                    ("passport_blacklist", "xlsx", 3))]
    frames = {
        "card_transactions": spark.createDataFrame(tx, TX),
        "terminal_snapshots": spark.createDataFrame(
            terms, "terminal_id string, terminal_type string, terminal_city string, "
                   "terminal_address string, file_token string"),
        "blacklist_entries": spark.createDataFrame(
            black, "entry_date date, passport string, file_token string"),
        "src_clients": spark.createDataFrame(
            clients, "client_id string, last_name string, first_name string, patronymic string, "
                     "date_of_birth date, passport_num string, passport_valid_to date, "
                     "phone string, create_dt date, update_dt date"),
        "src_accounts": spark.createDataFrame(
            accounts, "account string, valid_to date, client string, create_dt date, update_dt date"),
        "src_cards": spark.createDataFrame(
            cards, "card_num string, account string, create_dt date, update_dt date"),
        "landing_files": spark.createDataFrame(
            landing, "file_name string, size_bytes bigint, modified_at timestamp_ntz"),
        "fraud_cases": spark.createDataFrame(
            [], "case_id bigint, transaction_id string, opened_at timestamp_ntz, "
                "channel string, is_fraud int"),
    }
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return read_inputs(spark, folder)


@pytest.fixture(scope="module")
def inputs(spark):
    return build_inputs(spark, tempfile.mkdtemp())


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp() + "/wh")


def snapshot(wh):
    names = ["dwh_dim_clients", "dwh_dim_accounts", "dwh_dim_cards", "dwh_dim_terminals",
             "dwh_fact_transactions", "dwh_fact_passport_blacklist", "rep_fraud",
             "meta_source_load", "meta_file_load"]
    fresh = Warehouse(wh.spark, wh.root)
    return {n: rows_of_spark(fresh.read(n)) for n in names}


def with_later_days(spark, raw):
    """Two more days: a terminal moves, an older transaction arrives late and completes a city
    hop, a new terminal appears, and the passport is listed from an earlier day. All made up."""
    tx = spark.createDataFrame([
        ("8", "2024-03-02 09:30:00", "20,00", "C1", "PAYMENT", "SUCCESS", "T2", "03032024"),
        ("9", "2024-03-03 09:00:00", "90,00", "C1", "PAYMENT", "SUCCESS", "T3", "03032024"),
        ("9", "2024-03-03 09:00:00", "91,00", "C1", "PAYMENT", "SUCCESS", "T1", "04032024"),
        ("10", "2024-03-04 09:00:00", "15,00", "C1", "PAYMENT", "SUCCESS", "T3", "04032024")], TX)
    terms = spark.createDataFrame([
        ("T1", "POS", "Gamma", "addr 1", "03032024"), ("T2", "ATM", "Beta", "addr 2", "03032024"),
        ("T1", "POS", "Gamma", "addr 5", "04032024"), ("T3", "ATM", "Beta", "addr 3", "04032024")], raw.terminals.schema)
    black = spark.createDataFrame([(D(2024, 1, 5), "P1", "04032024")], raw.blacklist.schema)
    landing = spark.createDataFrame([
        (f"{kind}_{token}", 10, dt.datetime(2024, 3, 5)) for kind, token in (
            (kind, f"{day}032024.{ext}") for day in ("03", "04")
            for kind, ext in (("transactions", "txt"), ("terminals", "xlsx"), ("passport_blacklist", "xlsx")))],
        raw.landing.schema)
    return replace(raw, transactions=raw.transactions.unionByName(tx), terminals=raw.terminals.unionByName(terms),
                   blacklist=raw.blacklist.unionByName(black), landing=raw.landing.unionByName(landing))


def test_days_loaded_together_judge_again_only_what_new_rows_reach(spark, inputs, monkeypatch):
    raw, source_day = with_later_days(spark, inputs), D(2024, 3, 4)
    wh = new_warehouse(spark)
    loads.catch_up(loads.DailyLoader(wh, raw), raw.landing, source_day=source_day)
    again = {}
    for day in wh.day_loads()[1:]:
        ids = [{r.trans_id for r in spark.read.parquet(day.written[name]).collect()} if name in day.written else set()
               for name in ("judged_rows", "dwh_fact_transactions")]
        assert not ids[0] & ids[1]   # a load's own rows are not stored a second time
        again[day.file_token] = ids[0]
    assert again["02032024"] == set() and "7" in again["03032024"]   # 8 arrives late, after 7

    report, alone, load_day = rows_of_spark(wh.read("rep_fraud")), [], loads.DailyLoader.load_day
    monkeypatch.setattr(loads.DailyLoader, "load_day",
                        lambda self, token, **kw: alone.append(token) or load_day(self, token, **kw))
    wh.reset()
    loads.catch_up(loads.DailyLoader(wh, raw), raw.landing, source_day=source_day)
    assert alone == [] and rows_of_spark(wh.read("rep_fraud")) == report   # unchanged sources: no day loads alone


def test_a_failing_day_among_many_keeps_those_before(spark, inputs):
    raw = with_later_days(spark, inputs)
    # A workbook that names a terminal twice, made up for this test.
    twice = raw.terminals.where("file_token = '03032024'")
    wh = new_warehouse(spark)
    run = loads.catch_up(loads.DailyLoader(wh, replace(raw, terminals=raw.terminals.unionByName(twice))),
                         raw.landing, source_day=D(2024, 3, 4))
    assert run.loaded == ["01032024", "02032024"] and run.failed == "03032024"
    assert Warehouse(spark, wh.root).loaded_tokens() == {"01032024", "02032024"}


@pytest.mark.parametrize("step", ["stage", "merge", "facts", "report", "marks"])
def test_interrupted_day_is_invisible_and_retried(spark, inputs, step):
    whole = new_warehouse(spark)
    loads.catch_up(loads.DailyLoader(whole, inputs), inputs.landing, source_day=D(2024, 3, 2))

    wh = new_warehouse(spark)
    loader = loads.DailyLoader(wh, inputs)
    loader.load_day("01032024", source_day=D(2024, 3, 2))
    before = snapshot(wh)
    run = loads.catch_up(loader, inputs.landing, source_day=D(2024, 3, 2),
                         stop_at=("02032024", step))
    assert run.failed == "02032024"
    assert snapshot(wh) == before
    loads.catch_up(loads.DailyLoader(Warehouse(spark, wh.root), inputs), inputs.landing,
                   source_day=D(2024, 3, 2))
    assert snapshot(wh) == snapshot(whole)


def test_unknown_client_fails_the_day_and_changes_nothing(spark):
    broken = build_inputs(spark, tempfile.mkdtemp(), client_of_account="K404")
    wh = new_warehouse(spark)
    with pytest.raises(LoadError):
        loads.DailyLoader(wh, broken).load_day("01032024")
    assert Warehouse(spark, wh.root).commits() == []


def test_reset_keeps_client_side_tables_and_marks(spark, inputs):
    wh = new_warehouse(spark)
    loader = loads.DailyLoader(wh, inputs)
    loads.catch_up(loader, inputs.landing, source_day=D(2024, 3, 2))
    report = rows_of_spark(wh.read("rep_fraud"))
    wh.reset()
    assert wh.read("dwh_fact_transactions").count() == 0
    assert wh.read("rep_fraud").count() == 0 and wh.ledger().count() == 0
    assert wh.read("dwh_dim_clients").count() == 1 and wh.read("meta_source_load").count() == 3
    loads.catch_up(loader, inputs.landing, source_day=D(2024, 3, 2))
    assert rows_of_spark(wh.read("rep_fraud")) == report
    assert wh.read("stg_clients").where(F.lit(True)).count() == 0   # marks kept: nothing re-extracted


def test_bad_amount_is_raised_and_earlier_days_stay(spark):
    folder = tempfile.mkdtemp()
    raw = build_inputs(spark, folder)
    # A broken amount, made up for this test.
    bad = raw.transactions.withColumn("amount", F.when(
        F.col("file_token") == "02032024", F.lit("12x")).otherwise(F.col("amount")))
    wh = new_warehouse(spark)
    with pytest.raises(Exception, match="12x"):
        loads.catch_up(loads.DailyLoader(wh, replace(raw, transactions=bad)), raw.landing,
                       source_day=D(2024, 3, 2))
    assert Warehouse(spark, wh.root).loaded_tokens() == {"01032024"}
    run = loads.catch_up(loads.DailyLoader(wh, raw), raw.landing, source_day=D(2024, 3, 2))
    assert run.loaded == ["02032024"]


def test_setup_is_repeatable(spark):
    wh = new_warehouse(spark)
    assert loads.setup(wh) is True
    assert loads.setup(wh) is False
    marks = sorted((r.source_table, r.last_update_dt) for r in wh.read("meta_source_load").collect())
    assert marks == [(s, dt.datetime(1900, 1, 1)) for s in ("accounts", "cards", "clients")]


def test_incremental_report_equals_full_rejudge(spark):
    from tests.conftest import data_dir
    raw = read_inputs(spark, data_dir("sf0.001"))
    first = ["15022024", "16022024", "17022024", "18022024", "19022024", "20022024",
             "21022024"]
    listing = raw.landing.where(F.regexp_extract("file_name", r"_([0-9]{8})\.", 1).isin(first))
    reports = []
    for judge_all in (False, True):
        wh = new_warehouse(spark)
        # sources read as of each token's own day, so dimensions change between days
        loader = loads.DailyLoader(wh, raw, judge_all=judge_all)
        for token in loads.complete_tokens(listing):
            loader.load_day(token)
        reports.append(rows_of_spark(Warehouse(spark, wh.root).read("rep_fraud")))
    assert reports[0] == reports[1] and sum(reports[0].values()) > 0


def test_a_load_reads_only_the_days_it_reaches(spark, inputs, monkeypatch):
    wh = new_warehouse(spark)
    loader = loads.DailyLoader(wh, inputs)
    loader.load_day("01032024", source_day=D(2024, 3, 2))
    read, facts = [], wh.facts

    def recorded(where=None, also=None):
        rows = facts(where, also)
        if where is not None:
            read.append(rows)
        return rows

    monkeypatch.setattr(wh, "facts", recorded)
    loader.load_day("02032024", source_day=D(2024, 3, 2))
    for rows in read:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "trans_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    # The day names one stored id again; its own transaction reaches no hour of the day before.
    assert [rows.count() for rows in read] == [5, 1]

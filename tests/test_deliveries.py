"""Days loaded from the delivered files themselves. All file contents are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
import tracemalloc

import pytest

from cardsentry.plans import loads
from cardsentry.plans.warehouse import Warehouse
from cardsentry.sources import deliveries
from cardsentry.sources.files import _as_date, sheet_rows
from tests.test_files import write_xlsx

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"


@pytest.fixture(scope="module")
def folder() -> str:
    """Two complete days; the second holds an id that is too long. A third lacks files."""
    root = tempfile.mkdtemp()
    lines = {"01032024": "﻿terminal;note;" + HEADER.removesuffix(";terminal") + "\r\n"
                         'T1;"a;b";1;2024-03-01 10:00:00;5,5; K1 ;PAYMENT;SUCCESS\r\n\r\n'
                         "T1;;2;2024-03-01 11:00:00;;K1;PAYMENT;SUCCESS\r\n",
             "02032024": f"{HEADER}\n{'9' * 40};2024-03-02 10:00:00;x;K1;PAYMENT;SUCCESS;T1\n",
             "03032024": "no header that fits\n"}
    for token, text in lines.items():
        with open(os.path.join(root, f"transactions_{token}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    for token in ("01032024", "02032024"):
        write_xlsx(os.path.join(root, f"terminals_{token}.xlsx"),
                   [["terminal_id", "terminal_type", "terminal_city", "terminal_address"], ["T1", "POS", "X", None]])
        write_xlsx(os.path.join(root, f"passport_blacklist_{token}.xlsx"),
                   [["date", "passport"], [45351, "p1"], ["soon", "p2"]][:2 if token == "01032024" else 3])
    with open(os.path.join(root, "terminals_03032024.xlsx"), "wb") as f:
        f.write(b"not a workbook")
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("not a day file")
    return root


def test_each_file_is_checked(spark, folder):
    rows = deliveries.check_files(deliveries.decode_files(deliveries.list_deliveries(spark, folder))).collect()
    got = {(r.kind, r.file_token): (r.row_count, r.missing_values, r.long_values, r.bad_amounts, r.accepted)
           for r in rows}
    assert got == {
        ("transactions", "01032024"): (2, 0, 0, 0, True), ("transactions", "02032024"): (1, 0, 1, 1, False),
        ("transactions", "03032024"): (None, None, None, None, False),
        ("terminals", "01032024"): (1, 0, 0, 0, True), ("terminals", "02032024"): (1, 0, 0, 0, True),
        ("terminals", "03032024"): (None, None, None, None, False),
        ("passport_blacklist", "01032024"): (1, 0, 0, 0, True),
        ("passport_blacklist", "02032024"): (2, 1, 0, 0, False)}


def test_a_day_loads_whole_or_not_at_all(spark, folder):
    sources = {
        "clients": spark.createDataFrame(
            [("c1", "A", "B", None, None, "p1", None, None, dt.date(2024, 1, 1), None)],
            "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
            "passport_num string, passport_valid_to date, phone string, create_dt date, update_dt date"),
        "accounts": spark.createDataFrame([("a1", None, "c1", dt.date(2024, 1, 1), None)],
                                          "account string, valid_to date, client string, create_dt date, update_dt date"),
        "cards": spark.createDataFrame([("K1", "a1", dt.date(2024, 1, 1), None)],
                                       "card_num string, account string, create_dt date, update_dt date")}
    wh = Warehouse(spark, tempfile.mkdtemp() + "/wh")
    files = deliveries.list_deliveries(spark, folder)
    run = loads.load_files(wh, files, sources)
    assert run.loaded == ["01032024"] and run.failed == "02032024" and "not accepted" in run.error
    assert sorted((r.event_dt.hour, r.passport, r.fio) for r in wh.read("rep_fraud").collect()) == [
        (10, "p1", "A B"), (11, "p1", "A B")]
    again = loads.load_files(wh, files, sources)
    assert again.loaded == [] and wh.loaded_tokens() == {"01032024"}


def test_text_fields_equal_the_csv_reader(spark):
    lines = ['a;b;c', '"a;b";c;', '"x ""y"" z";5" wide;z', ';;', '"";" q ";\\', "; é ;\t;"]
    text = "\n".join([f"n{i};{line};x" for i, line in enumerate(lines)])
    content = (HEADER + "\n" + text).encode()
    files = spark.createDataFrame([("f", "transactions", "t", content), ("g", "transactions", "t", b"\xff" + content)],
                                  "file_path string, kind string, file_token string, content binary")
    got = deliveries.text_rows(files).collect()
    assert {r.file_path: r.readable for r in got if r.cells is None} == {"f": True, "g": False}
    want = [[v or None for v in (row + [""] * 7)[:7]] for row in csv.reader(io.StringIO(text), delimiter=";")]
    assert sorted((r.cells for r in got if r.cells), key=str) == sorted(want, key=str)


def test_only_whole_dates_are_dates():
    dates = {"45351": "2024-02-29", "45351.5": "2024-02-29", "2024-02-20": "2024-02-20", " 2024-02-20 10:15:00 ": "2024-02-20",
             "2024-02-20xyz": None, "20240220": None, "2024-02-31": None, "99999999999999999999": None, "soon": None, "": None}
    assert {text: _as_date(text) for text in dates} == dates


def test_a_long_sheet_is_read_as_a_stream():
    path = os.path.join(tempfile.mkdtemp(), "long.xlsx")
    write_xlsx(path, [["date", "passport"]] + [[45351, f"p{i % 100}"] for i in range(60_000)], shared=False)
    with open(path, "rb") as f:
        content = f.read()
    tracemalloc.start()
    assert sum(1 for _ in sheet_rows(content)) == 60_001
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3_000_000

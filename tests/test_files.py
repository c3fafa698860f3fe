"""Reading delivered files: text files by header name, workbooks by decoding XML."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from cardsentry.sources import files, scans


def write_xlsx(path: str, rows: list[list], shared: bool = True) -> None:
    """A minimal workbook: shared strings for text, numbers inline, one skipped cell."""
    strings: list[str] = []
    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")


def test_transaction_files_bind_by_header(spark):
    folder = tempfile.mkdtemp()
    # Made-up lines for the test; the second file lists its columns in another order.
    a = os.path.join(folder, "transactions_01032024.txt")
    b = os.path.join(folder, "transactions_02032024.txt")
    with open(a, "w") as f:
        f.write("transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n")
        f.write("1;2024-03-01 10:00:00;1046,40; 9000 0000 0000 0001 ;PAYMENT;SUCCESS;T1\n")
    with open(b, "w") as f:
        f.write("terminal;oper_result;oper_type;card_num;amount;transaction_date;transaction_id\n")
        f.write("T2;REJECT;WITHDRAW;9000 0000 0000 0002;5,5;2024-03-02 11:00:00;2\n")
    raw = files.read_transaction_files(spark, [a, b])
    got = {r.trans_id: r for r in scans.scan_transactions(raw).collect()}
    assert got["1"].card_num == "9000 0000 0000 0001" and str(got["1"].amt) == "1046.40"
    assert got["2"].terminal == "T2" and got["2"].file_token == "02032024"
    assert got["2"].trans_date == dt.datetime(2024, 3, 2, 11)


def test_workbooks_decode_strings_numbers_and_dates(spark):
    folder = tempfile.mkdtemp()
    t = os.path.join(folder, "terminals_01032024.xlsx")
    write_xlsx(t, [["terminal_id", "terminal_type", "terminal_city", "terminal_address"],
                   [" T1 ", "POS", "Город", None],
                   [12345, "ATM", None, "ул. Тестовая, 1"]])
    p = os.path.join(folder, "passport_blacklist_01032024.xlsx")
    write_xlsx(p, [["date", "passport"], [45351, "0001 000001"], ["2024-02-20", "0002 000002"]],
               shared=False)
    terms = scans.scan_terminals(files.read_terminal_workbooks(spark, [t]))
    rows = {r.terminal_id: r for r in terms.collect()}
    assert rows["T1"].terminal_city == "Город" and rows["T1"].terminal_address is None
    assert rows["12345"].terminal_type == "ATM" and rows["12345"].file_token == "01032024"
    black = scans.scan_blacklist(files.read_blacklist_workbooks(spark, [p]))
    got = sorted((r.passport_num, r.entry_dt) for r in black.collect())
    assert got == [("0001 000001", dt.date(2024, 2, 29)), ("0002 000002", dt.date(2024, 2, 20))]
    assert black.where(F.col("file_token") != "01032024").count() == 0

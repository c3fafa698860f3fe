"""Readers for the delivered files themselves.

* Transaction files are ``;``-separated text with a header row. Each file is read on
  its own and its columns are taken **by header name**, because a fixed schema would
  bind by position and silently swap reordered columns. Every value stays text.
* Terminal and blacklist files are ``.xlsx`` workbooks. They are listed with the
  binary-file source and decoded on the executors with ``mapInArrow``: the first
  sheet's XML is read with ``zipfile`` and ``xml.etree``. That covers shared and
  inline strings, skipped cells, numeric cells and date serials. Work is spread per
  file.

The output matches the raw input tables (``card_transactions``,
``terminal_snapshots``, ``blacklist_entries``), so the scans apply unchanged.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.scans import TERMINAL_FILE_COLUMNS, TRANSACTION_FILE_COLUMNS

TOKEN_IN_NAME = r"_([0-9]{8})\.[A-Za-z]+$"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EXCEL_EPOCH = dt.date(1899, 12, 30)
_LAST_SERIAL = (dt.date(9999, 12, 31) - _EXCEL_EPOCH).days


def read_transaction_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of ``transactions_DDMMYYYY.txt`` files as text columns plus ``file_token``."""
    frames = []
    for path in paths:
        df = (spark.read.option("header", True).option("sep", ";")
              .option("inferSchema", False).option("encoding", "UTF-8").csv(path))
        missing = [c for c in TRANSACTION_FILE_COLUMNS if c not in df.columns]
        if missing:
            raise ValueError(f"{path}: header lacks {missing}")
        frames.append(df.select(*TRANSACTION_FILE_COLUMNS,
                                F.regexp_extract(F.col("_metadata.file_name"), TOKEN_IN_NAME, 1)
                                .alias("file_token")))
    return reduce(DataFrame.unionByName, frames)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    return reduce(lambda acc, ch: acc * 26 + (ord(ch) - 64), letters, 0) - 1


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of one tag, each freed once the next is asked for."""
    with book.open(part) as stream:
        inside: list[ElementTree.Element] = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                inside.append(element)
                continue
            inside.pop()
            if element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                inside[-1].clear()


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Cells of a workbook's first sheet as text, row by row (blank cells are None).

    The sheet is read as a stream: only its shared texts and one row are held.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    names = set(book.namelist())
    texts = f"{{{_NS['m']}}}t"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        shared = ["".join(t.text or "" for t in si.iter(texts)) for si in _elements(book, "xl/sharedStrings.xml", "si")]
    sheet = "xl/worksheets/sheet1.xml"
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        first = ElementTree.fromstring(book.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        rid = first.get(f"{{{_NS['r']}}}id") if first is not None else None
        for rel in rels.findall("p:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                sheet = target if target.startswith("xl/") else f"xl/{target}"
    for row in _elements(book, sheet, "row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref, kind, v = c.get("r"), c.get("t"), c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(texts))
            else:
                value = v.text if v is not None else None
            cells[_column_index(ref) if ref else i] = value
        yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def _as_text(value: str | None) -> str | None:
    """Numeric cells that hold whole numbers lose the ``.0`` a float would print."""
    if value is None:
        return None
    if re.fullmatch(r"-?\d+\.0+", value):
        return value.split(".")[0]
    return value


def _as_date(value: str | None) -> str | None:
    """A workbook date as ``yyyy-MM-dd``: a serial number, or ISO text with or without a time.

    Anything else, such as a number beyond the last serial day, is no date and gives None.
    """
    text = (value or "").strip()
    if re.fullmatch(r"\d+(\.\d+)?", text):
        days = int(text.partition(".")[0])
        return (_EXCEL_EPOCH + dt.timedelta(days=days)).isoformat() if days <= _LAST_SERIAL else None
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text).date().isoformat()
    except ValueError:
        return None


def read_workbooks(spark: SparkSession, paths: list[str], columns: list[str],
                   date_columns: tuple[str, ...] = ()) -> DataFrame:
    """First-sheet rows of ``.xlsx`` files, by header name, plus ``file_token``.

    Every listed column is text; ``date_columns`` are normalised to ISO dates.
    """
    out_cols = [*columns, "file_token"]
    schema = pa.schema([(c, pa.string()) for c in out_cols])
    spark_schema = ", ".join(f"`{c}` string" for c in out_cols)

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                rows = sheet_rows(content)
                header = [(h or "").strip() for h in next(rows, [])]
                where = {h: i for i, h in enumerate(header)}
                token = re.search(TOKEN_IN_NAME, path)
                data = {c: [] for c in out_cols}
                for r in rows:
                    if all(v is None for v in r):
                        continue
                    for c in columns:
                        i = where.get(c)
                        v = r[i] if i is not None and i < len(r) else None
                        data[c].append(_as_date(v) if c in date_columns else _as_text(v))
                    data["file_token"].append(token.group(1) if token else None)
                yield pa.RecordBatch.from_pydict(data, schema=schema)

    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", "content").mapInArrow(decode, spark_schema)


def read_terminal_workbooks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``terminals_DDMMYYYY.xlsx`` files as the raw terminal table."""
    return read_workbooks(spark, paths, list(TERMINAL_FILE_COLUMNS))


def read_blacklist_workbooks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``passport_blacklist_DDMMYYYY.xlsx`` files as the raw blacklist table."""
    df = read_workbooks(spark, paths, ["date", "passport"], date_columns=("date",))
    return df.select(F.col("date").cast("date").alias("entry_date"), "passport", "file_token")

"""Daily deliveries as whole files: decoding, checking, and typed raw tables.

A table of files has one row per file with ``file_path``, ``size_bytes``, ``modified_at``
and ``content``; :func:`list_deliveries` makes one from a folder. Several offices may
deliver files of the same day. Text files are split and parsed by built-in functions;
workbooks are decoded on the executors, one after another. Both give one row per data row,
and every later step is an ordinary DataFrame.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry import schemas
from cardsentry.functions.cleaning import amount_is_bad, strip_text
from cardsentry.sources import scans
from cardsentry.sources.files import _as_date, _as_text, sheet_rows
from cardsentry.sources.landing import name_parts

COLUMNS = {"transactions": scans.TRANSACTION_FILE_COLUMNS, "terminals": scans.TERMINAL_FILE_COLUMNS,
           "blacklist": scans.BLACKLIST_FILE_COLUMNS}
BATCH_ROWS = 10_000
# After each separator a field in quotes, in which a doubled quote stands for one, or plain text.
QUOTED_OR_PLAIN = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*)'
UNREADABLE = (ValueError, KeyError, IndexError, AttributeError, OverflowError, NotImplementedError,
              zipfile.BadZipFile, ElementTree.ParseError, EOFError, zipfile.zlib.error)
_ROWS = pa.schema([("file_path", pa.string()), ("kind", pa.string()), ("file_token", pa.string()),
                   ("readable", pa.bool_()), ("cells", pa.list_(pa.string()))])


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` as a table of files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")


def listing_of(files: DataFrame) -> DataFrame:
    """A landing listing ``(file_name, size_bytes, modified_at)`` of a table of files."""
    return files.select(F.regexp_extract("file_path", r"([^/]+)\z", 1).alias("file_name"), "size_bytes",
                        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))


def _fields(line: Column) -> Column:
    """The fields of a ``;``-separated line; quotes around a whole field are taken off."""
    found = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(QUOTED_OR_PLAIN), F.lit(1))
    bare = F.transform(found, lambda f: F.when(
        f.rlike('(?s)^".*"\\z') & (F.length(f) > 1),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(F.contains(line, F.lit('"')), bare).otherwise(F.split(line, ";"))


def text_rows(files: DataFrame) -> DataFrame:
    """Rows of UTF-8 transaction files like those of :func:`decode_files`.

    Columns are found by the names in each file's first line that isn't blank. A file
    that isn't UTF-8, is empty or lacks a column isn't readable and has no data rows. Lines
    are dealt anew once they are split, so that a large file is parsed by many tasks.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    lines = F.filter(F.split(text, r"\r\n|\n|\r"), lambda line: strip_text(line) != "")
    files = files.select("file_path", "kind", "file_token", lines.alias("lines"),
                         F.is_valid_utf8(F.col("content").cast("string")).alias("valid"))
    names = F.transform(_fields(F.get("lines", F.lit(0))), strip_text)
    places = F.array(*(F.array_position(names, c).cast("int") for c in COLUMNS["transactions"]))
    files = files.withColumn("places", places)
    readable = F.coalesce(F.col("valid") & ~F.array_contains("places", 0), F.lit(False))
    kinds = [F.col(c) for c in ("file_path", "kind", "file_token")]
    told = files.select(*kinds, readable.alias("readable"), F.lit(None).cast("array<string>").alias("cells"))
    split = files.where(readable).select(*kinds, "places", F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
    fields = split.hint("rebalance").withColumn("fields", _fields(F.col("line")))
    cells = F.transform("places", lambda i: F.nullif(F.get("fields", i - 1), F.lit("")))
    return told.unionByName(fields.select(*kinds, F.lit(None).cast("boolean").alias("readable"), cells.alias("cells")))


def workbook_rows(kind: str, content: bytes) -> Iterator[list[str | None]]:
    """A workbook's data rows with the kind's columns in order, found by header name.

    Empty cells are None. A file that is empty, is no workbook or lacks a column raises one
    of ``UNREADABLE``, possibly after some rows.
    """
    rows = sheet_rows(content)
    header = [(name or "").strip() for name in next(rows, [])]
    places = [header.index(name) for name in COLUMNS[kind]]
    for row in rows:
        cells = [(row[i] if i < len(row) else None) or None for i in places]
        if any(row):
            yield [_as_date(v) if name == "date" else _as_text(v) for name, v in zip(COLUMNS[kind], cells)]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            path, kind, token, content = (column[i].as_py() for column in batch.columns)
            rows: list[tuple] = []
            readable = True
            try:
                for cells in workbook_rows(kind, content):
                    rows.append((path, kind, token, None, cells))
                    if len(rows) == BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROWS)],
                                                         schema=_ROWS)
                        rows = []
            except UNREADABLE:
                readable = False
            rows.append((path, kind, token, readable, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROWS)], schema=_ROWS)


def decode_files(files: DataFrame) -> DataFrame:
    """Every data row of the day files: ``file_path``, ``kind``, ``file_token``, ``cells``.

    Each file also has one row without cells, which says whether it is ``readable``. Files
    with other names are left out.
    """
    name = F.regexp_extract("file_path", r"([^/]+)\z", 1)
    kind, token = name_parts(name)
    wanted = files.select("file_path", kind.alias("kind"), token.alias("file_token"), "content")
    books = (wanted.where(F.col("kind").isin("terminals", "blacklist")).repartition("file_path")
             .mapInArrow(_decode, "file_path string, kind string, file_token string, readable boolean, "
                                  "cells array<string>"))
    return books.unionByName(text_rows(wanted.where(F.col("kind") == "transactions")))


def raw_rows(decoded: DataFrame, kind: str) -> DataFrame:
    """The decoded rows of one kind as its raw input table, with ``file_path``."""
    rows = decoded.where((F.col("kind") == kind) & F.col("cells").isNotNull())
    named = [F.col("cells")[i].alias(name) for i, name in enumerate(COLUMNS[kind])]
    rows = rows.select(*named, "file_token", "file_path")
    if kind == "blacklist":
        iso = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("date"))
        rows = rows.withColumn("date", iso.try_cast("date"))
    return rows


def check_files(decoded: DataFrame) -> DataFrame:
    """One row per day file: its data rows and the values that break a rule of the load.

    A file that can't be read has NULL counts. ``accepted`` files break no rule.
    """
    scan = {"transactions": scans.scan_transactions, "terminals": scans.scan_terminals,
            "blacklist": scans.scan_blacklist}

    def counts(kind: str) -> DataFrame:
        required, limits = schemas.COLUMN_RULES[kind]
        raw = raw_rows(decoded, kind)
        bad = amount_is_bad("amount") if kind == "transactions" else F.lit(False)
        rows = scan[kind](raw.withColumn("bad_amount", bad), keep=("file_path", "bad_amount"))
        missing = [F.count_if(F.col(c).isNull()) for c in required]
        long = [F.count_if(F.length(c) > n) for c, n in limits.items()]
        return rows.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("row_count"), reduce(F.Column.__add__, missing).alias("missing_values"),
            reduce(F.Column.__add__, long).alias("long_values"), F.count_if("bad_amount").alias("bad_amounts"))

    found = reduce(DataFrame.unionByName, map(counts, COLUMNS))
    names = ["row_count", "missing_values", "long_values", "bad_amounts"]
    files = decoded.where(F.col("readable").isNotNull()).join(found, "file_path", "left").select(
        "file_path", F.when(F.col("kind") == "blacklist", "passport_blacklist").otherwise(F.col("kind")).alias("kind"),
        "file_token", *(F.when(F.col("readable"), F.coalesce(c, F.lit(0))).alias(c) for c in names))
    faults = F.col("missing_values") + F.col("long_values") + F.col("bad_amounts")
    return files.withColumn("accepted", F.coalesce(faults == 0, F.lit(False)))

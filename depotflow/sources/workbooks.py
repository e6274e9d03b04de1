"""Task workbooks (.xlsx) decoded on the executors into the task_sheets / task_rows shape.

Spark has no spreadsheet source, so each file is decoded by a small function over its bytes with the
standard library: the sheet list, shared and inline strings, and sparse rows and cells. Sheets are read as
streams and their rows handed on in batches, so a task holds a workbook's file and its shared strings but
never a whole sheet. Every cell is kept as text, and the first row of a sheet is its header row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from typing import IO, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.operators import assign_dense_ids, running_aggregate, stored
from depotflow.settings import fresh_dir

DECODED = "sheet_pos int, sheet_name string, row_no int, cells array<string>"
#: Cells that are handed to Spark at once.
BATCH_CELLS = 100_000
# What a file raises that is no workbook, or not all of one.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, LookupError, ElementTree.ParseError)


class Workbooks(NamedTuple):
    """Decoded workbooks: their sheets and rows, and the files that could not be read."""

    sheets: DataFrame
    rows: DataFrame
    unreadable: DataFrame


def _column_index(ref: str) -> int:
    n = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(letter) - 64)
    return n - 1


def _text(item) -> str:
    """The text of a string item with its formatted runs joined; phonetic hints are left out."""
    return "".join(t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t"))


def plain_number(text: str) -> str:
    """The shortest plain decimal of a stored number: '1500.0' gives '1500', '99.90' gives '99.9'."""
    try:
        number = Decimal(text)
    except InvalidOperation:
        return text
    if not number.is_finite():
        return text
    return str(int(number)) if number == number.to_integral_value() else format(Decimal(repr(float(text))), "f")


def _cell_text(cell, shared: list[str]) -> str | None:
    """A cell as text; empty cells, empty text and errors are null."""
    kind, stored = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return _text(inline) or None if inline is not None else None
    if not stored or kind == "e":
        return None
    if kind == "s":
        return shared[int(stored)] or None
    if kind == "b":
        return "TRUE" if stored == "1" else "FALSE"
    return plain_number(stored) if kind == "n" else stored


def _elements(xml: IO[bytes], *path: str) -> Iterator[ElementTree.Element]:
    """The elements at ``path`` below the root, one by one. Each is dropped before the next is read."""
    above: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(xml, ("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if 0 < len(above) <= len(path):
            if [e.tag.rpartition("}")[2] for e in (*above[1:], element)] == list(path):
                yield element
            above[-1].remove(element)


def _sheet_rows(xml: IO[bytes], shared: list[str]) -> Iterator[list[str | None]]:
    """The rows from the first to the last filled one, each up to its last filled cell; blank ones are empty."""
    row_no = last_filled = 0
    for row in _elements(xml, "sheetData", "row"):
        row_no = int(row.get("r", row_no + 1))
        cells: dict[int, str] = {}
        column = -1
        for cell in row.iterfind("{*}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            value = _cell_text(cell, shared)
            if value is not None:
                cells[column] = value
        if cells:
            if row_no <= last_filled:
                raise LookupError(f"row {row_no} comes after row {last_filled}")
            yield from ([] for _ in range(last_filled + 1, row_no))
            yield [cells.get(i) for i in range(max(cells) + 1)]
            last_filled = row_no


def decode_workbook(data: bytes) -> Iterator[tuple[int, str, Iterator[list[str | None]]]]:
    """``(sheet_pos, sheet_name, rows)`` for every sheet of one .xlsx file, in workbook order.

    The rows of a sheet are read from the file as they are asked for, before the next sheet.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as xml:
                shared = [_text(item) for item in _elements(xml, "si")]
        parts = {link.get("Id"): posixpath.join("/xl", link.get("Target")) for link in
                 ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
        for pos, sheet in enumerate(ElementTree.fromstring(z.read("xl/workbook.xml")).iterfind("{*}sheets/{*}sheet")):
            link = next(value for name, value in sheet.items() if name.endswith("}id"))
            with z.open(posixpath.normpath(parts[link]).lstrip("/")) as xml:
                yield pos, sheet.get("name"), _sheet_rows(xml, shared)


def _file_rows(content: bytes | None) -> Iterator[dict]:
    """A workbook's rows, those of headers numbered 0. A file that is no complete workbook ends with a row without sheet."""
    try:
        for pos, name, rows in decode_workbook(content or b""):
            place = {"sheet_pos": pos, "sheet_name": name}
            yield {**place, "row_no": 0, "cells": [header or "" for header in next(rows, [])]}
            yield from ({**place, "row_no": row_no, "cells": cells} for row_no, cells in enumerate(rows, 1))
    except UNREADABLE:
        yield {"sheet_pos": None, "sheet_name": None, "row_no": None, "cells": None}


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Files (file_id, workbook, received_at, content) to rows with the first three columns of their file."""
    for batch in batches:
        schema = pa.schema([*list(batch.schema)[:3], ("sheet_pos", pa.int32()), ("sheet_name", pa.string()),
                            ("row_no", pa.int32()), ("cells", pa.list_(pa.string()))])
        for i in range(len(batch)):
            file = {name: batch.column(name)[i].as_py() for name in schema.names[:3]}
            found, size = [], 0
            for row in _file_rows(batch.column("content")[i].as_py()):
                found.append({**file, **row})
                size += 1 + len(row["cells"] or [])
                if size >= BATCH_CELLS:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)


def decode_files(files: DataFrame, out: str) -> Workbooks:
    """Decode delivered workbooks ``(file_id, file_name, received_at, content)`` and write them below ``out``.

    Writes ``task_sheets``, ``task_rows`` and ``unreadable``. Sheets and rows are numbered from 1 in order of
    arrival (received_at, file_id, sheet, row). ``row_no`` counts the rows below the header up to the last filled
    one, blank ones included.
    """
    spark = files.sparkSession
    delivered = files.select("file_id", F.col("file_name").alias("workbook"), "received_at", "content")
    schema = StructType([*delivered.drop("content").schema, *StructType.fromDDL(DECODED)])
    delivered.mapInArrow(_decode_batches, schema).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    decoded.filter(F.col("sheet_pos").isNull()).select("file_id", "workbook", "received_at").write.parquet(f"{out}/unreadable")
    # rows that came before the damage in a file don't count
    decoded = decoded.join(spark.read.parquet(f"{out}/unreadable").select("file_id"), "file_id", "left_anti")
    places = decoded.groupBy("file_id", "sheet_pos", F.unix_micros(F.col("received_at").cast("timestamp")).alias("arrival")).agg(
        F.max("row_no").cast("bigint").alias("size"))
    places = assign_dense_ids(places, ["arrival", "file_id", "sheet_pos"], "sheet_id", bucket_by="arrival")
    places = running_aggregate(places, [], "sheet_id", "size", "rows_before", exclusive=True)
    numbered = decoded.join(stored(places.select("file_id", "sheet_pos", "sheet_id", "rows_before"), "sheet_places"),
                            ["file_id", "sheet_pos"])
    numbered.filter(F.col("row_no") == 0).select(
        "sheet_id", "file_id", "workbook", "sheet_pos", "sheet_name", F.col("cells").alias("headers"),
        "received_at").write.parquet(f"{out}/task_sheets")
    numbered.filter(F.col("row_no") > 0).select(
        (F.col("rows_before") + F.col("row_no")).alias("row_id"), "sheet_id", "row_no", "cells").write.parquet(f"{out}/task_rows")
    return Workbooks(*[spark.read.parquet(f"{out}/{name}") for name in ("task_sheets", "task_rows", "unreadable")])


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """Decode every workbook under ``path`` into ``(task_sheets, task_rows)``.

    ``received_at`` is the file's modification time and ``file_id`` its path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select(
        F.col("path").alias("file_id"), F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"), "content")
    books = decode_files(files, fresh_dir(spark, "workbooks"))
    return books.sheets, books.rows

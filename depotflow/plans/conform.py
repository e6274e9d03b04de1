"""Workbook rows to one task table, and the staging view of the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions import digits_only_number, first_digit_run_number, strip_ws

# Sheet headers (after trimming) and the task fields they map to, in the source's order.
HEADER_FIELDS = {
    "Мастер": "master",
    "ВИН": "vin",
    "Операция": "operation",
    "кол-часов": "number_of_hours",
    "Цена ремонта": "price_of_repair",
    "Год": "manufacture_year",
    "Производитель": "manufacturer",
    "Модель": "model",
}
EXPECTED_HEADERS = list(HEADER_FIELDS)
PRICE_HEADER = "Цена ремонта"

TASK_COLUMNS = ["row_id", "workbook", "sheet_pos", "row_no", "master", "vin", "operation",
                "number_of_hours", "price_of_repair", "manufacture_year", "manufacturer", "model", "date"]


def trimmed_headers(headers: Column | str) -> Column:
    """The header row with white space removed around each header."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.transform(h, lambda x: strip_ws(x))


def sheet_layout(sheets: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per sheet with the 1-based cell position of every task field (0 when absent).

    A field takes the leftmost header that maps to it. ``carry`` names further sheet columns to keep.
    """
    trimmed = trimmed_headers("headers")
    positions = [F.array_position(trimmed, h).cast("int").alias(f"_pos_{f}") for h, f in HEADER_FIELDS.items()]
    return sheets.select("sheet_id", "workbook", "sheet_pos", "sheet_name", *carry, *positions)


def cell_at(cells: Column, pos: Column) -> Column:
    """The cell at 1-based ``pos``; null when the field has no header or the row is short."""
    return F.when(pos > 0, F.get(cells, pos - 1))


def rows_with_sheets(sheets: DataFrame, rows: DataFrame, sheet_cols: list[str]) -> DataFrame:
    """Attach sheet attributes to each task row."""
    return rows.join(sheets.select(*sheet_cols), "sheet_id")


def conform_tasks(sheets: DataFrame, rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per workbook data row with the eight task fields mapped from the sheet headers.

    Cell text is kept exactly; the price keeps all its digits (``'2 400 р.'`` gives 2400) and
    ``date`` is the sheet name as written. ``carry`` names sheet columns to put in front.
    """
    layout = sheet_layout(sheets, carry)
    joined = rows_with_sheets(layout, rows, layout.columns)
    cells = F.col("cells")
    fields = {f: cell_at(cells, F.col(f"_pos_{f}")) for f in HEADER_FIELDS.values()}
    fields["price_of_repair"] = digits_only_number(fields["price_of_repair"])
    return joined.select(
        *carry, "row_id", "workbook", "sheet_pos", "row_no",
        *[fields[f].alias(f) for f in HEADER_FIELDS.values()],
        F.col("sheet_name").alias("date"))


def conform_tasks_with_price_text(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """conform_tasks plus the raw price cell (``price_text``) and the sheet id."""
    layout = sheet_layout(sheets)
    joined = rows_with_sheets(layout, rows, layout.columns)
    cells = F.col("cells")
    fields = {f: cell_at(cells, F.col(f"_pos_{f}")) for f in HEADER_FIELDS.values()}
    price_text = fields["price_of_repair"]
    fields["price_of_repair"] = digits_only_number(price_text)
    return joined.select(
        "row_id", "sheet_id", "workbook", "sheet_pos", "row_no", "cells",
        *[fields[f].alias(f) for f in HEADER_FIELDS.values()],
        F.col("sheet_name").alias("date"),
        price_text.alias("price_text"),
        (F.col("_pos_price_of_repair") > 0).alias("has_price_header"))


def staged_price(col: Column) -> Column:
    """The staging price rule: the first run of digits."""
    return first_digit_run_number(col)

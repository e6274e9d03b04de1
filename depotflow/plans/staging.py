"""Staging: the raw client register, staff list and task workbooks as all-text Parquet tables.

Run from the command line::

    python -m depotflow.plans.staging --input ROOT --output OUT

``ROOT`` holds the source tables (``client_lines``, ``mechanics``, ``task_sheets``,
``task_rows``); ``OUT`` receives ``clients``, ``master_tasks`` and ``master_emps`` as one release
(``depotflow.sinks.read_release`` gives the latest).
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import drop_initials, slice_chars, strip_ws
from depotflow.operators.keys import assign_dense_ids
from depotflow.plans.conform import PRICE_HEADER, rows_with_sheets, staged_price
from depotflow.sinks import publish_tables, write_parquet
from depotflow.sources import read_table
from depotflow.sources.files import read_text_lines, split_lines

# Fixed-width register layout: field name and zero-based, half-open character range.
CLIENT_LAYOUT = (
    ("full_client_name", 0, 34),
    ("passport", 34, 44),
    ("license", 44, 50),
    ("vin", 52, 69),
)
# Lines containing one of these (case-sensitive, anywhere) are header or schema lines.
MARKERS = ("FULL_CLIENT_NAME", "varchar")


def drop_marker_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Drop header and schema lines."""
    cond = F.lit(True)
    for m in MARKERS:
        cond = cond & ~F.col(col).contains(m)
    return lines.filter(cond)


def cut_fields(line: str = "line") -> list:
    """The register fields cut at character offsets and trimmed of white space."""
    return [strip_ws(slice_chars(line, start, end)).alias(name) for name, start, end in CLIENT_LAYOUT]


def stage_clients(lines: DataFrame) -> DataFrame:
    """Register lines to ``(line_id, full_client_name, passport, license, vin)``, all text.

    A short line yields empty strings for the missing fields, never nulls.
    """
    return drop_marker_lines(lines).select("line_id", *cut_fields())


def stage_register_files(files: DataFrame) -> DataFrame:
    """Register files (file_id, file_name, content) to numbered lines with their fields, all text.

    ``line_no`` counts every line of a file from 1, dropped ones too. ``line_id`` is unique across files and
    follows (file_id, line_no). A byte order mark belongs to the first line.
    """
    places = assign_dense_ids(files.select("file_id").distinct(), "file_id", "place")
    lines = files.join(places, "file_id").select(
        "file_id", "file_name", "place", F.posexplode(split_lines(F.col("content").cast("string"))).alias("pos", "line"))
    return drop_marker_lines(lines).select(
        (F.shiftleft("place", 32) + F.col("pos") + 1).alias("line_id"), "file_id", "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"), *cut_fields())


def stage_register_text(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Stage a register that arrives as one text file of any size; replaces the table at ``out`` and returns it.

    ``line_no`` counts every line of the file from 1, dropped ones too.
    """
    write_parquet(drop_marker_lines(read_text_lines(spark, path)).select("line_no", *cut_fields()), out)
    return spark.read.parquet(out)


def stage_mechanics(mechanics: DataFrame) -> DataFrame:
    """Staff records with initials dropped from the three name fields; every column as text."""
    return mechanics.select(
        F.col("emp_num").cast("string").alias("emp_num"),
        drop_initials("last_name").alias("last_name"),
        drop_initials("first_name").alias("first_name"),
        drop_initials("second_name").alias("second_name"),
        F.col("coeff").cast("string").alias("coeff"))


def stage_tasks(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Every workbook row as text: ``(row_id, workbook, sheet_pos, row_no, cells, date)``.

    ``cells`` pairs each header of the row's sheet, exactly as written, with the row's text below it, in sheet
    order, so sheets may have any headers, repeated ones included. A cell without a header has a null one, and
    a header without a cell a null value. The cell headed exactly ``Цена ремонта`` keeps only its first run of
    digits, and ``date`` is the sheet name.
    """
    joined = rows_with_sheets(sheets, rows, ["sheet_id", "workbook", "sheet_pos", "sheet_name", "headers"])
    pairs = F.arrays_zip(*[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in ("headers", "cells")])

    def staged(pair: Column) -> Column:
        header, value = pair["headers"], pair["cells"]
        price = staged_price(value).cast("string")
        return F.struct(header.alias("header"), F.when(header == PRICE_HEADER, price).otherwise(value).alias("value"))

    return joined.select("row_id", "workbook", "sheet_pos", "row_no", F.transform(pairs, staged).alias("cells"),
                         F.col("sheet_name").alias("date"))


def run_staging(spark: SparkSession, lines: DataFrame, mechanics: DataFrame, sheets: DataFrame,
                rows: DataFrame, out_root: str) -> DataFrame:
    """Publish ``clients``, ``master_tasks`` and ``master_emps`` as a new release under ``out_root``.

    Returns ``(table_name, row_count)`` of what was written.
    """
    tables = {
        "clients": stage_clients(lines),
        "master_tasks": stage_tasks(sheets, rows),
        "master_emps": stage_mechanics(mechanics),
    }
    return publish_tables(spark, tables, out_root)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Stage the register, staff list and task workbooks.")
    parser.add_argument("--input", required=True, help="folder holding the source tables")
    parser.add_argument("--output", required=True, help="folder receiving the staged tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("depotflow-staging").getOrCreate()
    result = run_staging(spark, read_table(spark, args.input, "client_lines"),
                         read_table(spark, args.input, "mechanics"),
                         read_table(spark, args.input, "task_sheets"),
                         read_table(spark, args.input, "task_rows"), args.output)
    for name, count in result.collect():
        print(f"{name}\t{count}")


if __name__ == "__main__":
    main()

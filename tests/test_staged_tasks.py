"""Staged workbook rows under headers of any kind, with results worked out by hand."""

from depotflow.plans.staging import stage_tasks

SHEETS = "sheet_id long, workbook string, sheet_pos int, sheet_name string, headers array<string>"
ROWS = "row_id long, sheet_id long, row_no int, cells array<string>"


def test_any_headers_are_kept_as_written(spark, tmp_path):
    sheets = spark.createDataFrame([
        (1, "a.xlsx", 1, "01.02.2024", ["VIN", "vin", "date", "Цена ремонта"]),
        (2, "a.xlsx", 2, "02.02.2024", [" Цена ремонта", "VIN", "VIN"]),
        (3, "b.xlsx", 1, None, None)], SHEETS)
    rows = spark.createDataFrame([
        (10, 1, 1, ["A", "b", "x", "12 500 руб"]), (11, 1, 2, ["C"]), (12, 2, 1, ["7 руб", None, "D", "over"]),
        (13, 3, 1, ["E"]), (14, 1, 3, None)], ROWS)
    stage_tasks(sheets, rows).write.parquet(str(tmp_path / "tasks"))
    found = {r["row_id"]: r for r in spark.read.parquet(str(tmp_path / "tasks")).collect()}
    cells = {i: [tuple(c) for c in r["cells"]] for i, r in found.items()}
    assert cells == {
        10: [("VIN", "A"), ("vin", "b"), ("date", "x"), ("Цена ремонта", "12")],
        11: [("VIN", "C"), ("vin", None), ("date", None), ("Цена ремонта", None)],
        12: [(" Цена ремонта", "7 руб"), ("VIN", None), ("VIN", "D"), (None, "over")],
        13: [(None, "E")],
        14: [("VIN", None), ("vin", None), ("date", None), ("Цена ремонта", None)]}
    assert [found[i]["date"] for i in (10, 12, 13)] == ["01.02.2024", "02.02.2024", None]

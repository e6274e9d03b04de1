"""Workbook files decoded into sheets and rows; the workbook is built here with made-up cells."""

import io
import tracemalloc
import zipfile

from depotflow.plans.conform import conform_tasks
from depotflow.sources.workbooks import decode_files, decode_workbook, read_workbooks

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
      '<Default Extension="xml" ContentType="application/xml"/></Types>')
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def sheet_xml(rows):
    out = []
    for r, cells in enumerate(rows, start=1):
        cs = []
        for col, value in cells:
            ref = f"{col}{r}"
            if isinstance(value, int):
                cs.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif isinstance(value, tuple):
                cs.append(f'<c r="{ref}" t="s"><v>{value[0]}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>')
        out.append(f'<row r="{r}">{"".join(cs)}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def write_workbook(path, sheets, shared):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", sheet_xml(rows))


def test_workbook_to_tasks(spark, tmp_path):
    shared = ["Мастер", "ВИН", "Цена ремонта"]
    header = [("A", (0,)), ("B", (1,)), ("C", (2,)), ("D", " Год ")]
    sheets = [("01.03.2024", [header, [("A", "Зуев И.И."), ("B", "AAA"), ("C", "2 400 р."), ("D", 2015)],
                              [("A", "Лапин"), ("C", "нет")]]),
              ("02.03.2024", [header[:2], [("B", "BBB")]])]
    folder = tmp_path / "books"
    folder.mkdir()
    write_workbook(folder / "w1.xlsx", sheets, shared)
    decoded = [(pos, name, list(rows)) for pos, name, rows in decode_workbook((folder / "w1.xlsx").read_bytes())]
    assert [(p, n, len(r)) for p, n, r in decoded] == [(0, "01.03.2024", 3), (1, "02.03.2024", 2)]
    assert decoded[0][2][2] == ["Лапин", None, "нет"]
    task_sheets, task_rows = read_workbooks(spark, str(folder))
    tasks = sorted((r.sheet_pos, r.row_no, r.master, r.vin, r.price_of_repair, r.manufacture_year, r.date)
                   for r in conform_tasks(task_sheets, task_rows).collect())
    assert tasks == [(0, 1, "Зуев И.И.", "AAA", 2400, "2015", "01.03.2024"),
                     (0, 2, "Лапин", None, None, None, "01.03.2024"),
                     (1, 1, None, "BBB", None, None, "02.03.2024")]
    assert sorted(r.row_id for r in task_rows.collect()) == [1, 2, 3]


def test_sparse_rows_numbers_and_unreadable_files(spark, tmp_path):
    cells = ('<x:row r="1"><x:c r="A1" t="inlineStr"><x:is><x:r><x:t>Ма</x:t></x:r><x:r><x:t>стер</x:t></x:r></x:is></x:c>'
             '<x:c r="B1" t="inlineStr"><x:is><x:t>Год</x:t></x:is></x:c></x:row>'
             '<x:row r="3"><x:c r="A3" t="e"><x:v>#N/A</x:v></x:c><x:c r="B3"><x:f>1*1</x:f><x:v>1500.0</x:v></x:c></x:row>'
             '<x:row r="4"><x:c r="B4"><x:v>99.90</x:v></x:c></x:row><x:row r="9"><x:c r="B9" s="1"/></x:row>')
    write_workbook(tmp_path / "w.xlsx", [("s", [])], [])
    with zipfile.ZipFile(tmp_path / "w.xlsx") as old, zipfile.ZipFile(tmp_path / "v.xlsx", "w") as new:
        for name in old.namelist():
            sheet = f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData>{cells}</x:sheetData></x:worksheet>'
            new.writestr(name, sheet if "worksheets" in name else old.read(name))
    data = (tmp_path / "v.xlsx").read_bytes()
    files = [(1, "v.xlsx", data), (2, "v.xlsx", data[:300]), (3, "~$v.xlsx", b"lock"), (4, "v.xlsx", data)]
    books = decode_files(spark.createDataFrame(files, "file_id long, file_name string, content binary").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' AS received_at"), f"{tmp_path}/out")
    tasks = conform_tasks(books.sheets, books.rows, carry=("file_id",)).orderBy("row_id").collect()
    expected = [(1, None), (2, "1500"), (3, "99.9")]
    assert [(r["file_id"], r["row_no"], r["manufacture_year"]) for r in tasks] == [(f, *row) for f in (1, 4) for row in expected]
    assert [r["row_id"] for r in tasks] == [1, 2, 3, 4, 5, 6] and {r["master"] for r in tasks} == {None}
    assert sorted(r["file_id"] for r in books.unreadable.collect()) == [2, 3]


def test_memory_does_not_grow_with_the_sheet(tmp_path):
    def peak(n_rows):
        write_workbook(tmp_path / "long.xlsx", [("s", [[("A", i), ("B", "made-up text")] for i in range(n_rows)])], [])
        with zipfile.ZipFile(tmp_path / "long.xlsx") as plain, zipfile.ZipFile(small := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as packed:
            for name in plain.namelist():
                packed.writestr(name, plain.read(name))
        data = small.getvalue()
        tracemalloc.start()
        read = sum(1 for _, _, rows in decode_workbook(data) for _ in rows)
        used = tracemalloc.get_traced_memory()[1] - len(data)
        tracemalloc.stop()
        assert read == n_rows
        return used

    assert peak(40_000) < 2 * peak(4_000)


def test_rows_before_the_damage_in_a_file_do_not_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("depotflow.sources.workbooks.BATCH_CELLS", 10)
    rows = [[("A", i + 1)] for i in range(50)]
    write_workbook(tmp_path / "w.xlsx", [("first", rows), ("second", rows), ("empty", [])], [])
    good = (tmp_path / "w.xlsx").read_bytes()
    place = good.rindex(b'<c r="A40">')  # in the second sheet, as nothing is compressed
    damaged = good[:place] + b"<!" + good[place + 2:]
    files = spark.createDataFrame([(1, "w", damaged), (2, "w", good)], "file_id long, file_name string, content binary")
    books = decode_files(files.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS received_at"), f"{tmp_path}/out")
    assert [r["file_id"] for r in books.unreadable.collect()] == [1]
    assert [(r["file_id"], r["sheet_name"], r["headers"]) for r in books.sheets.orderBy("sheet_id").collect()] == [
        (2, "first", ["1"]), (2, "second", ["1"]), (2, "empty", [])]
    assert [(r["row_id"], r["cells"]) for r in books.rows.orderBy("row_id").collect()] == [
        (i + 1, [str(i % 49 + 2)]) for i in range(98)]

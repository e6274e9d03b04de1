"""Small cases with results worked out by hand: delivered files, checks, exports and pairs."""

from pyspark.sql import functions as F

from depotflow.operators.dictionaries import last_wins, with_file_order
from depotflow.plans import exports, quality, shop, staging
from depotflow.streaming.workbooks import WORKBOOK_SCHEMA, ingested_tasks, start_workbook_ingest


def test_register_files_are_numbered_across_files(spark):
    line = "Ivanov Ivan".ljust(34) + "1234567890" + "123456" + "  " + "XTA21099012345678"
    files = [(9, "a", f"FULL_CLIENT_NAME\r\n{line}\r\n\r\n".encode()), (2, "a", f"{line}\n\n{line}".encode()), (3, "b", b"")]
    rows = staging.stage_register_files(spark.createDataFrame(files, "file_id long, file_name string, content binary")).orderBy("line_id").collect()
    assert [(r["file_id"], r["line_no"], r["passport"]) for r in rows] == [
        (2, 1, "1234567890"), (2, 2, ""), (2, 3, "1234567890"), (9, 2, "1234567890"), (9, 3, "")]
    assert len({r["line_id"] for r in rows}) == 5


def test_marker_lines_are_neither_clean_nor_bad(spark, tmp_path):
    lines = spark.createDataFrame([(1, "f", "FULL_CLIENT_NAME"), (2, "f", ""), (3, "f", "")], "line_id long, file_name string, line string")
    clean, quarantined = quality.write_split(quality.client_line_problems(lines), f"{tmp_path}/checked")
    assert clean.count() == 0
    assert sorted((r["line_id"], r["problems"]) for r in quarantined.collect()) == [(2, ["blank"]), (3, ["blank"])]


def test_csv_tells_the_null_marker_from_null(spark, tmp_path):
    rows = [(0, "\\N"), (1, None), (2, ""), (3, "\\\\N"), (4, "N"), (5, "\\N ")]
    back = exports.export_csv(spark, spark.createDataFrame(rows, "id int, text string"), f"{tmp_path}/csv")
    assert sorted(map(tuple, back.collect())) == rows


def test_pairs_of_large_equal_baskets(spark):
    tasks = spark.createDataFrame(
        [(car, f"op{i:02}", "01.02.2020", "1") for car in ("XTA21099012345678", "XTA21099012345679") for i in range(30)],
        "vin string, operation string, date string, number_of_hours string")
    pairs = shop.frequent_operation_pairs(tasks)
    assert pairs.count() == 435
    assert pairs.filter((F.col("support") == 2) & (F.col("op_a") < F.col("op_b")) & (F.col("confidence_ab") == 1)).count() == 435


def test_mistyped_prices_do_not_stop_the_sums(spark):
    price = 9_000_000_000_000_000_000
    tasks = spark.createDataFrame([("a", price, "v"), ("a", price, "v"), ("b", 5, "v")], "operation string, price_of_repair long, vin string")
    assert {r["operation"]: r["revenue"] for r in tasks.groupBy("operation").agg(shop._revenue().alias("revenue")).collect()} == {"a": None, "b": 5}


def test_later_row_of_an_avro_or_json_file_wins(spark, tmp_path):
    rows = spark.createDataFrame([(i % 7, f"name{i}") for i in range(500)], "code int, name string").coalesce(1)
    for kind in ("json", "parquet"):
        rows.write.format(kind).save(f"{tmp_path}/{kind}")
        read = spark.read.format(kind).schema(rows.schema).load(f"{tmp_path}/{kind}")
        found = {r["code"]: r["name"] for r in last_wins(with_file_order(read), ["code"], ["name"], "_ord").collect()}
        assert found == {i % 7: f"name{i}" for i in range(493, 500)}


def test_each_workbook_row_is_appended_once(spark, tmp_path):
    row = lambda i: (1, "w.xlsx", 0, "01.02.2020", ["Модель"], None, i, i, [f"m{i}"])
    deliveries = [[row(1), row(2), row(1)], [row(2), row(3)]]  # one workbook in two files, with rows sent again
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, WORKBOOK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        start_workbook_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress")
    assert sorted(r["row_id"] for r in ingested_tasks(spark, f"{tmp_path}/out").collect()) == [1, 2, 3]

"""Small hand-worked warehouse and report cases; all names, codes and values are made up."""

import datetime as dt

import pytest

from depotflow.plans import observations, reports, warehouse
from depotflow.plans.conform import conform_tasks
from depotflow.plans.staging import stage_clients
from depotflow.sources.tables import with_file_order

HEADERS = ["Мастер", "ВИН", "Операция", "кол-часов", "Цена ремонта", "Год", "Производитель", "Модель"]


def register_line(name, passport, license, vin):
    return f"{name:<34}{passport:<10}{license:<6}  {vin:<17}"


@pytest.fixture(scope="module")
def shop(spark):
    people = [("Орлов Иван Петрович", "0100000001", "000011", "A"),
              ("Белова Анна Ильинична", "0100000002", "000022", "B"),
              ("Орлов Иван Петрович", "0100000001", "000011", "C"),
              ("Ким Олег", "0100000003", "000033", "B"),
              ("Белова Анна Ильинична", "0100000002", "000099", "D")]
    lines = [(1, "c.txt", "FULL_CLIENT_NAME                  PASSPORT  LICENSE VIN")]
    lines += [(i + 2, "c.txt", register_line(*p)) for i, p in enumerate(people)]
    clients = spark.createDataFrame(lines, "line_id bigint, file_name string, line string")
    mechanics = spark.createDataFrame([(1, "Зуев", "Иван", "Ильич", 1), (2, "Лапин А.Б.", "Антон", None, 2),
                                       (3, "Лапин", "Борис", "Юрьевич", 1)],
                                      "emp_num bigint, last_name string, first_name string, second_name string, coeff bigint")
    when = dt.datetime(2024, 3, 5)
    sheets = spark.createDataFrame([(1, "w.xlsx", 0, "01.03.2024", HEADERS, when),
                                    (2, "w.xlsx", 1, "02.03.2024", HEADERS, when)],
                                   "sheet_id bigint, workbook string, sheet_pos int, sheet_name string, "
                                   "headers array<string>, received_at timestamp_ntz")
    rows = spark.createDataFrame([
        (1, 1, 1, ["Зуев И.И.", "A", "oil", "1", "1500 р.", "2015", "Alfa", "X1"]),
        (2, 1, 2, ["Лапин", "B", "brakes", "2", "2 400 р.", "2018", "Beta", "Y2"]),
        (3, 2, 1, ["Нилов", "E", "oil", "1", "нет", "2020", "Beta", "X1"])],
        "row_id bigint, sheet_id bigint, row_no int, cells array<string>")
    return clients, mechanics, sheets, rows


def test_warehouse_golden(shop):
    clients, mechanics, sheets, rows = shop
    wh = warehouse.build_warehouse_tables(stage_clients(clients), mechanics, conform_tasks(sheets, rows))
    assert [(r.id, r.last_name, r.license, r.patronymic) for r in wh["dim_client"].orderBy("id").collect()] == [
        (1, "Орлов", "000011", "Петрович"), (2, "Белова", "000022", "Ильинична"), (3, "Ким", "000033", None),
        (4, "Белова", "000099", "Ильинична")]
    assert [tuple(r) for r in wh["dim_manufacturer"].orderBy("id").collect()] == [(1, "Alfa"), (2, "Beta")]
    assert [tuple(r) for r in wh["dim_operation"].orderBy("id").collect()] == [(1, "oil"), (2, "brakes")]
    assert [tuple(r) for r in wh["dim_model"].orderBy("id").collect()] == [(1, "X1", 1), (2, "Y2", 2), (3, "X1", 2)]
    assert sorted(tuple(r) for r in wh["dim_car"].collect()) == [("A", "2015", 3), ("B", "2018", 2), ("E", "2020", 3)]
    fact = sorted(((r.client_id or 0), r.operation_id, (r.emp_num or 0), r.vin) for r in wh["fact_order"].collect())
    assert fact == sorted([(1, 1, 1, "A"), (4, 2, 2, "B"), (3, 2, 2, "B"), (4, 2, 3, "B"), (3, 2, 3, "B"),
                           (0, 1, 0, "E")])
    prices = {r.row_id: r.price_of_repair for r in conform_tasks(sheets, rows).collect()}
    assert prices == {1: 1500, 2: 2400, 3: None}
    assert stage_clients(clients).count() == 5


@pytest.fixture(scope="module")
def enriched(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("dicts")
    spark.createDataFrame([(1, "North"), (17, "South")], "dor_id bigint, name string").write.parquet(f"{root}/roads")
    spark.createDataFrame([("4110", "Revenue"), ("17050", "Units"), ("200047", "Left"), ("200048", "Right")],
                          "var_id string, name string").write.parquet(f"{root}/indicators")
    roads = observations.load_road_dictionary(with_file_order(spark.read.parquet(f"{root}/roads")))
    inds = observations.load_indicator_dictionary(with_file_order(spark.read.parquet(f"{root}/indicators")))

    def d(s):
        return dt.datetime.fromisoformat(s)

    obs = spark.createDataFrame([
        (1, "4110", 1, d("2002-01-31"), "H", 1000.50), (2, " 4110 ", 1, d("2003-01-31"), "H", 200.0),
        (3, "4110", 1, d("2003-02-28"), "H", None), (4, "4110", 99, d("2003-01-31"), "H", 400.0),
        (5, "17050", 1, d("2003-01-31"), "H", 10.0), (6, "17050", 1, d("2002-01-31"), "H", 5.0),
        (7, "17050", 1, d("2003-02-28"), "H", None), (8, "17050", 1, d("2003-03-31"), "H", 1.0),
        (9, "200047", 1, d("2003-01-31"), "P", 3.0), (10, "200048", 17, d("2003-01-31"), "P", 4.0),
        (11, "200047", 17, d("2002-01-31"), "P", 9.0)],
        "obs_id bigint, var_id string, dor_id bigint, obs_date timestamp_ntz, operiod string, fact double")
    return observations.enrich_observations(obs, roads, inds), inds


def test_reports_golden(enriched):
    e, inds = enriched
    assert [tuple(r) for r in reports.report_cumulative(e).orderBy("year").collect()] == [
        (2002, "North", 1000.5, 1000.5, "1,000.50 ₽"), (2003, "North", 200.0, 1200.5, "1,200.50 ₽")]
    assert [tuple(r) for r in reports.report_yearly_average(e).collect()] == [(2002, 1000.5), (2003, 300.0)]
    assert sorted(tuple(r) for r in reports.report_cumulative_pivot(e).collect()) == [
        ("North", "Units", 2002, 15.0), ("North", "Units", 2003, 26.0)]
    assert sorted(tuple(r) for r in reports.report_comparison(e).collect()) == [("North", 3.0, 0.0),
                                                                                 ("South", 0.0, 4.0)]
    labelled = reports.label_comparison(reports.report_comparison(e), inds)
    assert labelled.columns == ["dor_name", "Left", "Right"]
    wide = reports.cumulative_pivot_crosstab(reports.cumulative_pivot_long(e))
    assert wide.columns == ["dor_name", "var_name", "2002", "2003"]


def test_comparison_keeps_both_columns_without_rows(enriched):
    e, _ = enriched
    out = reports.report_comparison(e, year=2002)
    assert out.columns == ["dor_name", "value_200047", "value_200048"]
    assert [tuple(r) for r in out.collect()] == [("South", 9.0, 0.0)]

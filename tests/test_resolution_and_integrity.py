"""Small cases with results worked out by hand: task mechanics, key checks, re-sent measurements and text dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotflow.functions import parse_timestamp
from depotflow.plans import indicators, shop, warehouse


def test_initials_choose_between_namesakes(spark):
    staff = [(1, "Лапин", "Андрей", "Борисович"), (1, "Лапин", "Андрей", "Борисович"), (2, "Лапин А.В.", " антон ", None),
             (3, "Лапин", "Иван", ""), (4, "Зуев", "Пётр", "Ильич")]
    cases = [("Лапин А. Б.", None, 3, "ambiguous"), ("И.Б. Лапин", 3, 3, "matched"), ("Лапин", None, 3, "ambiguous"),
             ("Лапин К.", None, 3, "contradicted"), ("Зуев", 4, 1, "matched"), ("зуев", None, 0, "unknown"), (None, None, 0, "unknown"),
             ("Лапин А.Я.", 2, 3, "matched")]
    tasks = spark.createDataFrame([(i, case[0]) for i, case in enumerate(cases)], "row_id long, master string")
    mechanics = spark.createDataFrame(staff, "emp_num long, last_name string, first_name string, second_name string")
    found = {r["row_id"]: tuple(r)[1:] for r in warehouse.resolve_task_mechanics(tasks, mechanics).collect()}
    assert found == {i: case[1:] for i, case in enumerate(cases)}


def test_broken_keys_and_links_are_counted(spark):
    def table(columns, *rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    tables = {name: table("id", ("1",), ("2",)) for name in ("dim_client", "dim_manufacturer", "dim_operation")}
    tables |= {"dim_mechanic": table("emp_num", ("1",), ("1",), (None,), ("3",)),
               "dim_model": table("id manufacturer_id", ("1", "1"), ("2", "9"), ("3", None)),
               "dim_car": table("vin model_id", ("A", "1")),
               "fact_order": table("client_id operation_id emp_num vin", ("1", "1", "1", "A"), ("1", "1", "1", "A"), ("2", "1", "3", "a"), (None, "7", "3", "A"))}
    found = {r["rule"]: (r["row_count"], r["violations"]) for r in warehouse.check_integrity(tables).collect()}
    assert len(found) == 13
    assert {rule: counts for rule, counts in found.items() if counts[1]} == {
        "dim_mechanic(emp_num)": (4, 3), "fact_order(client_id, operation_id, emp_num, vin)": (4, 3),
        "fact_order.client_id -> dim_client.id": (4, 1), "fact_order.operation_id -> dim_operation.id": (4, 1),
        "fact_order.vin -> dim_car.vin": (4, 1), "dim_model.manufacturer_id -> dim_manufacturer.id": (3, 2)}


def test_resent_measurements_count_once_in_the_current_sum(spark):
    day, later = dt.datetime(2003, 1, 31), dt.datetime(2003, 2, 28)
    rows = [(1, " 7", 17, day, "H", 10.0), (2, "7", 17, day, "H", None), (3, "7", 17, later, "H", 5.0), (4, "7", 18, day, "H", 1.0),
            (5, "7", 17, None, "H", 1.0), (6, "7", 17, None, "H", 1.0), (7, "8", None, day, None, 2.0), (8, "8", None, day, None, 3.0)]
    obs = spark.createDataFrame(rows, "obs_id long, var_id string, dor_id long, obs_date timestamp_ntz, operiod string, fact double")
    found = indicators.resent_observation_impact(obs.withColumn("received_at", F.lit(later))).collect()
    assert {tuple(r) for r in found} == {("7", "017", "H", 2003, 3, 2, 15.0, 5.0), ("8", None, None, 2003, 2, 1, 5.0, 3.0)}


def test_text_times_keep_their_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:  # 02:30 was skipped there on that day
        texts = spark.createDataFrame([("2003-03-30 02:30:00",), ("2003-01-31 00:00:00.000012",), (None,)], "t string")
        assert [r[0] for r in texts.select(parse_timestamp("t")).collect()] == [
            dt.datetime(2003, 3, 30, 2, 30), dt.datetime(2003, 1, 31, 0, 0, 0, 12), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for bad in ("2003-02-30 00:00:00", "", "31.01.2003", "2003-01-31 25:00:00"):
        with pytest.raises(Exception, match="no valid time"):
            spark.createDataFrame([(bad,)], "t string").select(parse_timestamp("t")).collect()


def test_hours_are_weighted_with_the_last_filled_coefficient(spark):
    # made-up tasks and staff records
    tasks = spark.createDataFrame([(1, "31.01.2024", "1,5", "A"), (2, "30.01.2024", "2", "A"), (3, "01.02.2024", "two", "A"),
                                   (4, "soon", "4", "A"), (5, "01.02.2024", "1", "A")], "row_id long, date string, number_of_hours string, vin string")
    resolved = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 8), (5, None)], "row_id long, emp_num long")
    staff = spark.createDataFrame([(7, 2, 1), (7, 3, 2), (7, None, 3), (8, None, 4)], "emp_num long, coeff long, _ord long")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {tuple(r) for r in shop.mechanic_weighted_hours(tasks, resolved, staff).collect()} == {
        (7, january, 2, 3.5, 3, 10.5), (7, february, 1, None, 3, None), (8, None, 1, 4.0, None, None), (None, february, 1, 1.0, None, None)}

"""Increases, earlier states of totals and tested forecasts on worked cases; keys and links of the shop database."""

from datetime import date, datetime

from depotflow.plans import indicator_history, shop_model
from depotflow.settings import fresh_dir
from depotflow.sinks import read_release
from depotflow.sources import read_table

OBSERVED = "obs_id bigint, var_id string, dor_id bigint, obs_date timestamp_ntz, operiod string, fact double, received_at timestamp_ntz"


def observed(spark, *rows):
    """Observations of one indicator and road from ``(obs_date, operiod, fact, received_at)``, numbered as listed."""
    return spark.createDataFrame([(i, " 7 ", 1, *row) for i, row in enumerate(rows)], OBSERVED)


def test_increases_span_the_months_without_a_value(spark):
    seen = datetime(2021, 1, 1)
    obs = observed(
        spark, (datetime(2020, 1, 31), "H", 10.0, seen), (datetime(2020, 1, 15), "H", 4.0, seen), (datetime(2020, 2, 10), "P", 5.0, seen),
        (datetime(2020, 3, 10), "P", 6.0, seen), (datetime(2020, 3, 31), "H", 8.0, seen), (datetime(2020, 4, 1), "P", 9.0, seen),
        (datetime(2021, 2, 1), "H", 3.0, seen), (datetime(2021, 2, 1), "H", 2.0, seen), (datetime(2021, 5, 1), "H", None, seen))
    rows = indicator_history.monthly_values_from_cumulative(obs).drop("var_key", "dor_id").orderBy("month").collect()
    assert [tuple(r) for r in rows] == [
        (date(2020, 1, 1), 10.0, 10.0, 1, None), (date(2020, 3, 1), 8.0, -2.0, 2, 11.0), (date(2021, 2, 1), 2.0, 2.0, 2, None)]


def test_totals_keep_what_was_known_in_each_month(spark):
    day, other = datetime(2020, 1, 1), datetime(2020, 1, 2)
    obs = observed(
        spark, (day, "P", 1e18, datetime(2020, 2, 1)), (other, "P", 5.0, datetime(2020, 2, 9)), (day, "P", 1.0, datetime(2020, 4, 1)),
        (other, "P", None, datetime(2020, 5, 1)))
    late = observed(spark, (day, "P", 77.0, datetime(2020, 6, 1)))  # an older version that arrives last changes nothing
    late = late.withColumn("obs_id", late["obs_id"] - 1)
    rows = indicator_history.yearly_total_vintages(obs.unionByName(late)).orderBy("known_month").collect()
    assert [(r["known_month"].month, r["measurements"], r["total"]) for r in rows] == [
        (2, 2, 1e18 + 5), (4, 2, 6.0), (5, 2, 1.0), (6, 2, 1.0)]


def test_a_forecast_uses_earlier_years_only(spark):
    def totals(values):
        return spark.createDataFrame([("P", "7", "north", year, value) for year, value in values],
                                     "operiod string, var_key string, dor_name string, year int, fact double")

    steady = [(2000, 1.0), (2001, 2.0), (2002, 3.0), (2003, 4.0), (2004, 9.0)]
    assert [tuple(r) for r in indicator_history.forecast_backtest(totals(steady)).collect()] == [("7", 2, 2.0, 3.0)]
    with_gap = steady[:3] + [(2004, 9.0)]
    assert indicator_history.forecast_backtest(totals(with_gap)).count() == 0


def test_keys_and_links_of_the_shop_database_hold(spark, odd):
    out = fresh_dir(spark, "shop_model_test")
    shop_model.build_normalised_model(
        spark, read_table(spark, odd, "client_lines"), read_table(spark, odd, "mechanics", file_order=True),
        read_table(spark, odd, "task_sheets"), read_table(spark, odd, "task_rows"), out)
    tables = read_release(spark, out)
    keys = {"tasks": ["row_id"], "mechanics": ["emp_num"], "cars": ["vin"], "clients": shop_model.PERSON,
            "mechanic_tasks": ["row_id", "emp_num"], "client_cars": ["client_id", "vin"]}
    for name, key in keys.items():
        assert tables[name].count() == tables[name].select(*key).distinct().count() > 0, name
    links = [("mechanic_tasks", "row_id", "tasks", "row_id"), ("mechanic_tasks", "emp_num", "mechanics", "emp_num"),
             ("client_cars", "client_id", "clients", "id"), ("client_cars", "vin", "cars", "vin"), ("tasks", "vin", "cars", "vin")]
    for name, column, target, target_column in links:
        values = tables[name].filter(f"{column} IS NOT NULL AND CAST({column} AS string) <> ''").select(column)
        known = tables[target].select(tables[target][target_column].alias(column))
        assert values.join(known, column, "left_anti").count() == 0, (name, column)

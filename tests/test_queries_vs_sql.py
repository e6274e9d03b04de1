"""Every job compared with the DuckDB statement of what it returns, on two scales of tables."""

import pytest

from depotflow.plans import (
    indicator_history_sql,
    indicators_sql,
    jobs,
    quality_sql,
    reports_sql,
    shop_model_sql,
    shop_sql,
    warehouse_sql,
)
from tests.compare import data_root, diff, duck_rows

CASES = {
    "stage_clients_job": warehouse_sql.STAGE_CLIENTS_SQL,
    "stage_mechanics_job": warehouse_sql.STAGE_MECHANICS_SQL,
    "conform_tasks_job": warehouse_sql.CONFORM_TASKS_SQL,
    "dim_mechanic_job": warehouse_sql.DIM_MECHANIC_SQL,
    "dim_client_job": warehouse_sql.DIM_CLIENT_SQL,
    "dim_manufacturer_job": warehouse_sql.DIM_MANUFACTURER_SQL,
    "dim_model_job": warehouse_sql.DIM_MODEL_SQL,
    "dim_car_job": warehouse_sql.DIM_CAR_SQL,
    "dim_car_by_model_and_maker_job": warehouse_sql.DIM_CAR_BY_MODEL_AND_MAKER_SQL,
    "dim_operation_job": warehouse_sql.DIM_OPERATION_SQL,
    "fact_order_job": warehouse_sql.FACT_ORDER_SQL,
    "resolve_task_clients_job": warehouse_sql.RESOLVE_TASK_CLIENTS_SQL,
    "load_road_dictionary_job": reports_sql.LOAD_ROAD_DICTIONARY_SQL,
    "load_indicator_dictionary_job": reports_sql.LOAD_INDICATOR_DICTIONARY_SQL,
    "load_period_dictionary_job": reports_sql.LOAD_PERIOD_DICTIONARY_SQL,
    "enrich_observations_job": reports_sql.ENRICH_OBSERVATIONS_SQL,
    "report_cumulative_job": reports_sql.REPORT_CUMULATIVE_SQL,
    "report_yearly_average_job": reports_sql.REPORT_YEARLY_AVERAGE_SQL,
    "report_cumulative_pivot_job": reports_sql.REPORT_CUMULATIVE_PIVOT_SQL,
    "report_comparison_job": reports_sql.REPORT_COMPARISON_SQL,
    "validate_observations_job": quality_sql.VALIDATE_OBSERVATIONS_SQL,
}
for module in (indicators_sql, indicator_history_sql, shop_sql, shop_model_sql):
    for const in dir(module):
        if const.endswith("_SQL"):
            CASES[f"{const[:-4].lower()}_job"] = getattr(module, const)

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, scale, job):
    root = data_root(scale)
    rows = getattr(jobs, job)(spark, root).collect()
    assert diff(rows, duck_rows(root, CASES[job])) == ""

"""Runnable jobs: each takes a session and the folder holding the source tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``), runs one plan and
returns its result as a DataFrame. Jobs that publish datasets write them to a fresh folder
under the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.plans import (
    conform,
    exports,
    incremental,
    indicator_history,
    indicators,
    models,
    observations,
    quality,
    register,
    reports,
    shop,
    shop_model,
    staging,
    warehouse,
)
from depotflow.operators import stored
from depotflow.settings import fresh_dir
from depotflow.sinks import read_release
from depotflow.sources import read_table
from depotflow.sources.workbooks import decode_files


# --- repair shop: sources --------------------------------------------------------------------

def tasks(spark: SparkSession, root: str) -> DataFrame:
    """The conformed task table."""
    return conform.conform_tasks(read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"))


def staged_clients(spark: SparkSession, root: str) -> DataFrame:
    """The staged client register."""
    return staging.stage_clients(read_table(spark, root, "client_lines"))


# --- staging ---------------------------------------------------------------------------------

def stage_clients_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the register, write it as Parquet and return the written table."""
    out = fresh_dir(spark, "stage_clients")
    staging.stage_clients(read_table(spark, root, "client_lines")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def register_file_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the lines of all delivered register files, write them as Parquet and return the written table."""
    out = fresh_dir(spark, "register_files")
    staging.stage_register_files(read_table(spark, root, "register_files")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stage_mechanics_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the staff list, write it as Parquet and return the written table."""
    out = fresh_dir(spark, "stage_mechanics")
    staging.stage_mechanics(read_table(spark, root, "mechanics")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stage_tasks_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the workbook rows under their raw headers, write them and return the written table."""
    out = fresh_dir(spark, "stage_tasks")
    staging.stage_tasks(read_table(spark, root, "task_sheets"),
                        read_table(spark, root, "task_rows")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_staging_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the three staging jobs and report the written tables."""
    return staging.run_staging(spark, read_table(spark, root, "client_lines"), read_table(spark, root, "mechanics"),
                               read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"),
                               fresh_dir(spark, "staging"))


# --- warehouse -------------------------------------------------------------------------------

def conform_tasks_job(spark: SparkSession, root: str) -> DataFrame:
    return tasks(spark, root)


def dim_mechanic_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_mechanic(read_table(spark, root, "mechanics"))


def dim_client_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_client(staged_clients(spark, root))


def dim_manufacturer_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_manufacturer(tasks(spark, root))


def dim_operation_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_operation(tasks(spark, root))


def dim_model_job(spark: SparkSession, root: str) -> DataFrame:
    t = tasks(spark, root)
    return warehouse.dim_model(t, stored(warehouse.dim_manufacturer(t)))


def dim_car_job(spark: SparkSession, root: str) -> DataFrame:
    t = tasks(spark, root)
    return warehouse.dim_car(t, warehouse.dim_model(t, stored(warehouse.dim_manufacturer(t))))


def dim_car_by_model_and_maker_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_car_by_model_and_maker(tasks(spark, root))


def fact_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = tasks(spark, root)
    staged = staged_clients(spark, root)
    return warehouse.fact_order(t, read_table(spark, root, "mechanics"), staged, stored(warehouse.dim_client(staged)),
                                stored(warehouse.dim_operation(t)))


def build_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the whole warehouse; returns the published tables and row counts."""
    return warehouse.build_warehouse(
        spark, read_table(spark, root, "client_lines"), read_table(spark, root, "mechanics"),
        read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"), fresh_dir(spark, "warehouse"))


def warehouse_integrity_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the warehouse, then count the rows that break its keys and links."""
    out = fresh_dir(spark, "checked_warehouse")
    warehouse.build_warehouse(spark, read_table(spark, root, "client_lines"), read_table(spark, root, "mechanics"),
                              read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"), out)
    return warehouse.check_integrity(read_release(spark, out))


def build_normalised_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the normalised shop database; returns the published tables and row counts."""
    return shop_model.build_normalised_model(
        spark, read_table(spark, root, "client_lines"), read_table(spark, root, "mechanics", file_order=True),
        read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"), fresh_dir(spark, "shop_model"))


def warehouse_release_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the warehouse without the sheets received in the newest month, then with all, and compare both releases."""
    out = fresh_dir(spark, "warehouse_releases")
    lines, mechanics, sheets, rows = (read_table(spark, root, name) for name in ("client_lines", "mechanics", "task_sheets", "task_rows"))
    newest = sheets.agg(F.date_trunc("month", F.max("received_at")).cast("timestamp_ntz")).first()[0]
    for received in (sheets.filter(F.col("received_at") < F.lit(newest)), sheets):
        warehouse.build_warehouse(spark, lines, mechanics, received, rows, out)
    return warehouse.release_changes(spark, out, before=1, after=2)


def resolve_task_mechanics_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.resolve_task_mechanics(tasks(spark, root), read_table(spark, root, "mechanics"))


def resolve_task_clients_job(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_clients(spark, root)
    return warehouse.resolve_task_clients(tasks(spark, root), staged, warehouse.dim_client(staged))


def workbook_file_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Decode all delivered workbooks, write their sheets, rows and unreadable files, and return the tasks."""
    books = decode_files(read_table(spark, root, "workbook_files"), fresh_dir(spark, "workbook_files"))
    return conform.conform_tasks(books.sheets, books.rows, carry=("file_id",)).drop("row_id")


# --- indicators ------------------------------------------------------------------------------

def road_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return observations.load_road_dictionary(read_table(spark, root, "roads", file_order=True))


def indicator_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return observations.load_indicator_dictionary(read_table(spark, root, "indicators", file_order=True))


def load_road_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    return road_dictionary(spark, root)


def load_indicator_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_dictionary(spark, root)


def load_period_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    return observations.load_period_dictionary(read_table(spark, root, "period_types"))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched observations."""
    return observations.enrich_observations(read_table(spark, root, "observations"),
                                            road_dictionary(spark, root), indicator_dictionary(spark, root))


def enrich_observations_job(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root)


def report_cumulative_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_cumulative(enriched(spark, root))


def report_yearly_average_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_yearly_average(enriched(spark, root))


def report_cumulative_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_cumulative_pivot(enriched(spark, root))


def report_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_comparison(enriched(spark, root))


def build_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrich once (written to the checkpoint folder), then publish the four reports."""
    work = fresh_dir(spark, "reports")
    enriched(spark, root).write.mode("overwrite").parquet(f"{work}/_enriched")
    shared = spark.read.parquet(f"{work}/_enriched")
    return reports.build_reports(spark, shared, indicator_dictionary(spark, root), f"{work}/published")



# --- indicator analytics ---------------------------------------------------------------------

def cumulative_all_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.cumulative_all_indicators(enriched(spark, root))


def yearly_indicator_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.yearly_indicator_stats(enriched(spark, root))


def year_over_year_change_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.year_over_year_change(enriched(spark, root))


def road_share_of_network_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.road_share_of_network(enriched(spark, root))


def top_roads_per_indicator_year_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.top_roads_per_indicator_year(enriched(spark, root))


def report_comparison_all_years_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.report_comparison_all_years(enriched(spark, root))


def fleet_defect_share_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.fleet_defect_share(enriched(spark, root))


def indicator_trend_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.indicator_trend_forecast(enriched(spark, root))


def monthly_series_filled_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.monthly_series_filled(enriched(spark, root))


def rolling_12_month_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rolling_12_month_sum(indicators.monthly_series_filled(enriched(spark, root)))


def observation_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.observation_anomalies(indicators.monthly_series_filled(enriched(spark, root)))


def late_arrival_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.late_arrival_profile(read_table(spark, root, "observations"))


def indicator_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.indicator_coverage(enriched(spark, root))


def period_type_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.period_type_usage(read_table(spark, root, "observations"),
                                        read_table(spark, root, "period_types"))


def unknown_observation_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.unknown_observation_codes(read_table(spark, root, "observations"),
                                                road_dictionary(spark, root), indicator_dictionary(spark, root))


def dictionary_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.dictionary_conflicts(read_table(spark, root, "roads", file_order=True),
                                           read_table(spark, root, "indicators", file_order=True))


def approx_fact_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.approx_fact_quantiles(read_table(spark, root, "observations"))


def resent_observation_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return indicators.resent_observation_impact(read_table(spark, root, "observations"))


def observations_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every observation into a fresh current-values table and return that table."""
    table = indicators.current_values_table(spark, fresh_dir(spark, "observations_latest"), count_versions=True)
    table.merge(indicators.observation_versions(read_table(spark, root, "observations")), batch_id=0)
    return table.read()


def monthly_values_from_cumulative_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_history.monthly_values_from_cumulative(read_table(spark, root, "observations"))


def yearly_total_vintages_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_history.yearly_total_vintages(read_table(spark, root, "observations"))


def forecast_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_history.forecast_backtest(enriched(spark, root))


# --- shop analytics --------------------------------------------------------------------------

def priced_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Conformed tasks with the raw price cell and sheet id."""
    return conform.conform_tasks_with_price_text(read_table(spark, root, "task_sheets"),
                                                 read_table(spark, root, "task_rows"))


def daily_shop_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.daily_shop_summary(tasks(spark, root))


def mechanic_monthly_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.mechanic_monthly_workload(tasks(spark, root))


def mechanic_revenue_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.mechanic_revenue_rank(shop.mechanic_monthly_workload(tasks(spark, root)))


def mechanic_weighted_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours of each mechanic and month, weighted with the pay coefficient."""
    return shop.mechanic_weighted_hours(tasks(spark, root), resolve_task_mechanics_job(spark, root),
                                        read_table(spark, root, "mechanics", file_order=True))


def revenue_by_operation_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.revenue_by_operation(tasks(spark, root))


def revenue_by_manufacturer_model_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.revenue_by_manufacturer_model(tasks(spark, root))


def client_spend_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.client_spend_summary(fact_order_job(spark, root))


def car_service_history_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.car_service_history(tasks(spark, root))


def top_operations_per_manufacturer_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.top_operations_per_manufacturer(tasks(spark, root))


def repeat_repairs_30d_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.repeat_repairs_30d(tasks(spark, root))


def workbook_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.workbook_inventory(read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"))


def approx_price_quantiles_by_operation_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.approx_price_quantiles_by_operation(tasks(spark, root))


def approx_distinct_cars_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.approx_distinct_cars_per_month(tasks(spark, root))


def frequent_operation_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.frequent_operation_pairs(tasks(spark, root))


def price_rule_disagreement_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.price_rule_disagreement(priced_tasks(spark, root))


def unmatched_task_links_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.unmatched_task_links(tasks(spark, root), read_table(spark, root, "mechanics"),
                                     staged_clients(spark, root))


def sheet_header_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.sheet_header_audit(read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"))


# --- register --------------------------------------------------------------------------------

def passport_licence_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return register.passport_licence_conflicts(staged_clients(spark, root))


def co_owned_cars_job(spark: SparkSession, root: str) -> DataFrame:
    return register.co_owned_cars(staged_clients(spark, root))


def client_history_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the licence history by merging the register into it file by file."""
    return incremental.replay_client_history(spark, read_table(spark, root, "client_lines"),
                                             fresh_dir(spark, "client_history"))


def client_household_components_job(spark: SparkSession, root: str) -> DataFrame:
    return register.client_household_components(staged_clients(spark, root))


# --- data checks -----------------------------------------------------------------------------

def validate_client_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the register, write clean and quarantined lines, return the quarantined ones."""
    checked = quality.client_line_problems(read_table(spark, root, "client_lines"))
    return quality.write_split(checked, fresh_dir(spark, "validate_client_lines"))[1].select("line_id", "file_name", "problems")


def validate_task_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the task rows, write valid and quarantined rows, return the quarantined ones."""
    checked = quality.task_row_problems(priced_tasks(spark, root))
    return quality.write_split(checked, fresh_dir(spark, "validate_task_rows"))[1].select(
        "row_id", "workbook", "sheet_pos", "row_no", "problems")


def validate_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the observations, write clean and quarantined rows, return the quarantined ones."""
    checked = quality.observation_problems(
        read_table(spark, root, "observations"), road_dictionary(spark, root), indicator_dictionary(spark, root),
        read_table(spark, root, "period_types"))
    return quality.write_split(checked, fresh_dir(spark, "validate_observations"))[1].select("obs_id", "problems")


# --- exports ---------------------------------------------------------------------------------

def observations_to_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the observation table to CSV and return it read back."""
    return exports.export_csv(spark, read_table(spark, root, "observations"), fresh_dir(spark, "observations_csv"))


def export_observations_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish enriched observations partitioned by year and period type; return the dataset."""
    return exports.export_partitioned(spark, enriched(spark, root), fresh_dir(spark, "observations_by_year"))


# --- incremental maintenance -----------------------------------------------------------------

def upsert_dim_client_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the register into the client dimension in four batches of lines."""
    return incremental.replay_register(spark, read_table(spark, root, "client_lines"), fresh_dir(spark, "dim_client"))


def upsert_dim_operation_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every workbook, in arrival order, into the operation dimension."""
    out = incremental.replay_workbooks(
        spark, read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"),
        read_table(spark, root, "mechanics"), read_table(spark, root, "client_lines"),
        fresh_dir(spark, "dim_operation"), with_fact=False)
    return out["dim_operation"].select(*incremental.OPERATION_COLUMNS)


def incremental_fact_order_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Append fact rows workbook by workbook, keys resolved against the dimensions of each run."""
    out = incremental.replay_workbooks(
        spark, read_table(spark, root, "task_sheets"), read_table(spark, root, "task_rows"),
        read_table(spark, root, "mechanics"), read_table(spark, root, "client_lines"), fresh_dir(spark, "fact_append"))
    return out["fact_order"]


# --- learned jobs ----------------------------------------------------------------------------

def repair_price_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the price model, then predict the price of every task with an operation."""
    return models.repair_price_model(spark, tasks(spark, root), fresh_dir(spark, "price_model"))


def client_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Segment warehouse clients by spend, visits and cars."""
    return models.client_segments(shop.client_spend_summary(fact_order_job(spark, root)),
                                  fresh_dir(spark, "client_segments"))


# --- published report shapes -----------------------------------------------------------------

def report_cumulative_pivot_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    """The pivot report as published: one row per (road, indicator), one column per year."""
    return reports.cumulative_pivot_crosstab(reports.cumulative_pivot_long(enriched(spark, root)))


def report_comparison_chart_job(spark: SparkSession, root: str) -> DataFrame:
    """The comparison chart data with the value columns headed by the indicators' names."""
    return reports.label_comparison(reports.report_comparison(enriched(spark, root)), indicator_dictionary(spark, root))


def client_name_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Register lines held back from the client dimension: names with more than three parts."""
    return warehouse.client_name_quarantine(staged_clients(spark, root))

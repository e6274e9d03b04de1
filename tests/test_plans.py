"""Physical plans: no Python evaluation, filters reach the scan, windows are partitioned."""

import pytest

from depotflow.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["fact_order_job", "report_cumulative_pivot_job", "daily_shop_summary_job",
                                 "validate_observations_job", "monthly_series_filled_job", "repeat_repairs_30d_job"])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(getattr(jobs, job)(spark, sf001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_comparison_filters_reach_the_scan(spark, sf001):
    df = jobs.report_comparison_job(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(operiod), IsNotNull(obs_date), EqualTo(operiod,P)" in text \
        or ("EqualTo(operiod,P)" in text and "GreaterThanOrEqual(obs_date" in text)


def test_observation_scan_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.report_yearly_average_job(spark, sf001))
    scans = [line for line in text.splitlines() if "observations.parquet" in line and "ReadSchema" in line]
    assert scans and all("received_at" not in line for line in scans)


def test_running_totals_are_partitioned(spark, sf001):
    text = plan(jobs.report_cumulative_pivot_job(spark, sf001))
    window_lines = [line for line in text.splitlines() if "Window [" in line]
    assert window_lines and all("partition" not in line or "_chunk" in line or "dor_name" in line
                                for line in window_lines)
    assert "hashpartitioning(var_key" in text


def test_licence_history_windows_are_chunked(spark, sf001):
    from depotflow.plans import register, staging
    from depotflow.sources import read_table

    lines = read_table(spark, sf001, "client_lines")
    text = plan(register.client_history_scd2(staging.stage_clients(lines)))
    windows = [line for line in text.splitlines() if "Window [" in line]
    # Windows over register lines or versions split a passport into chunks. The table of one edge row per
    # (passport, chunk), the only one that is windowed by passport alone, is written before.
    assert windows and not any("_edge" in w for w in windows)
    assert all("[passport#" in w and ", _chunk#" in w.split("windowspecdefinition(")[1].split(")")[0] for w in windows)

"""Data checks: every input row tested against layout, format and dictionary rules.

Each check returns its input rows with an ordered list of problem codes; ``write_split`` writes clean and
quarantined rows apart in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions import is_vin, strip_ws
from depotflow.functions.dates import parse_day_month_year
from depotflow.operators import stored
from depotflow.plans.observations import road_key, var_key
from depotflow.plans.staging import cut_fields, drop_marker_lines

LINE_LENGTH = 69


def problem_list(*checks: tuple[str, Column]) -> Column:
    """The codes whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def _first_of(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``keys`` with the smallest ``order`` of each group, as ``_first``."""
    return df.groupBy(*keys).agg(F.min(order).alias("_first"))


def client_line_problems(lines: DataFrame) -> DataFrame:
    """Every non-marker register line with its problem codes (possibly none)."""
    rows = drop_marker_lines(lines).select("line_id", "file_name", "line", *cut_fields())
    first = _first_of(rows.filter(strip_ws("line") != ""), ["line"], "line_id").withColumnRenamed("line", "_line")
    rows = rows.join(first, rows["line"] == first["_line"], "left")
    blank = strip_ws("line") == ""
    name = (F.col("full_client_name") == "") | (F.size(F.split("full_client_name", " ")) > 3)
    checks = problem_list(
        ("length", F.length("line") != LINE_LENGTH), ("name", name),
        ("passport", ~F.col("passport").rlike("^[0-9]{10}$")), ("license", ~F.col("license").rlike("^[0-9]{6}$")),
        ("vin", ~is_vin("vin")), ("repeat", F.col("line_id") > F.col("_first")))
    return rows.select(*lines.columns,
                       F.when(blank, F.array(F.lit("blank"))).otherwise(checks).alias("problems"))


def validate_client_lines(lines: DataFrame) -> DataFrame:
    """Register lines with at least one problem: ``(line_id, file_name, problems)``."""
    return client_line_problems(lines).filter(F.size("problems") > 0).select("line_id", "file_name", "problems")


def task_row_problems(priced: DataFrame) -> DataFrame:
    """Every conformed task row with its problem codes; ``priced`` is conform_tasks_with_price_text."""
    first = _first_of(priced, ["sheet_id", "cells"], "row_id").select(
        F.col("sheet_id").alias("_s"), F.col("cells").alias("_c"), "_first")
    rows = priced.join(first, (priced["sheet_id"] == first["_s"]) & (priced["cells"] == first["_c"]), "left")

    def empty(c: str) -> Column:
        return F.col(c).isNull() | (strip_ws(c) == "")

    checks = problem_list(
        ("master", empty("master")), ("vin", ~is_vin(strip_ws("vin"))), ("operation", empty("operation")),
        ("price", F.col("price_of_repair").isNull() | F.coalesce(F.col("price_text").contains("-"), F.lit(False))),
        ("hours", ~F.coalesce(strip_ws("number_of_hours").rlike(r"^[0-9]+([.,][0-9]+)?$"), F.lit(False))),
        ("year", ~F.coalesce(strip_ws("manufacture_year").rlike("^[0-9]{4}$"), F.lit(False))),
        ("date", parse_day_month_year(strip_ws("date")).isNull()),
        ("repeat", F.col("row_id") > F.col("_first")))
    return rows.select("row_id", "sheet_id", "workbook", "sheet_pos", "row_no", "cells", checks.alias("problems"))


def validate_task_rows(priced: DataFrame) -> DataFrame:
    """Task rows with at least one problem: ``(row_id, workbook, sheet_pos, row_no, problems)``."""
    return task_row_problems(priced).filter(F.size("problems") > 0).select(
        "row_id", "workbook", "sheet_pos", "row_no", "problems")


def observation_problems(obs: DataFrame, roads: DataFrame, indicators: DataFrame, periods: DataFrame) -> DataFrame:
    """Every observation with its problem codes, against the three dictionaries."""
    base = obs.select("*", var_key("var_id").alias("var_key"), road_key("dor_id").alias("road_key"))
    r = stored(roads.select(F.col("road_key").alias("_rk"), F.lit(True).alias("_road_known")))
    i = stored(indicators.select(F.col("var_key").alias("_vk"), F.lit(True).alias("_var_known")))
    p = stored(periods.select(F.col("name").alias("_pn"), F.lit(True).alias("_period_known")).distinct())
    j = (base.join(r, base["road_key"] == r["_rk"], "left").join(i, base["var_key"] == i["_vk"], "left")
         .join(p, base["operiod"] == p["_pn"], "left"))
    checks = problem_list(
        ("indicator", F.col("_var_known").isNull()),
        ("road", F.col("dor_id").isNull() | F.col("_road_known").isNull()),
        ("date", F.col("obs_date").isNull()),
        ("period", F.col("_period_known").isNull()),
        ("fact", F.col("fact").isNull() | F.isnan("fact")),
        ("negative", F.coalesce(F.col("fact") < 0, F.lit(False))))
    return j.select(*obs.columns, checks.alias("problems"))


def validate_observations(obs: DataFrame, roads: DataFrame, indicators: DataFrame, periods: DataFrame) -> DataFrame:
    """Observations with at least one problem: ``(obs_id, problems)``."""
    return observation_problems(obs, roads, indicators, periods).filter(F.size("problems") > 0).select("obs_id", "problems")


def write_split(checked: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write checked rows once, split into ``root/clean=true`` and ``root/clean=false``; return both parts.

    Only the second part keeps ``problems``. Rows that were not checked, such as marker lines, go to neither.
    """
    split = checked.withColumn("clean", F.size("problems") == 0)
    split.write.mode("overwrite").partitionBy("clean").parquet(root)
    written = checked.sparkSession.read.schema(split.schema).parquet(root)
    return written.filter("clean").drop("clean", "problems"), written.filter("NOT clean").drop("clean")

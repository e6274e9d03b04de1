"""The four indicator reports: cumulative, yearly average, cumulative pivot and comparison."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions import format_amount
from depotflow.operators import running_aggregate, stored
from depotflow.sinks import publish_tables


def _year_range(year: int):
    """Half-open timestamp range of one calendar year; unlike ``year(c) = y`` it reaches the scan.

    The bounds are naive timestamps, independent of the session time zone.
    """
    def start(y: int):
        return F.lit(dt.datetime(y, 1, 1).isoformat(sep=" ")).cast("timestamp_ntz")
    return start(year), start(year + 1)


def report_cumulative(enriched: DataFrame, period: str = "H", indicator: str = "4110",
                      unit: str = "₽") -> DataFrame:
    """Yearly totals of one indicator per road name, a running total over the years, formatted.

    Unknown roads and rows without a year drop out; road codes sharing a name form one group.
    """
    rows = enriched.filter((F.col("operiod") == period) & (F.col("var_key") == indicator)
                           & F.col("year").isNotNull() & F.col("dor_name").isNotNull())
    yearly = rows.groupBy("year", "dor_name").agg(F.coalesce(F.sum("fact"), F.lit(0.0)).alias("fact"))
    by_road = Window.partitionBy("dor_name").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    cum = yearly.withColumn("cumulative_sum", F.sum("fact").over(by_road))
    return cum.select("year", "dor_name", "fact", "cumulative_sum",
                      format_amount("cumulative_sum", unit).alias("formatted_value"))


def report_yearly_average(enriched: DataFrame, period: str = "H", indicator: str = "4110") -> DataFrame:
    """Mean of the raw measurements per year over all roads, unknown ones included."""
    rows = enriched.filter((F.col("operiod") == period) & (F.col("var_key") == indicator)
                           & F.col("year").isNotNull())
    return rows.groupBy("year").agg(F.avg("fact").alias("average_fact")).orderBy("year")


def cumulative_pivot_long(enriched: DataFrame, period: str = "H",
                          indicators: Sequence[str] = ("17050", "17070", "17090")) -> DataFrame:
    """Per (road name, indicator name, year): the sum of running totals kept in arrival order.

    Running totals run per (indicator code, road name) in ``obs_id`` order and never reset at a
    year boundary. A null measure has a null total and the total carries on past it. Rows
    without a year, indicator name or total are then dropped. The rows in question are written first, so
    that ``enriched`` is read once, however often the running totals need its rows.
    """
    rows = stored(enriched.filter((F.col("operiod") == period) & F.col("var_key").isin(list(indicators))
                                  & F.col("dor_name").isNotNull()).select("obs_id", "var_key", "dor_name", "var_name", "year", "fact"), "pivot_rows")
    totals = running_aggregate(rows, ["var_key", "dor_name"], "obs_id", "fact", "_running")
    kept = totals.withColumn("running_total", F.when(F.col("fact").isNotNull(), F.col("_running"))).filter(
        F.col("year").isNotNull() & F.col("var_name").isNotNull() & F.col("running_total").isNotNull())
    return kept.groupBy("dor_name", "var_name", "year").agg(F.sum("running_total").alias("value"))


def cumulative_pivot_crosstab(cells: DataFrame) -> DataFrame:
    """The published crosstab: one row per (road, indicator), one column per year, zeros filled."""
    years = [r[0] for r in cells.select("year").distinct().orderBy("year").collect()]
    wide = cells.groupBy("dor_name", "var_name").pivot("year", years).agg(F.sum("value"))
    return wide.na.fill(0.0, [str(y) for y in years])


def report_cumulative_pivot(enriched: DataFrame, period: str = "H",
                            indicators: Sequence[str] = ("17050", "17070", "17090")) -> DataFrame:
    """The pivot report in long form: every (road, indicator) pair with every kept year.

    Cells without running totals are 0. This is the crosstab unpivoted, so the pair x year
    grid comes from the pivot rather than from a cross join.
    """
    cells = cumulative_pivot_long(enriched, period, indicators)
    wide = cumulative_pivot_crosstab(cells)
    year_cols = [c for c in wide.columns if c not in ("dor_name", "var_name")]
    if not year_cols:
        return cells.select("dor_name", "var_name", F.col("year").cast("int"), F.col("value").cast("double"))
    long = wide.unpivot(["dor_name", "var_name"], year_cols, "year", "value")
    return long.select("dor_name", "var_name", F.col("year").cast("int").alias("year"),
                       F.col("value").cast("double").alias("value"))


def report_comparison(enriched: DataFrame, period: str = "P", indicators: Sequence[str] = ("200047", "200048"),
                      year: int = 2003) -> DataFrame:
    """Per road name, the year's sums of each indicator side by side (``value_<code>``).

    Both columns are present even when an indicator has no rows; missing sums are 0.
    """
    start, end = _year_range(year)
    rows = enriched.filter((F.col("operiod") == period) & F.col("var_key").isin(list(indicators))
                           & (F.col("obs_date") >= start) & (F.col("obs_date") < end)
                           & F.col("dor_name").isNotNull())
    sums = [F.coalesce(F.sum(F.when(F.col("var_key") == code, F.col("fact"))), F.lit(0.0)).alias(f"value_{code}")
            for code in indicators]
    return rows.groupBy("dor_name").agg(*sums)


def label_comparison(report: DataFrame, indicator_dict: DataFrame,
                     indicators: Sequence[str] = ("200047", "200048")) -> DataFrame:
    """Head the value columns with the indicators' dictionary names, or the code without one.

    Only the listed codes are looked up. A name used twice, or equal to ``dor_name``, gets its
    code appended so that the headers stay distinct.
    """
    found = {r["var_key"]: r["name"] for r in
             indicator_dict.filter(F.col("var_key").isin(list(indicators))).collect()}
    used = {"dor_name"}
    renames = {}
    for code in indicators:
        label = found.get(code) or code
        if label in used:
            label = f"{label} ({code})"
        used.add(label)
        renames[f"value_{code}"] = label
    return report.withColumnsRenamed(renames)


REPORT_NAMES = ("report_cumulative", "report_yearly_average", "report_cumulative_pivot", "report_comparison")


def build_reports(spark: SparkSession, enriched: DataFrame, indicator_dict: DataFrame, out_root: str) -> DataFrame:
    """Publish the four reports with default parameters under ``out_root``.

    ``enriched`` should already be materialised (written once) so that all four reports share
    it. The pivot is published as its crosstab and the comparison with labelled columns.
    Returns ``(report_name, row_count)``; the pivot counts crosstab rows.
    """
    tables = {
        "report_cumulative": report_cumulative(enriched),
        "report_yearly_average": report_yearly_average(enriched),
        "report_cumulative_pivot": cumulative_pivot_crosstab(cumulative_pivot_long(enriched)),
        "report_comparison": label_comparison(report_comparison(enriched), indicator_dict),
    }
    return publish_tables(spark, tables, out_root, name_col="report_name")

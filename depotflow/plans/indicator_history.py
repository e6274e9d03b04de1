"""Indicators looked at over time: increases behind accumulated values, earlier states of totals, tested forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions import month_start
from depotflow.operators import null_safe_join, stored
from depotflow.plans.indicators import NATURAL_KEY, latest_by_key, observation_versions, yearly_sums_by_road_name
from depotflow.plans.observations import road_key


def monthly_values_from_cumulative(obs: DataFrame, cumulative: str = "H", single: str = "P") -> DataFrame:
    """Monthly increases behind values that accumulate from 1 January, beside the values reported for those months.

    Each month with a ``cumulative`` value gives one row, from the latest version of every measurement. Its
    increase is counted from the nearest earlier such month of the year and may thus cover several months, whose
    ``single`` values are added up in ``reported_value`` (null without any). Corrections downwards give negative
    increases. Rows are brought down to one per month before series are put in order.
    """
    series = ["var_key", "dor_id"]
    latest = latest_by_key(observation_versions(obs), count_versions=False).filter(
        F.col("operiod").isin(cumulative, single)).dropna(subset=[*series, "obs_date", "fact"])
    accumulated = F.col("operiod") == cumulative
    months = latest.groupBy(*series, F.year("obs_date").alias("year"), month_start("obs_date").alias("month")).agg(
        F.max_by("fact", F.when(accumulated, F.col("obs_date"))).alias("cumulative_value"),
        F.sum(F.when(~accumulated, F.col("fact"))).alias("reported"))
    in_year = Window.partitionBy(*series, "year").orderBy("month")
    # single values belong to the next month that closes with an accumulated one
    closing = F.first(F.when(F.col("cumulative_value").isNotNull(), F.col("month")), ignorenulls=True).over(
        in_year.rowsBetween(0, Window.unboundedFollowing))
    closed = months.withColumn("closing", closing).filter(F.col("closing").isNotNull()).groupBy(
        *series, "year", F.col("closing").alias("month")).agg(
        F.max("cumulative_value").alias("cumulative_value"), F.sum("reported").alias("reported_value"))
    before = F.lag("cumulative_value", 1, 0.0).over(in_year)
    month_before = F.coalesce(F.month(F.lag("month").over(in_year)), F.lit(0))
    return closed.select(*series, "month", "cumulative_value", (F.col("cumulative_value") - before).alias("increase"),
                         (F.month("month") - month_before).alias("months_covered"), "reported_value")


def yearly_total_vintages(obs: DataFrame) -> DataFrame:
    """Every yearly total as it was known at the end of each month in which data for it arrived.

    A measurement counts with its largest ``obs_id`` received by then; a missing measure adds nothing. Its value
    holds from one month of arrival to the next, and values with the same span are added up first. What is
    compared with the months of a total therefore depends on the calendar, not on the number of observations.
    """
    total = ["var_key", "road_key", "operiod", "year"]
    arrived = observation_versions(obs.filter(F.col("obs_date").isNotNull())).groupBy(
        *NATURAL_KEY, month_start("received_at").alias("since")).agg(F.max(F.struct("obs_id", "fact")).alias("newest"))
    history = Window.partitionBy(*NATURAL_KEY).orderBy("since")
    known = arrived.select(
        "var_key", road_key("dor_id").alias("road_key"), "operiod", F.year("obs_date").alias("year"), "since",
        F.lead("since").over(history).alias("until"), F.max("newest").over(history)["fact"].alias("fact"))
    spans = stored(known.groupBy(*total, "since", "until").agg(
        F.count(F.lit(1)).alias("measurements"), F.coalesce(F.sum("fact"), F.lit(0.0)).alias("total")), "total_spans")
    months = spans.select(*[F.col(c).alias(f"of_{c}") for c in total], F.col("since").alias("known_month")).distinct()
    held = null_safe_join(spans, months, [(c, f"of_{c}") for c in total], "inner").filter(
        (F.col("since") <= F.col("known_month")) & (F.col("until").isNull() | (F.col("known_month") < F.col("until"))))
    return held.groupBy(*total, "known_month").agg(F.sum("measurements").alias("measurements"), F.sum("total").alias("total"))


def forecast_backtest(enriched: DataFrame, period: str = "P", min_years: int = 3) -> DataFrame:
    """How far yearly trend forecasts were off in past years, beside repeating the total of the year before.

    A year is forecast from the earlier years alone, wherever there are at least ``min_years`` of them and the year
    before is among them. Errors are mean absolute differences over all tested years and roads of an indicator.
    """
    yearly = yearly_sums_by_road_name(enriched.filter(F.col("operiod") == period))
    series = Window.partitionBy("var_key", "dor_name").orderBy("year")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    x = F.col("year").cast("double")
    tested = yearly.select(
        "var_key", "year", "fact", F.count(F.lit(1)).over(earlier).alias("years"), F.lag("year").over(series).alias("year_before"),
        F.lag("fact").over(series).alias("plain"),
        (F.avg("fact").over(earlier) + F.regr_slope("fact", x).over(earlier) * (x - F.avg(x).over(earlier))).alias("trend"),
    ).filter((F.col("years") >= min_years) & (F.col("year_before") == F.col("year") - 1))
    return tested.groupBy("var_key").agg(
        F.count(F.lit(1)).alias("tested"), F.avg(F.abs(F.col("trend") - F.col("fact"))).alias("trend_error"),
        F.avg(F.abs(F.col("plain") - F.col("fact"))).alias("plain_error"))

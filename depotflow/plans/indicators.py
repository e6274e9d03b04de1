"""Analytics over enriched railway indicator observations.

All functions take the output of ``enrich_observations`` (or the raw observations where
stated) and return one DataFrame. Aggregations are partial (map-side combined) and the
windows run over small groups: years of one series, roads of one indicator-year, or months of
one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions import month_start, strip_ws
from depotflow.operators import last_wins
from depotflow.plans.observations import clean_fact, road_key, var_key
from depotflow.sinks import KeyedTable

FLEET_OWN, FLEET_HIRED = "200047", "200048"


def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _sum0(col: str = "fact"):
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def yearly_sums_by_road_name(enriched: DataFrame) -> DataFrame:
    """fact per (operiod, var_key, dor_name, year); unknown roads and null keys left out."""
    rows = _nonnull(enriched, "operiod", "var_key", "dor_name", "year")
    return rows.groupBy("operiod", "var_key", "dor_name", "year").agg(_sum0().alias("fact"))


def cumulative_all_indicators(enriched: DataFrame) -> DataFrame:
    """Yearly sums per road name for every period type and indicator, with running totals."""
    yearly = yearly_sums_by_road_name(enriched)
    w = Window.partitionBy("operiod", "var_key", "dor_name").orderBy("year").rowsBetween(
        Window.unboundedPreceding, 0)
    return yearly.withColumn("cumulative_sum", F.sum("fact").over(w)).select(
        "operiod", "var_key", "dor_name", "year", "fact", "cumulative_sum")


def yearly_indicator_stats(enriched: DataFrame) -> DataFrame:
    """Row counts and sum, mean, min and max of the measure per (indicator, road code, period, year)."""
    rows = _nonnull(enriched, "var_key", "road_key", "operiod", "year")
    return rows.groupBy("var_key", "road_key", "operiod", "year").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("fact").alias("fact_count"),
        F.sum("fact").alias("fact_sum"), F.avg("fact").alias("fact_mean"),
        F.min("fact").alias("fact_min"), F.max("fact").alias("fact_max"))


def year_over_year_change(enriched: DataFrame) -> DataFrame:
    """fact_sum per (operiod, var_key, dor_name, year) against the same series a year earlier.

    The previous value is that of ``year - 1`` exactly (a one-year range frame), null when that
    year has no rows.
    """
    yearly = yearly_sums_by_road_name(enriched).withColumnRenamed("fact", "fact_sum")
    prev = Window.partitionBy("operiod", "var_key", "dor_name").orderBy("year").rangeBetween(-1, -1)
    with_prev = yearly.withColumn("prev_sum", F.sum("fact_sum").over(prev))
    change = F.col("fact_sum") - F.col("prev_sum")
    return with_prev.select(
        "operiod", "var_key", "dor_name", "year", "fact_sum", "prev_sum", change.alias("change"),
        F.when(F.col("prev_sum") != 0, change / F.col("prev_sum")).alias("pct_change"))


def road_share_of_network(enriched: DataFrame) -> DataFrame:
    """Each road name's share of the yearly network total of every indicator and period type."""
    sums = yearly_sums_by_road_name(enriched).withColumnRenamed("fact", "fact_sum")
    total = F.sum("fact_sum").over(Window.partitionBy("operiod", "var_key", "year"))
    return sums.withColumn("_total", total).select(
        "operiod", "var_key", "year", "dor_name", "fact_sum",
        F.when(F.col("_total") != 0, F.col("fact_sum") / F.col("_total")).alias("share"))


def top_roads_per_indicator_year(enriched: DataFrame, period: str = "P", k: int = 3) -> DataFrame:
    """The ``k`` road names with the largest yearly total of each indicator (ties by name)."""
    rows = _nonnull(enriched.filter(F.col("operiod") == period), "var_key", "dor_name", "year")
    sums = rows.groupBy("var_key", "year", "dor_name").agg(_sum0().alias("fact_sum"))
    w = Window.partitionBy("var_key", "year").orderBy(F.desc("fact_sum"), F.asc("dor_name"))
    ranked = sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("var_key", "year", F.col("rank").cast("int"), "dor_name", "fact_sum")


def _two_indicator_sums(rows: DataFrame, keys: list[str], codes: tuple[str, str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("var_key") == c, F.col("fact"))), F.lit(0.0)).alias(f"value_{c}")
        for c in codes])


def report_comparison_all_years(enriched: DataFrame, period: str = "P",
                                codes: tuple[str, str] = (FLEET_OWN, FLEET_HIRED)) -> DataFrame:
    """Per year and road name, the sums of the two fleet indicators side by side."""
    rows = _nonnull(enriched.filter((F.col("operiod") == period) & F.col("var_key").isin(list(codes))),
                    "year", "dor_name")
    return _two_indicator_sums(rows, ["year", "dor_name"], codes).select(
        "year", "dor_name", *[f"value_{c}" for c in codes])


def fleet_defect_share(enriched: DataFrame, period: str = "P") -> DataFrame:
    """Share of own wagons in the faulty fleet per road name and year."""
    rows = _nonnull(enriched.filter((F.col("operiod") == period)
                                    & F.col("var_key").isin(FLEET_OWN, FLEET_HIRED)), "dor_name", "year")
    sums = _two_indicator_sums(rows, ["dor_name", "year"], (FLEET_OWN, FLEET_HIRED))
    own, hired = F.col(f"value_{FLEET_OWN}"), F.col(f"value_{FLEET_HIRED}")
    return sums.select("dor_name", "year", own.alias("own"), hired.alias("hired"),
                       F.when(own + hired != 0, own / (own + hired)).alias("share_own"))


def indicator_trend_forecast(enriched: DataFrame, period: str = "P", min_years: int = 3) -> DataFrame:
    """Next year's total per (indicator, road name) from a least-squares line over yearly totals."""
    yearly = yearly_sums_by_road_name(enriched).filter(F.col("operiod") == period)
    x = F.col("year").cast("double")
    fit = yearly.groupBy("var_key", "dor_name").agg(
        F.count(F.lit(1)).alias("years_used"), F.covar_pop(x, F.col("fact")).alias("_cov"),
        F.var_pop(x).alias("_var"), F.avg(x).alias("_mx"), F.avg("fact").alias("_my"),
        F.max("year").alias("_last"))
    fit = fit.filter(F.col("years_used") >= min_years)
    slope = F.col("_cov") / F.col("_var")
    next_year = F.col("_last") + 1
    return fit.select(
        "var_key", "dor_name", F.col("years_used").cast("int"), slope.alias("slope"),
        next_year.cast("int").alias("forecast_year"),
        (F.col("_my") + slope * (next_year.cast("double") - F.col("_mx"))).alias("forecast"))


SERIES = ["var_key", "road_key", "operiod"]


def monthly_series_filled(enriched: DataFrame) -> DataFrame:
    """Gap-free monthly series per (indicator, road code, period type) with empty months explicit.

    Months are generated per series from its first to its last month, so the work grows with
    the series' span, not with a cross product.
    """
    rows = _nonnull(enriched, "var_key", "road_key", "operiod", "obs_date").withColumn(
        "month", month_start("obs_date"))
    monthly = rows.groupBy(*SERIES, "month").agg(F.count(F.lit(1)).alias("row_count"),
                                                 F.sum("fact").alias("fact_sum"))
    spans = monthly.groupBy(*SERIES).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    grid = spans.select(*SERIES, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH")))
                        .alias("month"))
    filled = grid.join(monthly, SERIES + ["month"], "left")
    return filled.select(*SERIES, "month", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                         "fact_sum")


def rolling_12_month_sum(filled: DataFrame) -> DataFrame:
    """Trailing twelve-month totals over a gap-free monthly series, for months with rows."""
    w = Window.partitionBy(*SERIES).orderBy("month").rowsBetween(-11, 0)
    out = filled.select(*SERIES, "month", "row_count",
                        F.sum(F.coalesce("fact_sum", F.lit(0.0))).over(w).alias("rolling_sum"),
                        F.count("fact_sum").over(w).cast("int").alias("months_with_data"))
    return out.filter(F.col("row_count") > 0).drop("row_count")


def observation_anomalies(filled: DataFrame, min_months: int = 12, threshold: float = 3.0) -> DataFrame:
    """Months whose total lies more than ``threshold`` population standard deviations from the mean."""
    rows = filled.filter(F.col("fact_sum").isNotNull())
    stats = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"), F.avg("fact_sum").alias("_m"),
                                      F.stddev_pop("fact_sum").alias("_s"))
    stats = stats.filter((F.col("_n") >= min_months) & (F.col("_s") > 0))
    z = (F.col("fact_sum") - F.col("_m")) / F.col("_s")
    return (rows.join(stats, SERIES).select(*SERIES, "month", "fact_sum", z.alias("z"))
            .filter(F.abs(F.col("z")) > threshold))


def late_arrival_profile(obs: DataFrame, late_days: float = 90.0) -> DataFrame:
    """Delay between observation date and arrival per road code and year."""
    rows = obs.filter(F.col("obs_date").isNotNull()).select(
        road_key("dor_id").alias("road_key"), F.year("obs_date").alias("year"),
        (F.timestamp_diff("MICROSECOND", F.col("obs_date"), F.col("received_at")) / F.lit(86_400_000_000.0))
        .alias("delay"))
    return rows.groupBy("road_key", "year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("delay") > late_days, True)).alias("late_rows"),
        F.max("delay").alias("max_delay_days"), F.avg("delay").alias("mean_delay_days"))


def indicator_coverage(enriched: DataFrame) -> DataFrame:
    """Rows, roads, years and missing measures of each indicator code."""
    rows = enriched.filter(F.col("var_key").isNotNull())
    return rows.groupBy("var_key").agg(
        F.max("var_name").alias("var_name"), F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("road_key").alias("road_count"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.count(F.when(F.col("fact").isNull(), True)).alias("null_fact_rows"))


def period_type_usage(obs: DataFrame, periods: DataFrame) -> DataFrame:
    """Use of each period-type code and whether the period dictionary knows it (exact match)."""
    used = obs.groupBy("operiod").agg(F.count(F.lit(1)).alias("row_count"))
    p = periods.select(F.col("name").alias("_name"), "description")
    joined = used.join(p, used["operiod"] == p["_name"], "left")
    return joined.select("operiod", "row_count", F.col("_name").isNotNull().alias("known"), "description")


def unknown_observation_codes(obs: DataFrame, roads: DataFrame, indicators: DataFrame) -> DataFrame:
    """Road and indicator codes used by observations but missing from the dictionaries."""
    codes = obs.select("obs_id", road_key("dor_id").alias("road_key"), var_key("var_id").alias("var_key"))
    road_miss = codes.filter(F.col("road_key").isNotNull()).join(
        roads.select(F.col("road_key")), "road_key", "left_anti").select(
        F.lit("road").alias("kind"), F.col("road_key").alias("code"), "obs_id")
    var_miss = codes.filter(F.col("var_key").isNotNull()).join(
        indicators.select("var_key"), "var_key", "left_anti").select(
        F.lit("indicator").alias("kind"), F.col("var_key").alias("code"), "obs_id")
    return road_miss.unionByName(var_miss).groupBy("kind", "code").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("obs_id").alias("first_obs_id"),
        F.max("obs_id").alias("last_obs_id"))


def _conflicts(rows: DataFrame, kind: str) -> DataFrame:
    grouped = rows.groupBy("code").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.max(F.col("name").isNull()).alias("has_null"),
        F.max_by("name", "_ord").alias("current_name"), F.count(F.lit(1)).alias("row_count"))
    distinct_values = F.size("names") + F.when(F.col("has_null"), 1).otherwise(0)
    return grouped.filter(distinct_values > 1).select(F.lit(kind).alias("kind"), "code", "names", "has_null",
                                                      "current_name", "row_count")


def dictionary_conflicts(roads: DataFrame, indicators: DataFrame) -> DataFrame:
    """Dictionary codes carrying more than one name, with the name lookups use (the last row's).

    ``roads`` and ``indicators`` carry ``_ord``, the stored row position.
    """
    r = roads.select(road_key("dor_id").alias("code"), "name", "_ord").filter(F.col("code").isNotNull())
    i = indicators.select(var_key("var_id").alias("code"), strip_ws("name").alias("name"), "_ord")
    return _conflicts(r, "road").unionByName(_conflicts(i, "indicator"))


def approx_fact_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of the measure per indicator and period type.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is at most
    ``n / accuracy``.
    """
    rows = obs.select(var_key("var_id").alias("var_key"), "operiod", clean_fact("fact").alias("fact")).filter(
        F.col("fact").isNotNull() & F.col("var_key").isNotNull() & F.col("operiod").isNotNull())
    q = F.percentile_approx("fact", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("var_key", "operiod").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return out.select("var_key", "operiod", "row_count", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


NATURAL_KEY = ["var_key", "dor_id", "obs_date", "operiod"]


def observation_versions(obs: DataFrame) -> DataFrame:
    """Observations keyed by their natural key: ``(var_key, dor_id, obs_date, operiod, ...)``."""
    return obs.select(var_key("var_id").alias("var_key"), "dor_id", "obs_date", "operiod", "obs_id",
                      clean_fact("fact").alias("fact"), "received_at")


def latest_by_key(versions: DataFrame, count_versions: bool = True) -> DataFrame:
    """The version with the largest ``obs_id`` of each natural key (nulls equal in the key).

    With ``count_versions`` a ``versions`` column counts the rows of each key; with a ``versions``
    column already present (an earlier merge), those counts are added up.
    """
    latest = last_wins(versions, NATURAL_KEY, ["obs_id", "fact", "received_at"], "obs_id")
    if not count_versions:
        return latest
    n = F.sum("versions") if "versions" in versions.columns else F.count(F.lit(1))
    counts = versions.groupBy(*NATURAL_KEY).agg(
        n.alias("versions"), F.max_by(F.struct("obs_id", "fact", "received_at"), "obs_id").alias("_v"))
    return counts.select(*NATURAL_KEY, "_v.obs_id", "_v.fact", "_v.received_at", F.col("versions").cast("bigint"))


def observations_latest(obs: DataFrame) -> DataFrame:
    """Current value of every measurement: the latest received observation per natural key."""
    return latest_by_key(observation_versions(obs))


def current_values_table(spark: SparkSession, path: str, count_versions: bool = False) -> KeyedTable:
    """The table of current measurement values at ``path``: one row per natural key, that with the largest ``obs_id``.

    Rows as from ``observation_versions`` are merged into it batch by batch; late rows update their key whenever
    they arrive. With ``count_versions`` it also counts the observations of each key, in which case no
    observation may come in two batches.
    """
    schema = ("var_key string, dor_id bigint, obs_date timestamp_ntz, operiod string, obs_id bigint, fact double, "
              "received_at timestamp_ntz" + ", versions bigint" * count_versions)
    return KeyedTable(spark, path, NATURAL_KEY, lambda rows: latest_by_key(rows, count_versions), schema,
                      buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))


def resent_observation_impact(obs: DataFrame) -> DataFrame:
    """What re-sent and corrected measurements add to yearly totals.

    One row per indicator, road, period type and year with a measurement received more than once: the sum over
    every received row beside the sum over the latest version of each measurement. Undated rows are left out.
    """
    measured = observation_versions(obs.filter(F.col("obs_date").isNotNull())).groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("received"), F.sum("fact").alias("total"), F.max_by("fact", "obs_id").alias("latest"))
    return measured.groupBy("var_key", road_key("dor_id").alias("road_key"), "operiod", F.year("obs_date").alias("year")).agg(
        F.sum("received").alias("received_rows"), F.count(F.lit(1)).alias("measurements"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("received_sum"),
        F.coalesce(F.sum("latest"), F.lit(0.0)).alias("current_sum")).filter("received_rows > measurements")

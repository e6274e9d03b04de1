"""DuckDB statements stating what the indicator analytics return."""

from depotflow.plans.sql_fragments import (
    ENRICHED,
    INDICATOR_DICTIONARY,
    ROAD_DICTIONARY,
    strip_ws,
    zero_pad,
)

_YEARLY = f"""
SELECT operiod, var_key, dor_name, year, coalesce(sum(fact), 0) AS fact FROM ({ENRICHED})
WHERE operiod IS NOT NULL AND var_key IS NOT NULL AND dor_name IS NOT NULL AND year IS NOT NULL
GROUP BY operiod, var_key, dor_name, year
"""

CUMULATIVE_ALL_INDICATORS_SQL = f"""
SELECT operiod, var_key, dor_name, year, fact,
  sum(fact) OVER (PARTITION BY operiod, var_key, dor_name ORDER BY year ROWS UNBOUNDED PRECEDING) AS cumulative_sum
FROM ({_YEARLY})
"""

YEARLY_INDICATOR_STATS_SQL = f"""
SELECT var_key, road_key, operiod, year, count(*) AS row_count, count(fact) AS fact_count, sum(fact) AS fact_sum,
       avg(fact) AS fact_mean, min(fact) AS fact_min, max(fact) AS fact_max
FROM ({ENRICHED})
WHERE var_key IS NOT NULL AND road_key IS NOT NULL AND operiod IS NOT NULL AND year IS NOT NULL
GROUP BY var_key, road_key, operiod, year
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
SELECT a.operiod, a.var_key, a.dor_name, a.year, a.fact AS fact_sum, b.fact AS prev_sum, a.fact - b.fact AS change,
       CASE WHEN b.fact IS NULL OR b.fact = 0 THEN NULL ELSE (a.fact - b.fact) / b.fact END AS pct_change
FROM ({_YEARLY}) a LEFT JOIN ({_YEARLY}) b
  ON a.operiod = b.operiod AND a.var_key = b.var_key AND a.dor_name = b.dor_name AND b.year = a.year - 1
"""

ROAD_SHARE_OF_NETWORK_SQL = f"""
SELECT operiod, var_key, year, dor_name, fact AS fact_sum,
  CASE WHEN sum(fact) OVER (PARTITION BY operiod, var_key, year) = 0 THEN NULL
       ELSE fact / sum(fact) OVER (PARTITION BY operiod, var_key, year) END AS share
FROM ({_YEARLY})
"""

TOP_ROADS_PER_INDICATOR_YEAR_SQL = f"""
SELECT var_key, year, rank, dor_name, fact_sum FROM (
  SELECT var_key, year, dor_name, fact_sum,
         CAST(row_number() OVER (PARTITION BY var_key, year ORDER BY fact_sum DESC, dor_name) AS INTEGER) AS rank
  FROM (SELECT var_key, year, dor_name, coalesce(sum(fact), 0) AS fact_sum FROM ({ENRICHED})
        WHERE operiod = 'P' AND var_key IS NOT NULL AND dor_name IS NOT NULL AND year IS NOT NULL
        GROUP BY var_key, year, dor_name))
WHERE rank <= 3
"""

REPORT_COMPARISON_ALL_YEARS_SQL = f"""
SELECT year, dor_name,
  coalesce(sum(CASE WHEN var_key = '200047' THEN fact END), 0) AS value_200047,
  coalesce(sum(CASE WHEN var_key = '200048' THEN fact END), 0) AS value_200048
FROM ({ENRICHED})
WHERE operiod = 'P' AND var_key IN ('200047', '200048') AND year IS NOT NULL AND dor_name IS NOT NULL
GROUP BY year, dor_name
"""

FLEET_DEFECT_SHARE_SQL = f"""
SELECT dor_name, year, value_200047 AS own, value_200048 AS hired,
  CASE WHEN value_200047 + value_200048 = 0 THEN NULL ELSE value_200047 / (value_200047 + value_200048) END AS share_own
FROM ({REPORT_COMPARISON_ALL_YEARS_SQL})
"""

INDICATOR_TREND_FORECAST_SQL = f"""
SELECT var_key, dor_name, CAST(count(*) AS INTEGER) AS years_used, regr_slope(fact, year) AS slope,
       CAST(max(year) + 1 AS INTEGER) AS forecast_year,
       regr_intercept(fact, year) + regr_slope(fact, year) * (max(year) + 1) AS forecast
FROM ({_YEARLY}) WHERE operiod = 'P'
GROUP BY var_key, dor_name HAVING count(*) >= 3
"""

MONTHLY_SERIES_FILLED_SQL = f"""
WITH r AS (SELECT var_key, road_key, operiod, CAST(date_trunc('month', obs_date) AS DATE) AS month, fact
           FROM ({ENRICHED})
           WHERE var_key IS NOT NULL AND road_key IS NOT NULL AND operiod IS NOT NULL AND obs_date IS NOT NULL),
m AS (SELECT var_key, road_key, operiod, month, count(*) AS row_count, sum(fact) AS fact_sum
      FROM r GROUP BY var_key, road_key, operiod, month),
g AS (SELECT var_key, road_key, operiod,
             CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY var_key, road_key, operiod)
SELECT g.var_key, g.road_key, g.operiod, g.month, coalesce(m.row_count, 0) AS row_count, m.fact_sum
FROM g LEFT JOIN m ON g.var_key = m.var_key AND g.road_key = m.road_key AND g.operiod = m.operiod
                  AND g.month = m.month
"""

ROLLING_12_MONTH_SUM_SQL = f"""
SELECT var_key, road_key, operiod, month, rolling_sum, months_with_data FROM (
  SELECT *, sum(coalesce(fact_sum, 0)) OVER w AS rolling_sum, CAST(count(fact_sum) OVER w AS INTEGER) AS months_with_data
  FROM ({MONTHLY_SERIES_FILLED_SQL})
  WINDOW w AS (PARTITION BY var_key, road_key, operiod ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
WHERE row_count > 0
"""

OBSERVATION_ANOMALIES_SQL = f"""
WITH f AS (SELECT * FROM ({MONTHLY_SERIES_FILLED_SQL}) WHERE fact_sum IS NOT NULL),
s AS (SELECT var_key, road_key, operiod, count(*) AS n, avg(fact_sum) AS m, stddev_pop(fact_sum) AS sd
      FROM f GROUP BY var_key, road_key, operiod)
SELECT f.var_key, f.road_key, f.operiod, f.month, f.fact_sum, (f.fact_sum - s.m) / s.sd AS z
FROM f JOIN s ON f.var_key = s.var_key AND f.road_key = s.road_key AND f.operiod = s.operiod
WHERE s.n >= 12 AND s.sd > 0 AND abs((f.fact_sum - s.m) / s.sd) > 3
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT road_key, year, count(*) AS row_count, count(*) FILTER (WHERE delay > 90) AS late_rows,
       max(delay) AS max_delay_days, avg(delay) AS mean_delay_days
FROM (SELECT {zero_pad('dor_id')} AS road_key, CAST(year(obs_date) AS INTEGER) AS year,
             (epoch_us(received_at) - epoch_us(obs_date)) / 86400000000.0 AS delay
      FROM observations WHERE obs_date IS NOT NULL)
GROUP BY road_key, year
"""

INDICATOR_COVERAGE_SQL = f"""
SELECT var_key, max(var_name) AS var_name, count(*) AS row_count, count(DISTINCT road_key) AS road_count,
       min(year) AS first_year, max(year) AS last_year, count(*) FILTER (WHERE fact IS NULL) AS null_fact_rows
FROM ({ENRICHED}) WHERE var_key IS NOT NULL GROUP BY var_key
"""

PERIOD_TYPE_USAGE_SQL = """
SELECT u.operiod, u.row_count, p.name IS NOT NULL AS known, p.description
FROM (SELECT operiod, count(*) AS row_count FROM observations GROUP BY operiod) u
LEFT JOIN period_types p ON u.operiod = p.name
"""

UNKNOWN_OBSERVATION_CODES_SQL = f"""
WITH c AS (SELECT obs_id, {zero_pad('dor_id')} AS road_key, {strip_ws('var_id')} AS var_key FROM observations)
SELECT 'road' AS kind, road_key AS code, count(*) AS row_count, min(obs_id) AS first_obs_id, max(obs_id) AS last_obs_id
FROM c WHERE road_key IS NOT NULL AND road_key NOT IN (SELECT road_key FROM ({ROAD_DICTIONARY})) GROUP BY road_key
UNION ALL
SELECT 'indicator', var_key, count(*), min(obs_id), max(obs_id)
FROM c WHERE var_key IS NOT NULL AND var_key NOT IN (SELECT var_key FROM ({INDICATOR_DICTIONARY})) GROUP BY var_key
"""

_CONFLICTS = """
SELECT '{kind}' AS kind, code, list_sort(list_distinct(list(name))) AS names, bool_or(name IS NULL) AS has_null,
       arg_max_null(name, ord) AS current_name, count(*) AS row_count
FROM ({rows}) GROUP BY code
HAVING count(DISTINCT name) + CASE WHEN bool_or(name IS NULL) THEN 1 ELSE 0 END > 1
"""

DICTIONARY_CONFLICTS_SQL = (
    _CONFLICTS.format(kind="road", rows=f"SELECT {zero_pad('dor_id')} AS code, name, row_number() OVER () AS ord FROM roads")
    + " UNION ALL " +
    _CONFLICTS.format(kind="indicator", rows=f"SELECT {strip_ws('var_id')} AS code, {strip_ws('name')} AS name, "
                                             f"row_number() OVER () AS ord FROM indicators"))

OBSERVATIONS_LATEST_SQL = f"""
SELECT var_key, dor_id, obs_date, operiod, arg_max_null(obs_id, obs_id) AS obs_id,
       arg_max_null(CASE WHEN isnan(fact) THEN NULL ELSE fact END, obs_id) AS fact,
       arg_max_null(received_at, obs_id) AS received_at, count(*) AS versions
FROM (SELECT {strip_ws('var_id')} AS var_key, * EXCLUDE (var_id) FROM observations)
GROUP BY var_key, dor_id, obs_date, operiod
"""

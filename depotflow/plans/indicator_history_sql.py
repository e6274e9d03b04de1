"""DuckDB statements stating what the jobs on the history of indicators return."""

from depotflow.plans.indicators_sql import CUMULATIVE_ALL_INDICATORS_SQL, OBSERVATIONS_LATEST_SQL
from depotflow.plans.sql_fragments import strip_ws, zero_pad

MONTHLY_VALUES_FROM_CUMULATIVE_SQL = f"""
WITH latest AS (SELECT var_key, dor_id, operiod, obs_date, CAST(date_trunc('month', obs_date) AS DATE) AS month, fact
                FROM ({OBSERVATIONS_LATEST_SQL})
                WHERE var_key IS NOT NULL AND dor_id IS NOT NULL AND obs_date IS NOT NULL AND fact IS NOT NULL),
h AS (SELECT var_key, dor_id, month, arg_max(fact, obs_date) AS fact FROM latest WHERE operiod = 'H' GROUP BY ALL),
steps AS (SELECT h.var_key, h.dor_id, h.month, h.fact, max(e.month) AS month_before, arg_max(e.fact, e.month) AS fact_before
          FROM h LEFT JOIN h e ON e.var_key = h.var_key AND e.dor_id = h.dor_id AND year(e.month) = year(h.month) AND e.month < h.month
          GROUP BY ALL)
SELECT s.var_key, s.dor_id, s.month, s.fact AS cumulative_value, s.fact - coalesce(s.fact_before, 0) AS increase,
       CAST(month(s.month) - coalesce(month(s.month_before), 0) AS INTEGER) AS months_covered, sum(p.fact) AS reported_value
FROM steps s LEFT JOIN (SELECT * FROM latest WHERE operiod = 'P') p
  ON p.var_key = s.var_key AND p.dor_id = s.dor_id AND year(p.month) = year(s.month) AND p.month <= s.month
 AND (s.month_before IS NULL OR p.month > s.month_before)
GROUP BY s.var_key, s.dor_id, s.month, s.fact, s.fact_before, s.month_before
"""

YEARLY_TOTAL_VINTAGES_SQL = f"""
WITH o AS (SELECT {strip_ws('var_id')} AS var_key, dor_id, {zero_pad('dor_id')} AS road_key, operiod, obs_date, obs_id,
                  CAST(year(obs_date) AS INTEGER) AS year, CAST(date_trunc('month', received_at) AS DATE) AS month,
                  CASE WHEN isnan(fact) THEN NULL ELSE fact END AS fact
           FROM observations WHERE obs_date IS NOT NULL),
months AS (SELECT DISTINCT var_key, road_key, operiod, year, month AS known_month FROM o),
known AS (SELECT m.*, o.dor_id, o.obs_date, arg_max_null(o.fact, o.obs_id) AS fact
          FROM months m JOIN o ON o.var_key IS NOT DISTINCT FROM m.var_key AND o.road_key IS NOT DISTINCT FROM m.road_key
           AND o.operiod IS NOT DISTINCT FROM m.operiod AND o.year = m.year AND o.month <= m.known_month
          GROUP BY ALL)
SELECT var_key, road_key, operiod, year, known_month, count(*) AS measurements, coalesce(sum(fact), 0) AS total
FROM known GROUP BY var_key, road_key, operiod, year, known_month
"""

FORECAST_BACKTEST_SQL = f"""
WITH y AS (SELECT var_key, dor_name, year, fact FROM ({CUMULATIVE_ALL_INDICATORS_SQL}) WHERE operiod = 'P'),
tested AS (SELECT a.var_key, a.fact, regr_intercept(e.fact, e.year) + regr_slope(e.fact, e.year) * a.year AS trend,
                  arg_max(e.fact, e.year) AS plain
           FROM y a JOIN y e ON e.var_key = a.var_key AND e.dor_name = a.dor_name AND e.year < a.year
           GROUP BY a.var_key, a.dor_name, a.year, a.fact HAVING count(*) >= 3 AND max(e.year) = a.year - 1)
SELECT var_key, count(*) AS tested, avg(abs(trend - fact)) AS trend_error, avg(abs(plain - fact)) AS plain_error
FROM tested GROUP BY var_key
"""

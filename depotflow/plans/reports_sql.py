"""DuckDB statements stating what the indicator dictionaries, enrichment and reports return."""

from depotflow.plans.sql_fragments import ENRICHED, INDICATOR_DICTIONARY, ROAD_DICTIONARY

LOAD_ROAD_DICTIONARY_SQL = ROAD_DICTIONARY
LOAD_INDICATOR_DICTIONARY_SQL = INDICATOR_DICTIONARY
LOAD_PERIOD_DICTIONARY_SQL = "SELECT name, description, months, cumulative FROM period_types"
ENRICH_OBSERVATIONS_SQL = ENRICHED

REPORT_CUMULATIVE_SQL = f"""
WITH y AS (
  SELECT year, dor_name, coalesce(sum(fact), 0) AS fact FROM ({ENRICHED})
  WHERE operiod = 'H' AND var_key = '4110' AND year IS NOT NULL AND dor_name IS NOT NULL
  GROUP BY year, dor_name),
c AS (SELECT *, sum(fact) OVER (PARTITION BY dor_name ORDER BY year ROWS UNBOUNDED PRECEDING) AS cumulative_sum FROM y)
SELECT year, dor_name, fact, cumulative_sum, format('{{:,.2f}}', cumulative_sum) || ' ₽' AS formatted_value FROM c
"""

REPORT_YEARLY_AVERAGE_SQL = f"""
SELECT year, avg(fact) AS average_fact FROM ({ENRICHED})
WHERE operiod = 'H' AND var_key = '4110' AND year IS NOT NULL GROUP BY year ORDER BY year
"""

REPORT_CUMULATIVE_PIVOT_SQL = f"""
WITH r AS (SELECT * FROM ({ENRICHED})
           WHERE operiod = 'H' AND var_key IN ('17050', '17070', '17090') AND dor_name IS NOT NULL),
t AS (SELECT *, CASE WHEN fact IS NULL THEN NULL ELSE
        sum(coalesce(fact, 0)) OVER (PARTITION BY var_key, dor_name ORDER BY obs_id ROWS UNBOUNDED PRECEDING) END AS tot
      FROM r),
k AS (SELECT * FROM t WHERE year IS NOT NULL AND var_name IS NOT NULL AND tot IS NOT NULL),
cells AS (SELECT dor_name, var_name, year, sum(tot) AS v FROM k GROUP BY dor_name, var_name, year),
pairs AS (SELECT DISTINCT dor_name, var_name FROM k),
years AS (SELECT DISTINCT year FROM k)
SELECT p.dor_name, p.var_name, y.year, coalesce(c.v, 0) AS value
FROM pairs p CROSS JOIN years y
LEFT JOIN cells c ON c.dor_name = p.dor_name AND c.var_name = p.var_name AND c.year = y.year
"""

REPORT_COMPARISON_SQL = f"""
SELECT dor_name,
  coalesce(sum(CASE WHEN var_key = '200047' THEN fact END), 0) AS value_200047,
  coalesce(sum(CASE WHEN var_key = '200048' THEN fact END), 0) AS value_200048
FROM ({ENRICHED})
WHERE operiod = 'P' AND var_key IN ('200047', '200048') AND year = 2003 AND dor_name IS NOT NULL
GROUP BY dor_name
"""

BUILD_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql})" for name, sql in (
        ("report_cumulative", REPORT_CUMULATIVE_SQL), ("report_yearly_average", REPORT_YEARLY_AVERAGE_SQL),
        ("report_cumulative_pivot", f"SELECT DISTINCT dor_name, var_name FROM ({REPORT_CUMULATIVE_PIVOT_SQL})"),
        ("report_comparison", REPORT_COMPARISON_SQL)))

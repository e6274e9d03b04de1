"""DuckDB statement stating what the observation check returns."""

from depotflow.plans.sql_fragments import INDICATOR_DICTIONARY, ROAD_DICTIONARY, strip_ws, zero_pad

VALIDATE_OBSERVATIONS_SQL = f"""
WITH o AS (SELECT obs_id, {strip_ws('var_id')} AS var_key, {zero_pad('dor_id')} AS road_key, dor_id, obs_date,
                  operiod, fact FROM observations),
p AS (SELECT obs_id, list_filter([
        CASE WHEN var_key IS NULL OR var_key NOT IN (SELECT var_key FROM ({INDICATOR_DICTIONARY})) THEN 'indicator' END,
        CASE WHEN dor_id IS NULL OR road_key NOT IN (SELECT road_key FROM ({ROAD_DICTIONARY})) THEN 'road' END,
        CASE WHEN obs_date IS NULL THEN 'date' END,
        CASE WHEN operiod IS NULL OR operiod NOT IN (SELECT name FROM period_types) THEN 'period' END,
        CASE WHEN fact IS NULL OR isnan(fact) THEN 'fact' END,
        CASE WHEN fact < 0 THEN 'negative' END], lambda x: x IS NOT NULL) AS problems
      FROM o)
SELECT * FROM p WHERE len(problems) > 0
"""

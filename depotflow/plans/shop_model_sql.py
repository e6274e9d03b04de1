"""DuckDB statement of how many rows each table of the normalised shop database has."""

from depotflow.plans.sql_fragments import CONFORM_TASKS, STAGE_CLIENTS, drop_initials

_NAMED = f"""
SELECT passport, parts[1] AS last_name, parts[2] AS first_name, parts[3] AS patronymic, vin
FROM (SELECT *, string_split(full_client_name, ' ') AS parts FROM ({STAGE_CLIENTS})) WHERE len(parts) <= 3
"""

BUILD_NORMALISED_MODEL_SQL = f"""
SELECT 'tasks' AS table_name, count(*) AS row_count FROM ({CONFORM_TASKS})
UNION ALL SELECT 'mechanics', count(*) FROM (SELECT DISTINCT emp_num FROM mechanics)
UNION ALL SELECT 'cars', count(*) FROM (SELECT vin FROM ({CONFORM_TASKS}) WHERE vin <> ''
                                        UNION SELECT vin FROM ({STAGE_CLIENTS}) WHERE vin <> '')
UNION ALL SELECT 'clients', count(*) FROM (SELECT DISTINCT passport, last_name, first_name, patronymic FROM ({_NAMED}))
UNION ALL SELECT 'mechanic_tasks', count(*) FROM (
  SELECT DISTINCT t.row_id, m.emp_num FROM ({CONFORM_TASKS}) t JOIN mechanics m ON {drop_initials('t.master')} = {drop_initials('m.last_name')})
UNION ALL SELECT 'client_cars', count(*) FROM (SELECT DISTINCT * FROM ({_NAMED}) WHERE vin <> '')
"""

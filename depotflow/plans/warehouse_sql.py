"""DuckDB statements stating what the staging and warehouse jobs return."""

from depotflow.plans.sql_fragments import CONFORM_TASKS, STAGE_CLIENTS, drop_initials, strip_ws

CONFORM_TASKS_SQL = f"""
SELECT row_id, workbook, sheet_pos, row_no, master, vin, operation, number_of_hours, price_of_repair,
       manufacture_year, manufacturer, model, date FROM ({CONFORM_TASKS})
"""

STAGE_CLIENTS_SQL = STAGE_CLIENTS

STAGE_MECHANICS_SQL = f"""
SELECT CAST(emp_num AS VARCHAR) AS emp_num, {drop_initials('last_name')} AS last_name,
       {drop_initials('first_name')} AS first_name, {drop_initials('second_name')} AS second_name,
       CAST(coeff AS VARCHAR) AS coeff
FROM mechanics
"""

DIM_MECHANIC_SQL = f"""
SELECT DISTINCT emp_num, {drop_initials('last_name')} AS last_name, {drop_initials('first_name')} AS first_name,
       {drop_initials('second_name')} AS patronymic, coeff
FROM mechanics
"""

_CLIENT_SPLIT = f"""
SELECT line_id, passport, license, parts[1] AS last_name, parts[2] AS first_name, parts[3] AS patronymic,
       len(parts) AS n
FROM (SELECT *, string_split(full_client_name, ' ') AS parts FROM ({STAGE_CLIENTS}))
"""

DIM_CLIENT_SQL = f"""
SELECT row_number() OVER (ORDER BY min(line_id)) AS id, passport, license, last_name, first_name, patronymic
FROM ({_CLIENT_SPLIT}) WHERE n <= 3
GROUP BY passport, license, last_name, first_name, patronymic
"""

DIM_MANUFACTURER_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_id)) AS id, manufacturer AS name
FROM ({CONFORM_TASKS}) GROUP BY manufacturer
"""

DIM_OPERATION_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_id)) AS id, operation AS name
FROM ({CONFORM_TASKS}) GROUP BY operation
"""

_MODEL_MEMBERS = f"""
SELECT row_number() OVER (ORDER BY min(row_id)) AS id, model, manufacturer
FROM ({CONFORM_TASKS}) GROUP BY model, manufacturer
"""

DIM_MODEL_SQL = f"""
SELECT m.id, m.model AS name, f.id AS manufacturer_id
FROM ({_MODEL_MEMBERS}) m LEFT JOIN ({DIM_MANUFACTURER_SQL}) f ON m.manufacturer IS NOT DISTINCT FROM f.name
"""

DIM_CAR_SQL = f"""
SELECT DISTINCT c.vin, c.manufacture_year, b.model_id
FROM (SELECT DISTINCT vin, manufacture_year, model FROM ({CONFORM_TASKS})) c
LEFT JOIN (SELECT model, max(id) AS model_id FROM ({_MODEL_MEMBERS}) GROUP BY model) b
  ON c.model IS NOT DISTINCT FROM b.model
"""

DIM_CAR_BY_MODEL_AND_MAKER_SQL = f"""
SELECT DISTINCT c.vin, c.manufacture_year, m.id AS model_id
FROM (SELECT DISTINCT vin, manufacture_year, model, manufacturer FROM ({CONFORM_TASKS})) c
LEFT JOIN ({_MODEL_MEMBERS}) m
  ON c.model IS NOT DISTINCT FROM m.model AND c.manufacturer IS NOT DISTINCT FROM m.manufacturer
"""

FACT_ORDER_SQL = f"""
WITH t AS ({CONFORM_TASKS}),
mech AS (SELECT {drop_initials('last_name')} AS k, emp_num FROM mechanics),
best AS (SELECT passport, max(id) AS client_id FROM ({DIM_CLIENT_SQL}) GROUP BY passport),
reg AS (SELECT s.vin, b.client_id FROM ({STAGE_CLIENTS}) s LEFT JOIN best b ON s.passport = b.passport),
ops AS ({DIM_OPERATION_SQL})
SELECT t.row_id, reg.client_id, ops.id AS operation_id, mech.emp_num, t.vin, t.date AS work_date,
       t.number_of_hours AS hours, t.price_of_repair AS price
FROM t LEFT JOIN mech ON {drop_initials('t.master')} = mech.k
LEFT JOIN reg ON t.vin = reg.vin
LEFT JOIN ops ON t.operation IS NOT DISTINCT FROM ops.name
"""

UPSERT_DIM_OPERATION_SQL = f"""
WITH t AS (SELECT c.operation, c.row_id, c.workbook, w.received_at FROM ({CONFORM_TASKS}) c
           JOIN (SELECT workbook, max(received_at) AS received_at FROM task_sheets GROUP BY workbook) w
             ON c.workbook = w.workbook),
f AS (SELECT operation AS name, min({{'r': received_at, 'w': workbook, 'i': row_id}}) AS k FROM t GROUP BY operation)
SELECT row_number() OVER (ORDER BY k.r, k.w, k.i) AS id, name, k.i AS first_row_id, k.r AS first_received_at FROM f
"""

INCREMENTAL_FACT_ORDER_APPEND_SQL = FACT_ORDER_SQL.replace(
    f"ops AS ({DIM_OPERATION_SQL})", f"ops AS ({UPSERT_DIM_OPERATION_SQL})")

RUN_STAGING_SQL = f"""
SELECT 'clients' AS table_name, count(*) AS row_count FROM ({STAGE_CLIENTS})
UNION ALL SELECT 'master_tasks', count(*) FROM task_rows
UNION ALL SELECT 'master_emps', count(*) FROM mechanics
"""

BUILD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in (
        ("dim_mechanic", DIM_MECHANIC_SQL), ("dim_client", DIM_CLIENT_SQL), ("dim_manufacturer", DIM_MANUFACTURER_SQL),
        ("dim_model", DIM_MODEL_SQL), ("dim_car", DIM_CAR_SQL), ("dim_operation", DIM_OPERATION_SQL),
        ("fact_order", FACT_ORDER_SQL)))

CLIENT_NAME_QUARANTINE_SQL = f"""
SELECT line_id, full_client_name, passport, license, vin FROM ({STAGE_CLIENTS})
WHERE len(string_split(full_client_name, ' ')) > 3
"""

_CAR = f"nullif(upper({strip_ws('vin')}), '')"
RESOLVE_TASK_CLIENTS_SQL = f"""
WITH owned AS (SELECT DISTINCT {_CAR} AS car, passport FROM ({STAGE_CLIENTS}) WHERE passport <> ''),
owners AS (SELECT car, count(DISTINCT passport) AS owners, max(passport) AS passport FROM owned WHERE car IS NOT NULL GROUP BY car),
latest AS (SELECT passport, max(id) AS id FROM ({DIM_CLIENT_SQL}) GROUP BY passport)
SELECT row_id, CASE WHEN owners = 1 THEN id END AS client_id, coalesce(owners, 0) AS owners,
       CASE WHEN owners IS NULL THEN 'unknown' WHEN owners = 1 THEN 'matched' ELSE 'co-owned' END AS status
FROM (SELECT row_id, {_CAR} AS car FROM ({CONFORM_TASKS_SQL})) LEFT JOIN owners USING (car) LEFT JOIN latest USING (passport)
"""

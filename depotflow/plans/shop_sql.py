"""DuckDB statements stating what the shop analytics, register checks and data checks return."""

from depotflow.plans.sql_fragments import (
    CONFORM_TASKS,
    STAGE_CLIENTS,
    WS_CLASS,
    drop_initials,
    parse_hours,
    parse_work_date,
    strip_ws,
    zero_pad,
)
from depotflow.plans.warehouse_sql import FACT_ORDER_SQL

_T = f"""
SELECT *, {parse_work_date('date')} AS work_date, {parse_hours('number_of_hours')} AS hours_value,
       NULLIF(upper({strip_ws('vin')}), '') AS car_key
FROM ({CONFORM_TASKS})
"""

DAILY_SHOP_SUMMARY_SQL = f"""
SELECT work_date, count(*) AS tasks, count(price_of_repair) AS priced_tasks,
       coalesce(sum(price_of_repair), 0) AS revenue, sum(hours_value) AS hours,
       count(DISTINCT vin) AS distinct_vins, count(DISTINCT (workbook, sheet_pos)) AS sheets
FROM ({_T}) GROUP BY work_date
"""

MECHANIC_MONTHLY_WORKLOAD_SQL = f"""
SELECT master_key, month, count(*) AS tasks, sum(hours_value) AS hours, coalesce(sum(price_of_repair), 0) AS revenue
FROM (SELECT *, {drop_initials('master')} AS master_key, CAST(date_trunc('month', work_date) AS DATE) AS month FROM ({_T}))
WHERE master_key IS NOT NULL AND master_key <> '' AND work_date IS NOT NULL
GROUP BY master_key, month
"""

MECHANIC_REVENUE_RANK_SQL = f"""
SELECT month, master_key, revenue, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank
FROM ({MECHANIC_MONTHLY_WORKLOAD_SQL})
"""

REVENUE_BY_OPERATION_SQL = f"""
SELECT operation, count(*) AS tasks, count(price_of_repair) AS priced_tasks, coalesce(sum(price_of_repair), 0) AS revenue,
       CASE WHEN count(price_of_repair) > 0 THEN sum(price_of_repair) / count(price_of_repair) END AS avg_price,
       sum(hours_value) AS hours
FROM ({_T}) WHERE operation IS NOT NULL GROUP BY operation
"""

REVENUE_BY_MANUFACTURER_MODEL_SQL = f"""
SELECT manufacturer, model, count(*) AS tasks, coalesce(sum(price_of_repair), 0) AS revenue,
       count(DISTINCT vin) AS distinct_vins
FROM ({CONFORM_TASKS}) WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY manufacturer, model
"""

CLIENT_SPEND_SUMMARY_SQL = f"""
SELECT client_id, count(DISTINCT row_id) AS tasks, count(DISTINCT vin) AS cars, coalesce(sum(price), 0) AS spend,
       min(day) AS first_work_date, max(day) AS last_work_date
FROM (SELECT DISTINCT client_id, row_id, vin, price, {parse_work_date('work_date')} AS day
      FROM ({FACT_ORDER_SQL}) WHERE client_id IS NOT NULL)
GROUP BY client_id
"""

CAR_SERVICE_HISTORY_SQL = f"""
SELECT car_key,
       list({{'work_date': work_date, 'operation': operation, 'price': price_of_repair, 'row_id': row_id}}
            ORDER BY work_date ASC NULLS LAST, row_id) AS visits,
       count(*) AS task_count, coalesce(sum(price_of_repair), 0) AS total_price
FROM ({_T}) WHERE car_key IS NOT NULL GROUP BY car_key
"""

TOP_OPERATIONS_PER_MANUFACTURER_SQL = f"""
SELECT manufacturer, rank, operation, tasks FROM (
  SELECT manufacturer, operation, tasks,
         CAST(row_number() OVER (PARTITION BY manufacturer ORDER BY tasks DESC, operation) AS INTEGER) AS rank
  FROM (SELECT manufacturer, operation, count(*) AS tasks FROM ({CONFORM_TASKS})
        WHERE manufacturer IS NOT NULL AND operation IS NOT NULL GROUP BY manufacturer, operation))
WHERE rank <= 3
"""

REPEAT_REPAIRS_30D_SQL = f"""
WITH t AS (SELECT row_id, car_key, operation, work_date FROM ({_T})
           WHERE operation IS NOT NULL AND work_date IS NOT NULL AND car_key IS NOT NULL)
SELECT a.row_id, a.car_key, a.operation, a.work_date,
       arg_max(b.row_id, (b.work_date, b.row_id)) AS previous_row_id,
       CAST(min(a.work_date - b.work_date) AS INTEGER) AS days_since
FROM t a JOIN t b ON a.car_key = b.car_key AND a.operation = b.operation
  AND b.work_date < a.work_date AND b.work_date >= a.work_date - 30
GROUP BY a.row_id, a.car_key, a.operation, a.work_date
"""

WORKBOOK_INVENTORY_SQL = f"""
SELECT s.workbook, count(*) AS sheets, coalesce(sum(r.n), 0) AS rows,
       count(*) FILTER (WHERE NOT list_contains(list_transform(s.headers, lambda h: {strip_ws('h')}), 'Цена ремонта'))
         AS sheets_without_price,
       min({parse_work_date('s.sheet_name')}) AS first_work_date, max({parse_work_date('s.sheet_name')}) AS last_work_date,
       max(s.received_at) AS received_at,
       CAST(CAST(max(s.received_at) AS DATE) - max({parse_work_date('s.sheet_name')}) AS INTEGER) AS delay_days
FROM task_sheets s LEFT JOIN (SELECT sheet_id, count(*) AS n FROM task_rows GROUP BY sheet_id) r
  ON s.sheet_id = r.sheet_id
GROUP BY s.workbook
"""

PRICE_RULE_DISAGREEMENT_SQL = f"""
SELECT row_id, price_text, staged_price, price_of_repair AS warehouse_price FROM (
  SELECT row_id, price_text, price_of_repair,
         TRY_CAST(NULLIF(regexp_extract(price_text, '([0-9]+)', 1), '') AS BIGINT) AS staged_price
  FROM ({CONFORM_TASKS}) WHERE has_price_header AND price_text IS NOT NULL)
WHERE staged_price IS DISTINCT FROM price_of_repair
"""

UNMATCHED_TASK_LINKS_SQL = f"""
SELECT * FROM (
  SELECT t.row_id, t.master, t.vin, coalesce(m.n, 0) AS mechanic_matches, coalesce(c.n, 0) AS client_matches
  FROM ({CONFORM_TASKS}) t
  LEFT JOIN (SELECT {drop_initials('last_name')} AS k, count(*) AS n FROM mechanics GROUP BY k) m
    ON {drop_initials('t.master')} = m.k
  LEFT JOIN (SELECT vin, count(*) AS n FROM ({STAGE_CLIENTS}) GROUP BY vin) c ON t.vin = c.vin)
WHERE mechanic_matches <> 1 OR client_matches <> 1
"""

_EXPECTED = "['Мастер', 'ВИН', 'Операция', 'кол-часов', 'Цена ремонта', 'Год', 'Производитель', 'Модель']"

SHEET_HEADER_AUDIT_SQL = f"""
WITH s AS (SELECT *, list_transform(headers, lambda h: {strip_ws('h')}) AS th FROM task_sheets),
a AS (SELECT sheet_id, workbook, sheet_pos,
        list_filter({_EXPECTED}, lambda e: NOT list_contains(th, e)) AS missing,
        list_filter(th, lambda h: NOT list_contains({_EXPECTED}, h)) AS unknown,
        list_bool_or(list_transform(headers, lambda h: h <> {strip_ws('h')})) AS padded,
        list_transform(list_filter({_EXPECTED}, lambda e: list_contains(th, e)), lambda e: list_position(th, e)) AS pos
      FROM s)
SELECT a.sheet_id, a.workbook, a.sheet_pos, a.missing, a.unknown, coalesce(a.padded, false) AS padded,
       a.pos <> list_sort(a.pos) AS reordered, coalesce(r.n, 0) AS row_count
FROM a LEFT JOIN (SELECT sheet_id, count(*) AS n FROM task_rows GROUP BY sheet_id) r ON a.sheet_id = r.sheet_id
"""

APPROX_DISTINCT_CARS_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS tasks, count(DISTINCT car_key) AS distinct_cars
FROM ({_T}) WHERE car_key IS NOT NULL AND work_date IS NOT NULL GROUP BY month
"""

_BASKETS = f"""
SELECT DISTINCT car_key, work_date, operation FROM ({_T})
WHERE operation IS NOT NULL AND car_key IS NOT NULL AND work_date IS NOT NULL
"""

FREQUENT_OPERATION_PAIRS_SQL = f"""
WITH b AS ({_BASKETS}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT car_key, work_date FROM b)),
single AS (SELECT operation, count(*) AS c FROM b GROUP BY operation),
pairs AS (SELECT x.operation AS op_a, y.operation AS op_b, count(*) AS support
          FROM b x JOIN b y ON x.car_key = y.car_key AND x.work_date = y.work_date AND x.operation < y.operation
          GROUP BY op_a, op_b)
SELECT p.op_a, p.op_b, p.support, p.support / n.n AS support_share, p.support / sa.c AS confidence_ab,
       p.support / sb.c AS confidence_ba
FROM pairs p, n, single sa, single sb
WHERE sa.operation = p.op_a AND sb.operation = p.op_b AND p.support >= 2 AND p.support * 1000 >= n.n
"""

PASSPORT_LICENCE_CONFLICTS_SQL = f"""
SELECT passport, list_sort(list_distinct(list(license))) AS licenses, count(*) AS line_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id, arg_max(license, line_id) AS current_license
FROM ({STAGE_CLIENTS}) WHERE passport <> '' GROUP BY passport HAVING count(DISTINCT license) > 1
"""

CO_OWNED_CARS_SQL = f"""
SELECT vin, list_sort(list_distinct(list(passport))) AS passports, count(DISTINCT passport) AS owner_count,
       count(*) AS line_count
FROM ({STAGE_CLIENTS}) WHERE vin <> '' AND passport <> '' GROUP BY vin HAVING count(DISTINCT passport) > 1
"""

CLIENT_HISTORY_SCD2_SQL = f"""
WITH l AS (SELECT passport, license, line_id,
                  lag(license) OVER (PARTITION BY passport ORDER BY line_id) AS prev
           FROM ({STAGE_CLIENTS}) WHERE passport <> ''),
v AS (SELECT passport, license, line_id AS valid_from_line FROM l WHERE prev IS NULL OR prev <> license)
SELECT passport, license, valid_from_line,
       lead(valid_from_line) OVER (PARTITION BY passport ORDER BY valid_from_line) AS valid_to_line,
       lead(valid_from_line) OVER (PARTITION BY passport ORDER BY valid_from_line) IS NULL AS is_current
FROM v
"""

CLIENT_HOUSEHOLD_COMPONENTS_SQL = f"""
WITH RECURSIVE p AS (SELECT passport, NULLIF(upper({strip_ws('vin')}), '') AS car
                     FROM ({STAGE_CLIENTS}) WHERE passport <> ''),
link AS (SELECT DISTINCT a.passport AS src, b.passport AS dst FROM p a JOIN p b ON a.car = b.car),
reach(src, dst) AS (SELECT passport, passport FROM p
                    UNION SELECT r.src, link.dst FROM reach r JOIN link ON r.dst = link.src)
SELECT src AS passport, min(dst) AS household, count(DISTINCT dst) AS household_size FROM reach GROUP BY src
"""

VALIDATE_CLIENT_LINES_SQL = f"""
WITH r AS (SELECT c.line_id, c.file_name, c.line, s.full_client_name, s.passport, s.license, s.vin,
                  min(c.line_id) OVER (PARTITION BY c.line) AS first_id
           FROM client_lines c JOIN ({STAGE_CLIENTS}) s ON c.line_id = s.line_id),
p AS (SELECT line_id, file_name,
        CASE WHEN {strip_ws('line')} = '' THEN ['blank'] ELSE list_filter([
          CASE WHEN length(line) <> 69 THEN 'length' END,
          CASE WHEN full_client_name = '' OR len(string_split(full_client_name, ' ')) > 3 THEN 'name' END,
          CASE WHEN NOT regexp_full_match(passport, '[0-9]{{10}}') THEN 'passport' END,
          CASE WHEN NOT regexp_full_match(license, '[0-9]{{6}}') THEN 'license' END,
          CASE WHEN NOT regexp_full_match(vin, '[0-9A-HJ-NPR-Z]{{17}}') THEN 'vin' END,
          CASE WHEN line_id > first_id THEN 'repeat' END], lambda x: x IS NOT NULL) END AS problems
      FROM r)
SELECT * FROM p WHERE len(problems) > 0
"""

VALIDATE_TASK_ROWS_SQL = f"""
WITH t AS (SELECT *, min(row_id) OVER (PARTITION BY sheet_id, cells) AS first_id FROM ({CONFORM_TASKS})),
p AS (SELECT row_id, workbook, sheet_pos, row_no, list_filter([
        CASE WHEN master IS NULL OR {strip_ws('master')} = '' THEN 'master' END,
        CASE WHEN coalesce(NOT regexp_full_match({strip_ws('vin')}, '[0-9A-HJ-NPR-Z]{{17}}'), true) THEN 'vin' END,
        CASE WHEN operation IS NULL OR {strip_ws('operation')} = '' THEN 'operation' END,
        CASE WHEN price_of_repair IS NULL OR coalesce(strpos(price_text, '-') > 0, false) THEN 'price' END,
        CASE WHEN coalesce(NOT regexp_full_match({strip_ws('number_of_hours')}, '[0-9]+([.,][0-9]+)?'), true) THEN 'hours' END,
        CASE WHEN coalesce(NOT regexp_full_match({strip_ws('manufacture_year')}, '[0-9]{{4}}'), true) THEN 'year' END,
        CASE WHEN NOT regexp_full_match({strip_ws('date')}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}')
                  OR try_strptime({strip_ws('date')}, '%d.%m.%Y') IS NULL THEN 'date' END,
        CASE WHEN row_id > first_id THEN 'repeat' END], lambda x: x IS NOT NULL) AS problems
      FROM t)
SELECT * FROM p WHERE len(problems) > 0
"""

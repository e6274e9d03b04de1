"""Shared pieces of the DuckDB statements that state what the jobs return.

The statements run over views named after the source tables. They describe results
independently of the Spark plans and are used to test them.
"""

# White space removed by trimming: Unicode white space plus the ASCII separator controls.
WS_CLASS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_ws(expr: str) -> str:
    """SQL that trims white space at both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def drop_initials(expr: str) -> str:
    """SQL that drops words containing '.' and joins the rest with single spaces."""
    words = f"string_split_regex({strip_ws(expr)}, '{WS_CLASS}+')"
    return (f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string("
            f"list_filter({words}, lambda w: length(w) > 0 AND strpos(w, '.') = 0), ' ') END")


def zero_pad(expr: str) -> str:
    """SQL that pads a decimal code to three characters after any minus sign."""
    t = f"CAST({expr} AS VARCHAR)"
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN length({t}) >= 3 THEN {t} "
            f"WHEN {t} LIKE '-%' THEN '-' || lpad(substr({t}, 2), 2, '0') ELSE lpad({t}, 3, '0') END")


def parse_work_date(expr: str) -> str:
    """SQL reading a sheet name as dd.mm.yyyy, yyyy-mm-dd or d.m.yy; null when invalid."""
    t = strip_ws(expr)
    return (f"COALESCE("
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y')::DATE END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{2}}') THEN "
            f"try_strptime(regexp_extract({t}, '^([0-9]+)\\.([0-9]+)\\.', 1) || '.' || regexp_extract({t}, '^([0-9]+)\\.([0-9]+)\\.', 2) || '.20' || right({t}, 2), '%d.%m.%Y')::DATE END)")


def parse_hours(expr: str) -> str:
    """SQL reading an hours cell as a decimal number, ',' as '.'."""
    t = f"replace({strip_ws(expr)}, ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


def _cell(field_header: str) -> str:
    return (f"CASE WHEN coalesce(list_position(s.th, '{field_header}'), 0) > 0 "
            f"THEN r.cells[list_position(s.th, '{field_header}')] END")


CONFORM_TASKS = f"""
SELECT r.row_id, s.workbook, s.sheet_pos, r.row_no,
  {_cell('Мастер')} AS master,
  {_cell('ВИН')} AS vin,
  {_cell('Операция')} AS operation,
  {_cell('кол-часов')} AS number_of_hours,
  TRY_CAST(NULLIF(regexp_replace({_cell('Цена ремонта')}, '[^0-9]', '', 'g'), '') AS BIGINT) AS price_of_repair,
  {_cell('Цена ремонта')} AS price_text,
  coalesce(list_position(s.th, 'Цена ремонта'), 0) > 0 AS has_price_header,
  {_cell('Год')} AS manufacture_year,
  {_cell('Производитель')} AS manufacturer,
  {_cell('Модель')} AS model,
  s.sheet_name AS date, r.sheet_id, r.cells
FROM task_rows r JOIN (
  SELECT sheet_id, workbook, sheet_pos, sheet_name,
         list_transform(headers, lambda h: {strip_ws('h')}) AS th
  FROM task_sheets) s ON r.sheet_id = s.sheet_id
"""

STAGE_CLIENTS = f"""
SELECT line_id,
  {strip_ws("substr(line, 1, 34)")} AS full_client_name,
  {strip_ws("substr(line, 35, 10)")} AS passport,
  {strip_ws("substr(line, 45, 6)")} AS license,
  {strip_ws("substr(line, 53, 17)")} AS vin
FROM client_lines
WHERE strpos(line, 'FULL_CLIENT_NAME') = 0 AND strpos(line, 'varchar') = 0
"""

ROAD_DICTIONARY = f"""
SELECT road_key, arg_max_null(name, ord) AS name FROM (
  SELECT {zero_pad('dor_id')} AS road_key, name, row_number() OVER () AS ord FROM roads)
WHERE road_key IS NOT NULL GROUP BY road_key
"""

INDICATOR_DICTIONARY = f"""
SELECT var_key, arg_max_null(name, ord) AS name FROM (
  SELECT {strip_ws('var_id')} AS var_key, {strip_ws('name')} AS name, row_number() OVER () AS ord FROM indicators)
GROUP BY var_key
"""

ENRICHED = f"""
SELECT o.obs_id, o.var_key, o.road_key, r.name AS dor_name, i.name AS var_name, o.obs_date,
       CAST(year(o.obs_date) AS INTEGER) AS year, o.operiod, o.fact
FROM (SELECT obs_id, {strip_ws('var_id')} AS var_key, {zero_pad('dor_id')} AS road_key, obs_date, operiod,
             CASE WHEN isnan(fact) THEN NULL ELSE fact END AS fact, dor_id, var_id, received_at
      FROM observations) o
LEFT JOIN ({ROAD_DICTIONARY}) r ON o.road_key = r.road_key
LEFT JOIN ({INDICATOR_DICTIONARY}) i ON o.var_key = i.var_key
"""

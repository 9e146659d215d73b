"""DuckDB SQL equivalents of the queries in :mod:`brakesight.plans.ingest`."""

from brakesight.plans.shared_sql import CSV_NULL_VALUES, SENSOR_NAMES, number

_COMPLETE_LINES = """(
    SELECT *, string_split(line_text, ',') AS fields FROM upload_lines
    WHERE len(fields) = 171 AND fields[1] != 'class')"""

INGESTED_READOUTS_SQL = f"""
SELECT *, (170 - list_count(sensors))::INT AS n_missing
FROM (
    SELECT line_id, file_name, fields[1] AS class, [{number("field")} FOR field IN fields[2:]] AS sensors
    FROM {_COMPLETE_LINES} WHERE fields[1] NOT IN {CSV_NULL_VALUES})
"""

UPLOAD_FIELD_AUDIT_SQL = f"""
WITH fields AS (
    SELECT file_name, printf('s%03d', generate_subscripts(fields[2:], 1)) AS sensor, unnest(fields[2:]) AS field
    FROM {_COMPLETE_LINES}),
judged AS (SELECT *, field IN {CSV_NULL_VALUES} AS is_missing, {number("field")} IS NOT NULL AS is_number FROM fields),
commonest AS (
    SELECT sensor, field AS top_junk FROM judged WHERE NOT is_missing AND NOT is_number GROUP BY sensor, field
    QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY count(*) DESC, field) = 1)
SELECT sensor, count(*) FILTER (is_number) AS n_numbers, count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (NOT is_missing AND NOT is_number) AS n_junk,
    count(DISTINCT file_name) FILTER (NOT is_missing AND NOT is_number) AS n_junk_files, top_junk
FROM {SENSOR_NAMES} LEFT JOIN judged USING (sensor) LEFT JOIN commonest USING (sensor)
GROUP BY sensor, top_junk
"""

IMPORTED_FIELDS_SQL = rf"""
WITH lines AS (
    SELECT folder, file_id, unnest(texts) AS line, generate_subscripts(texts, 1) - 1 AS record_no
    FROM (SELECT *, regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:[^"\r\n]|"[^"]*")+') AS texts
        FROM csv_files)
), records AS MATERIALIZED (
    SELECT folder, file_id, record_no, list_transform(
        regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM lines
), cells AS (
    SELECT record.folder, file_id, record.record_no, unnest(header.fields) AS column_name,
        unnest(record.fields) AS field
    FROM records AS record JOIN records AS header USING (file_id)
    WHERE header.record_no = 0 AND record.record_no > 0 AND len(record.fields) = len(header.fields)
        AND list_unique(list_append(header.fields, '')) > len(header.fields)
), typed AS (
    SELECT *, bool_and(text IS NULL OR number IS NOT NULL) OVER (PARTITION BY folder, column_name) AS is_numeric
    FROM (SELECT *, if(field IN {CSV_NULL_VALUES}, NULL, field) AS text, {number("field")} AS number FROM cells))
SELECT folder, file_id, record_no, column_name, is_numeric, if(is_numeric, number, NULL) AS number_value,
    if(is_numeric, NULL, text) AS text_value
FROM typed
"""

"""DuckDB reference SQL for the queries that read and audit delivered files."""

from hearthlift.queries.common_sql import (
    FEEDS,
    FIELDS,
    KNOWN_CHANNEL,
    PRESCORED,
    REPLICATES,
    integer,
    number,
)

READ_EXPOSURE_FEEDS = f"""
WITH {FEEDS}
SELECT channel, household_id, dma, first_text AS first_exposed_ts, last_text AS last_exposed_ts FROM feeds"""

READ_LIFT_REPLICATES = f"WITH {REPLICATES} SELECT * FROM replicates"

READ_PRESCORED_FILE = f"WITH {PRESCORED} SELECT * FROM prescored"

_LINES = f"""
lines AS (
    SELECT *, {FIELDS} AS f FROM (
        SELECT 'exposure_lines' AS table_name, channel AS folder, 4 AS expected_fields, {KNOWN_CHANNEL} AS known,
               []::INTEGER[] AS integers, []::INTEGER[] AS numbers, line_id, raw_line
        FROM exposure_lines
        UNION ALL
        SELECT 'lift_lines', run_id::VARCHAR, 4, true, [], [2, 3, 4], line_id, raw_line FROM lift_lines
        UNION ALL
        SELECT 'prescored_lines', '', 12, true, [2, 3, 4, 5, 9, 10], [11, 12], line_id, raw_line
        FROM prescored_lines))"""

AUDIT_FIELD_COUNTS = f"""
WITH {_LINES}
SELECT table_name, folder, expected_fields, count(*) AS line_count,
       count(*) FILTER (len(f) < expected_fields) AS too_few,
       count(*) FILTER (len(f) > expected_fields) AS too_many
FROM lines GROUP BY table_name, folder, expected_fields"""

AUDIT_MISSING_FIELDS = f"""
WITH {_LINES},
positions AS (
    SELECT table_name, unnest(generate_series(0, fields))::INTEGER AS field_no
    FROM (VALUES ('exposure_lines', 4), ('lift_lines', 4), ('prescored_lines', 12)) t(table_name, fields)),
gaps AS (
    SELECT table_name, line_id, n FROM (SELECT *, unnest(generate_series(1, expected_fields)) AS n FROM lines)
    WHERE coalesce(f[n], '') = '')
SELECT table_name, field_no,
       (SELECT count(DISTINCT line_id) FROM gaps g
        WHERE g.table_name = p.table_name AND p.field_no IN (0, g.n)) AS missing_lines,
       (SELECT count(*) FROM lines l WHERE l.table_name = p.table_name) AS line_count
FROM positions p"""

QUARANTINE_BAD_LINES = f"""
WITH {_LINES},
unreadable AS (
    SELECT table_name, line_id, min(n) AS first_bad
    FROM (SELECT *, unnest(list_concat(integers, numbers)) AS n FROM lines)
    WHERE CASE WHEN list_contains(integers, n) THEN {integer("f[n]")} ELSE {number("f[n]")} END IS NULL
    GROUP BY table_name, line_id),
judged AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown_channel'
                   WHEN len(f) < expected_fields THEN 'too_few_fields'
                   WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
    FROM lines LEFT JOIN unreadable USING (table_name, line_id))
SELECT table_name, line_id, raw_line, reason, CASE WHEN reason = 'bad_number' THEN first_bad END AS field_no
FROM judged WHERE reason IS NOT NULL"""

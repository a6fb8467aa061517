WITH cut AS (
    SELECT
        line_id, raw_line,
        regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1) AS raw
    FROM ticket_export_lines
    WHERE raw_line != '' AND NOT starts_with(raw_line, 'ticket_id,')
),
unquoted AS (
    SELECT
        line_id,
        len(raw) = 8 AND array_to_string(raw, ',') = raw_line AS well_formed,
        [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM cut
),
timed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(x AS TIMESTAMP) END
            FOR x IN f[2:3]
        ] AS times
    FROM unquoted
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT well_formed THEN 'bad_shape'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN times[1] IS NULL THEN 'bad_created_at'
            WHEN times[2] IS NULL AND f[3] IS NOT NULL THEN 'bad_closed_at'
            ELSE 'ok'
        END AS verdict
    FROM timed
)
SELECT
    line_id, verdict, f[1] AS ticket_id, times[1] AS created_at, times[2] AS closed_at,
    f[4] AS channel, f[5] AS agent_id, f[6] AS member_id, f[7] AS priority, f[8] AS status
FROM judged
WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT line_id, verdict FROM judged WHERE verdict != 'ok'

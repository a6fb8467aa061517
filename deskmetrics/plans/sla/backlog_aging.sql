WITH tickets AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
),
days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at), INTERVAL 1 DAY))::DATE
        AS day
    FROM support_tickets
),
open_then AS (
    SELECT team, day, epoch_us(day + INTERVAL 1 DAY) - epoch_us(created_at) AS micros
    FROM days
    JOIN tickets
        ON created_at < day + INTERVAL 1 DAY
        AND coalesce(closed_at, 'infinity') >= day + INTERVAL 1 DAY
)
SELECT
    team, day, count(*) AS open_tickets,
    count(*) FILTER (micros < 86400000000) AS under_1_day,
    count(*) FILTER (micros BETWEEN 86400000000 AND 604800000000) AS days_1_to_7,
    count(*) FILTER (micros > 604800000000) AS over_7_days
FROM open_then
GROUP BY ALL

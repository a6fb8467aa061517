WITH tickets AS (
    SELECT
        *,
        date_diff('second', created_at, closed_at) AS seconds,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
)
SELECT
    created_at::DATE AS date,
    count(*) AS total_tickets,
    (200 * sum(seconds) + sign(sum(seconds)) * 60 * count(seconds))
        // (120 * count(seconds)) / 100 AS avg_resolution_time,
    (20000 * sum(met) + count(*)) // (2 * count(*)) / 100 AS sla_compliance_pct
FROM tickets
GROUP BY ALL

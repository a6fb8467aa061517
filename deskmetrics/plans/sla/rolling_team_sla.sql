WITH tickets AS (
    SELECT *, coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
),
days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at), INTERVAL 1 DAY))::DATE
        AS day
    FROM support_tickets
),
grid AS (
    SELECT team, unnest((SELECT list(day) FROM days)) AS day
    FROM (SELECT DISTINCT team FROM tickets)
)
SELECT
    g.team, g.day,
    count(met) FILTER (created_at::DATE = day) AS tickets,
    count(met) FILTER (created_at::DATE > day - 7) AS tickets_7d,
    100 * avg(met) FILTER (created_at::DATE > day - 7) AS sla_pct_7d,
    count(met) AS tickets_28d,
    100 * avg(met) AS sla_pct_28d
FROM grid g
LEFT JOIN tickets t
    ON t.team IS NOT DISTINCT FROM g.team AND created_at::DATE BETWEEN day - 27 AND day
GROUP BY g.team, g.day

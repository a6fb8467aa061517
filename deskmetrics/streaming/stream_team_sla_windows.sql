WITH tickets AS (
    SELECT *, coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
),
windowed AS (
    SELECT team, met, date_trunc('hour', created_at) - to_hours(unnest(range(4))) AS window_start
    FROM tickets
)
SELECT
    team, window_start, window_start + INTERVAL 4 HOUR AS window_end,
    count(*) AS tickets, sum(met)::BIGINT AS sla_met_count, 100 * avg(met) AS sla_pct
FROM windowed
GROUP BY ALL

WITH tickets AS (
    SELECT *, date_diff('second', created_at, closed_at) AS seconds
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
)
SELECT
    team, sla_minutes, count(*) AS tickets,
    count(*) FILTER (seconds <= 60 * sla_minutes) AS met_count,
    100 * met_count / count(*) AS sla_pct
FROM (SELECT team, seconds, unnest(range(5, 241, 5))::INT AS sla_minutes FROM tickets)
GROUP BY team, sla_minutes

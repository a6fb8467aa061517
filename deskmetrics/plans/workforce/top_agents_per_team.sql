WITH tickets AS (
    SELECT
        *,
        date_trunc('month', created_at)::DATE AS month,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
),
qualified AS (
    SELECT team, month, agent_id, name, count(*) AS tickets, 100 * sum(met) / count(*) AS sla_pct
    FROM tickets
    WHERE team IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    team, month,
    (row_number() OVER standings)::INT AS place,
    agent_id, name AS agent_name, tickets, sla_pct
FROM qualified
WINDOW standings AS (PARTITION BY team, month ORDER BY sla_pct DESC, tickets DESC, agent_id)
QUALIFY place <= 3

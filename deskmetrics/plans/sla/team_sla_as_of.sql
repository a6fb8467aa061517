WITH tickets AS (
    SELECT
        *,
        date_trunc('month', created_at)::DATE AS month,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
placed AS (
    SELECT m.team, month, met
    FROM tickets t
    LEFT JOIN agent_moves m ON m.agent_id = t.agent_id AND effective_at <= created_at
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY effective_at DESC, move_id DESC) = 1
)
SELECT
    team, month, count(*) AS tickets, sum(met)::BIGINT AS sla_met_count, 100 * avg(met) AS sla_pct
FROM placed
GROUP BY ALL

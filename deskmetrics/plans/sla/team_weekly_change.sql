WITH tickets AS (
    SELECT *, coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
),
weekly AS (
    SELECT
        team, date_trunc('week', created_at)::DATE AS monday,
        count(*) AS tickets, 100 * avg(met) AS sla_pct
    FROM tickets
    GROUP BY ALL
)
SELECT
    w.team, isoyear(w.monday)::INT AS iso_year, weekofyear(w.monday)::INT AS iso_week,
    w.tickets, w.sla_pct,
    w.tickets - p.tickets AS ticket_change,
    w.sla_pct - p.sla_pct AS sla_pct_change
FROM weekly w
LEFT JOIN weekly p ON p.team IS NOT DISTINCT FROM w.team AND p.monday = w.monday - 7

WITH tickets AS (
    SELECT
        *,
        date_diff('second', created_at, closed_at) AS seconds,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
    LEFT JOIN members USING (member_id)
)
SELECT
    ticket_id, member_id, agent_id, created_at, closed_at, channel, priority, status,
    seconds / 60 AS resolution_time_min, met AS sla_met, team, location, age, gender, state
FROM tickets

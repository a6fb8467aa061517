WITH latest AS (
    SELECT *
    FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT * FROM support_tickets ANTI JOIN latest USING (ticket_id)
    UNION ALL
    SELECT ticket_id, created_at, closed_at, channel, agent_id, member_id, priority, status
    FROM latest
    WHERE op != 'delete'
)
SELECT
    ticket_id, member_id, agent_id, created_at, closed_at, channel, priority, status,
    date_diff('second', created_at, closed_at) / 60 AS resolution_time_min,
    coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS sla_met,
    name, team, location, hire_date, age, gender, state, join_date, csat_rating, comments
FROM merged
LEFT JOIN agents USING (agent_id)
LEFT JOIN members USING (member_id)
LEFT JOIN survey_responses USING (ticket_id, member_id)

SELECT
    ticket_id, member_id, agent_id, created_at, closed_at, channel, priority, status,
    date_diff('second', created_at, closed_at) / 60 AS resolution_time_min,
    coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS sla_met,
    name, team, location, hire_date, age, gender, state, join_date, csat_rating, comments
FROM support_tickets
LEFT JOIN agents USING (agent_id)
LEFT JOIN members USING (member_id)
LEFT JOIN survey_responses USING (ticket_id, member_id)
ORDER BY ticket_id, csat_rating NULLS FIRST, comments NULLS FIRST
LIMIT 100

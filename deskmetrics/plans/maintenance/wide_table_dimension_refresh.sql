WITH bodies AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS body
    FROM (SELECT DISTINCT * FROM survey_messages)
),
fields AS (
    SELECT
        message_id, received_at, body,
        if(json_type(body, '$.ticket_id') = 'VARCHAR', body ->> '$.ticket_id', NULL) AS ticket_id,
        if(json_type(body, '$.member_id') = 'VARCHAR', body ->> '$.member_id', NULL) AS member_id,
        CASE WHEN regexp_full_match(body ->> '$.csat_rating', '[1-5]')
            THEN (body ->> '$.csat_rating')::BIGINT END AS csat_rating,
        if(json_type(body, '$.comments') = 'VARCHAR', body ->> '$.comments', NULL) AS comments
    FROM bodies
),
newest AS (
    SELECT ticket_id, member_id, csat_rating, comments
    FROM fields
    WHERE ticket_id != '' AND member_id != '' AND csat_rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, member_id ORDER BY received_at DESC, message_id DESC
    ) = 1
),
updated_surveys AS (
    SELECT * FROM survey_responses ANTI JOIN newest USING (ticket_id, member_id)
    UNION ALL
    SELECT * FROM newest
),
moved_agents AS (
    SELECT
        agent_id, name, hire_date,
        if(move_id IS NULL, agents.team, agent_moves.team) AS team,
        if(move_id IS NULL, agents.location, agent_moves.location) AS location
    FROM agents
    LEFT JOIN agent_moves USING (agent_id)
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY effective_at DESC, move_id DESC) = 1
),
updated_members AS (
    SELECT * FROM members ANTI JOIN member_updates USING (member_id)
    UNION ALL
    SELECT member_id, age, gender, state, join_date
    FROM member_updates
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op != 'delete'
)
SELECT
    ticket_id, member_id, agent_id, created_at, closed_at, channel, priority, status,
    date_diff('second', created_at, closed_at) / 60 AS resolution_time_min,
    coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS sla_met,
    name, team, location, hire_date, age, gender, state, join_date, csat_rating, comments
FROM support_tickets
LEFT JOIN moved_agents USING (agent_id)
LEFT JOIN updated_members USING (member_id)
LEFT JOIN updated_surveys USING (ticket_id, member_id)

-- The rows of star_schema_load, with a description of each version in place of its free key.
WITH latest AS (
    SELECT *
    FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
),
updated_tickets AS (
    SELECT * FROM support_tickets ANTI JOIN latest USING (ticket_id)
    UNION ALL
    SELECT ticket_id, created_at, closed_at, channel, agent_id, member_id, priority, status
    FROM latest
    WHERE op != 'delete'
),
bodies AS (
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
agent_versions AS (
    SELECT *
    FROM agent_moves
    QUALIFY row_number() OVER (PARTITION BY agent_id, effective_at ORDER BY move_id DESC) = 1
),
member_versions AS (
    SELECT
        member_id, coalesce(changed_at, '-infinity') AS since,
        CASE WHEN op IS DISTINCT FROM 'delete'
            THEN {name: concat(member_id, ':', change_id), age: age, gender: gender, state: state}
        END AS version
    FROM (FROM members UNION ALL BY NAME FROM member_updates)
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_id DESC) = 1
),
ratings AS (
    SELECT ticket_id, member_id, count(csat_rating) AS responses, sum(csat_rating) AS total
    FROM updated_surveys
    GROUP BY ALL
),
tied AS (
    SELECT
        *,
        (SELECT arg_max(a, effective_at) FROM agent_versions AS a
            WHERE a.agent_id = t.agent_id AND effective_at <= created_at) AS agent,
        (SELECT arg_max(m, since) FROM member_versions AS m
            WHERE m.member_id = t.member_id AND since <= created_at).version AS member
    FROM (SELECT DISTINCT * FROM updated_tickets) AS t
)
SELECT
    ticket_id, agent.move_id AS agent_version, member.name AS member_version,
    created_at::DATE AS day, agent.team AS team, agent.location AS location,
    member.age AS age, member.gender AS gender, member.state AS state,
    date_diff('second', created_at, closed_at) / 60 AS resolution_time_min,
    coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS sla_met,
    coalesce(responses, 0) AS responses, coalesce(total, 0)::BIGINT AS rating_total
FROM tied
LEFT JOIN ratings USING (ticket_id, member_id)

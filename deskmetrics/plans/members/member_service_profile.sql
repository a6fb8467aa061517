WITH tickets AS (
    SELECT *, coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
answers AS (
    SELECT ticket_id, member_id, count(csat_rating) AS ratings, sum(csat_rating) AS points
    FROM survey_responses
    GROUP BY ALL
),
usual AS (
    SELECT member_id, channel AS usual_channel
    FROM tickets
    WHERE channel IS NOT NULL
    GROUP BY member_id, channel
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, channel) = 1
)
SELECT
    member_id, count(ticket_id) AS tickets, count(*) FILTER (met = 0) AS sla_misses,
    min(created_at) AS first_contact, max(created_at) AS last_contact, usual_channel,
    first(agent_id ORDER BY created_at DESC, ticket_id DESC) AS last_agent_id,
    sum(points) / sum(ratings) AS avg_csat
FROM members
LEFT JOIN tickets USING (member_id)
LEFT JOIN answers USING (ticket_id, member_id)
LEFT JOIN usual USING (member_id)
GROUP BY member_id, usual_channel

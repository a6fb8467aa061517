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
stages AS (
    SELECT unnest(['before', 'staged']) AS stage, * FROM support_tickets
    UNION ALL
    SELECT 'after', * FROM updated_tickets
)
SELECT
    stage, date_trunc('month', created_at)::DATE AS month, count(*) AS row_count,
    count(DISTINCT ticket_id) AS tickets, count(closed_at) AS closed_rows,
    count(csat_rating) AS rated_rows, count(team) AS team_rows, count(age) AS age_rows
FROM stages
LEFT JOIN agents USING (agent_id)
LEFT JOIN members USING (member_id)
LEFT JOIN survey_responses USING (ticket_id, member_id)
GROUP BY ALL

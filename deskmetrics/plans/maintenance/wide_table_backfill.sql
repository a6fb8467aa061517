WITH wide AS (
    SELECT
        *,
        date_trunc('month', created_at)::DATE AS month,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM support_tickets
    LEFT JOIN agents USING (agent_id)
    LEFT JOIN members USING (member_id)
    LEFT JOIN survey_responses USING (ticket_id, member_id)
)
SELECT
    month, count(*) AS row_count, count(DISTINCT ticket_id) AS tickets,
    sum(met)::BIGINT AS sla_met_count,
    count(csat_rating) AS rated_rows, count(team) AS team_rows, count(age) AS age_rows
FROM wide
GROUP BY ALL

WITH wide AS (
    SELECT
        *,
        date_diff('second', created_at, closed_at) AS seconds,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM support_tickets
    LEFT JOIN agents USING (agent_id)
    LEFT JOIN survey_responses USING (ticket_id, member_id)
)
SELECT
    agent_id, name AS agent_name, team, location, weekofyear(created_at)::INT AS week_num,
    count(*) AS total_tickets,
    avg(seconds) / 60 AS avg_resolution_time,
    sum(met)::BIGINT AS sla_met_count,
    (20000 * sum(met) + count(*)) // (2 * count(*)) / 100 AS sla_compliance_pct,
    (200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) / 100 AS avg_csat
FROM wide
GROUP BY ALL
ORDER BY week_num, agent_id NULLS FIRST
LIMIT 10

WITH numbered AS (
    SELECT
        *,
        row_number() OVER () AS row_id,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM support_tickets
)
SELECT
    team,
    count(DISTINCT ticket_id) AS tickets,
    count(*) AS reported_tickets,
    count(DISTINCT row_id) - count(DISTINCT ticket_id) AS extra_from_tickets,
    count(*) - count(DISTINCT row_id) AS extra_from_surveys,
    100 * count(DISTINCT ticket_id) FILTER (met = 1) / count(DISTINCT ticket_id) AS sla_pct,
    100 * avg(met) AS reported_sla_pct
FROM numbered
LEFT JOIN agents USING (agent_id)
LEFT JOIN survey_responses USING (ticket_id, member_id)
GROUP BY team

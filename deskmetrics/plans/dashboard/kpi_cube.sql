WITH tickets AS (
    SELECT
        *,
        date_trunc('month', created_at)::DATE AS month,
        date_diff('second', created_at, closed_at) AS seconds,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
),
answers AS (
    SELECT ticket_id, member_id, count(csat_rating) AS ratings, sum(csat_rating) AS points
    FROM survey_responses
    GROUP BY ALL
)
SELECT
    concat_ws(
        ',',
        CASE WHEN grouping(month) = 0 THEN 'month' END,
        CASE WHEN grouping(team) = 0 THEN 'team' END,
        CASE WHEN grouping(channel) = 0 THEN 'channel' END,
        CASE WHEN grouping(priority) = 0 THEN 'priority' END
    ) AS grouped_by,
    month, team, channel, priority,
    count(*) AS tickets,
    count(DISTINCT member_id) AS member_count,
    avg(seconds) / 60 AS avg_resolution,
    100 * avg(met) AS sla_pct,
    sum(points) / sum(ratings) AS avg_csat
FROM tickets
LEFT JOIN answers USING (ticket_id, member_id)
GROUP BY CUBE (month, team, channel, priority)
HAVING count(*) > 0

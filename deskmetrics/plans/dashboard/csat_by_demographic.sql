WITH wide AS (
    SELECT *
    FROM support_tickets
    LEFT JOIN agents USING (agent_id)
    LEFT JOIN members USING (member_id)
    LEFT JOIN survey_responses USING (ticket_id, member_id)
)
SELECT
    location, (floor(age / 10) * 10)::BIGINT AS age_band, count(csat_rating) AS responses,
    (200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) / 100 AS avg_csat
FROM wide
GROUP BY ALL

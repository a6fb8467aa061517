WITH wide AS (
    SELECT *
    FROM support_tickets
    LEFT JOIN agents USING (agent_id)
    LEFT JOIN members USING (member_id)
    LEFT JOIN survey_responses USING (ticket_id, member_id)
),
cells AS (
    SELECT
        location, gender,
        (200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) / 100 AS csat
    FROM wide
    GROUP BY ALL
)
SELECT
    location,
    max(csat) FILTER (gender = 'Male') AS male,
    max(csat) FILTER (gender = 'Female') AS female,
    max(csat) FILTER (gender = 'Non-binary') AS non_binary
FROM cells
GROUP BY ALL

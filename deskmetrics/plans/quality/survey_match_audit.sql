WITH tickets AS (SELECT DISTINCT * FROM support_tickets),
answers AS (
    SELECT ticket_id, member_id, count(*) AS survey_rows, count(DISTINCT csat_rating) AS ratings
    FROM survey_responses
    GROUP BY ALL
)
SELECT
    a.ticket_id, a.member_id,
    CASE
        WHEN t.ticket_id IS NULL THEN 'no_ticket'
        WHEN a.member_id IS NULL OR t.member_id IS NULL THEN 'no_member'
        WHEN a.member_id != t.member_id THEN 'wrong_member'
        WHEN ratings > 1 THEN 'conflicting'
        WHEN survey_rows > 1 THEN 'repeated'
    END AS problem,
    survey_rows, t.member_id AS ticket_member_id
FROM answers a
LEFT JOIN tickets t ON t.ticket_id = a.ticket_id
WHERE problem IS NOT NULL

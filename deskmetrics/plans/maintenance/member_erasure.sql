WITH erased AS (
    SELECT member_id AS id, min(requested_at) AS first_requested_at
    FROM erasure_requests
    WHERE member_id IS NOT NULL
    GROUP BY member_id
),
charged AS (
    SELECT if(s.member_id IN (SELECT id FROM erased), s.member_id, t.member_id) AS payer, comments
    FROM survey_responses AS s
    LEFT JOIN (SELECT DISTINCT ticket_id, member_id FROM support_tickets) AS t USING (ticket_id)
),
wide AS (
    SELECT member_id FROM support_tickets LEFT JOIN survey_responses USING (ticket_id, member_id)
)
SELECT
    id AS member_id, first_requested_at,
    (SELECT count(*) FROM members AS m WHERE m.member_id = id) AS members_deleted,
    (SELECT count(*) FROM support_tickets AS t WHERE t.member_id = id) AS tickets_masked,
    (SELECT count(*) FROM charged WHERE payer = id) AS surveys_deleted,
    (SELECT count(comments) FROM charged WHERE payer = id) AS comments_deleted,
    (SELECT count(*) FROM wide AS w WHERE w.member_id = id)
        - (SELECT count(*) FROM support_tickets AS t WHERE t.member_id = id) AS wide_rows_deleted
FROM erased

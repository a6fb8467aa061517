WITH bodies AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS body
    FROM (SELECT DISTINCT * FROM survey_messages)
),
fields AS (
    SELECT
        message_id, received_at, body,
        if(json_type(body, '$.ticket_id') = 'VARCHAR', body ->> '$.ticket_id', NULL) AS ticket_id,
        if(json_type(body, '$.member_id') = 'VARCHAR', body ->> '$.member_id', NULL) AS member_id,
        CASE WHEN regexp_full_match(body ->> '$.csat_rating', '[1-5]')
            THEN (body ->> '$.csat_rating')::BIGINT END AS csat_rating,
        if(json_type(body, '$.comments') = 'VARCHAR', body ->> '$.comments', NULL) AS comments
    FROM bodies
),
newest AS (
    SELECT ticket_id, member_id, csat_rating, comments, message_id
    FROM fields
    WHERE ticket_id != '' AND member_id != '' AND csat_rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, member_id ORDER BY received_at DESC, message_id DESC
    ) = 1
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM survey_responses ANTI JOIN newest USING (ticket_id, member_id)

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
judged AS (
    SELECT
        *,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(ticket_id, '') = '' THEN 'missing_ticket'
            WHEN json_type(body, '$.csat_rating') != 'NULL' AND csat_rating IS NULL
                THEN 'bad_rating'
            ELSE 'ok'
        END AS verdict
    FROM fields
)
SELECT message_id, received_at, verdict, ticket_id, member_id, csat_rating, comments
FROM judged
WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT message_id, received_at, verdict FROM judged WHERE verdict != 'ok'

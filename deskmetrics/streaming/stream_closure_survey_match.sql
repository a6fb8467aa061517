WITH bodies AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS body
    FROM (SELECT DISTINCT * FROM survey_messages)
),
answers AS (
    SELECT
        message_id, received_at,
        if(json_type(body, '$.ticket_id') = 'VARCHAR', body ->> '$.ticket_id', NULL) AS ticket_id,
        if(json_type(body, '$.member_id') = 'VARCHAR', body ->> '$.member_id', NULL) AS member_id
    FROM bodies
),
closings AS (
    SELECT DISTINCT ticket_id, member_id, closed_at
    FROM ticket_updates
    WHERE op != 'delete' AND closed_at IS NOT NULL
)
SELECT c.*, message_id, (epoch_us(received_at) - epoch_us(closed_at)) / 1e6 AS delay_seconds
FROM closings c
LEFT JOIN answers a
    ON a.ticket_id = c.ticket_id
    AND a.member_id = c.member_id
    AND received_at BETWEEN closed_at AND closed_at + INTERVAL 72 HOUR

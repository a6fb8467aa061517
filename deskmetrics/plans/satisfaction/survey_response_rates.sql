WITH tickets AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN members USING (member_id)
),
answers AS (
    SELECT ticket_id, member_id, count(csat_rating) AS ratings, sum(csat_rating) AS points
    FROM survey_responses
    GROUP BY ALL
),
segments AS (
    SELECT
        unnest(['channel', 'priority', 'gender', 'state', 'age_band']) AS dimension,
        unnest([channel, priority, gender, state, (floor(age / 10) * 10)::BIGINT::VARCHAR])
            AS segment,
        coalesce(ratings, 0) > 0 AS is_answered
    FROM tickets
    LEFT JOIN answers USING (ticket_id, member_id)
)
SELECT
    dimension, segment, count(*) AS tickets, count(*) FILTER (is_answered) AS answered,
    100 * avg(is_answered::INT) AS response_pct
FROM segments
GROUP BY ALL

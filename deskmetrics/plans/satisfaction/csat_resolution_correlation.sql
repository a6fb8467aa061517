WITH tickets AS (
    SELECT *, date_diff('second', created_at, closed_at) AS seconds
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
),
responses AS (
    SELECT
        team, seconds / 60 AS minutes, csat_rating AS rating,
        rank() OVER (PARTITION BY team ORDER BY seconds)
            + (count(*) OVER (PARTITION BY team, seconds) - 1) / 2 AS minutes_rank,
        rank() OVER (PARTITION BY team ORDER BY csat_rating)
            + (count(*) OVER (PARTITION BY team, csat_rating) - 1) / 2 AS rating_rank
    FROM tickets
    JOIN survey_responses USING (ticket_id, member_id)
    WHERE seconds >= 0 AND csat_rating BETWEEN 1 AND 5
)
SELECT
    team, count(*) AS responses,
    nullif(corr(rating, minutes), 'NaN') AS pearson,
    nullif(corr(rating_rank, minutes_rank), 'NaN') AS spearman,
    nullif(regr_slope(rating, minutes) * 60, 'NaN') AS points_per_hour
FROM responses
GROUP BY team

WITH booked AS (
    SELECT agent_id, starts_at AS began, ends_at AS ended FROM agent_shifts WHERE ends_at > starts_at
),
stretches AS (
    SELECT *, lead(starts_at) OVER (PARTITION BY agent_id ORDER BY starts_at) AS ends_at
    FROM (SELECT DISTINCT agent_id, unnest([began, ended]) AS starts_at FROM booked)
)
SELECT agent_id, starts_at, ends_at, count(*) AS shifts
FROM stretches
JOIN booked USING (agent_id)
WHERE began <= starts_at AND ends_at <= ended
GROUP BY ALL
HAVING shifts > 1

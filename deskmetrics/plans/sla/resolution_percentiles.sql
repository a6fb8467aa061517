WITH tickets AS (
    SELECT *, date_diff('second', created_at, closed_at) AS seconds
    FROM (SELECT DISTINCT * FROM support_tickets)
)
SELECT
    channel, priority, count(*) AS tickets,
    quantile_cont(seconds / 60, 0.5) AS p50,
    quantile_cont(seconds / 60, 0.9) AS p90,
    quantile_cont(seconds / 60, 0.99) AS p99,
    max(seconds / 60) AS max_minutes
FROM tickets
WHERE seconds >= 0
GROUP BY ALL

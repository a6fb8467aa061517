WITH tickets AS (SELECT DISTINCT * FROM support_tickets),
horizon AS (SELECT greatest(max(created_at), max(closed_at)) FROM tickets),
durations AS (
    SELECT
        priority,
        (epoch_us(coalesce(closed_at, (FROM horizon))) - epoch_us(created_at) + 59999999)
            // 60000000 AS minutes,
        count(*) AS ended,
        count(closed_at) AS resolved
    FROM tickets
    WHERE closed_at IS NULL OR closed_at >= created_at
    GROUP BY ALL
),
risk AS (
    SELECT *, (sum(ended) OVER (PARTITION BY priority ORDER BY minutes DESC))::BIGINT AS at_risk
    FROM durations
)
SELECT
    priority, minutes, at_risk, resolved,
    product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY minutes) AS still_open
FROM risk
WHERE resolved > 0

WITH tickets AS (SELECT DISTINCT * FROM support_tickets),
days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at), INTERVAL 1 DAY))::DATE
        AS day
    FROM support_tickets
),
grid AS (
    SELECT channel, unnest((SELECT list(day) FROM days)) AS day
    FROM (SELECT DISTINCT channel FROM tickets)
),
counts AS (
    SELECT g.channel, day, count(ticket_id) AS tickets
    FROM grid g
    LEFT JOIN tickets t ON t.channel IS NOT DISTINCT FROM g.channel AND created_at::DATE = day
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        median(tickets::DOUBLE) OVER earlier AS expected,
        mad(tickets::DOUBLE) OVER earlier AS spread
    FROM counts
    WINDOW earlier AS (
        PARTITION BY channel, isodow(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 8
)
SELECT *, (tickets - expected) / greatest(spread, 1) AS score
FROM judged
WHERE abs(score) > 5

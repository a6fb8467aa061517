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
    SELECT g.channel, day, hour_of_day, count(ticket_id) AS arrivals
    FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM grid) g
    LEFT JOIN tickets t
        ON t.channel IS NOT DISTINCT FROM g.channel
        AND created_at::DATE = day
        AND hour(created_at) = hour_of_day
    GROUP BY ALL
)
SELECT
    channel, isodow(day)::INT AS weekday, hour_of_day, count(*) AS days,
    avg(arrivals) AS avg_tickets,
    list(arrivals ORDER BY arrivals)[(9 * count(*) + 9) // 10] AS p90_tickets,
    max(arrivals) AS max_tickets
FROM counts
GROUP BY ALL

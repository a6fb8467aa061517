WITH tickets AS (
    SELECT DISTINCT
        ticket_id,
        date_trunc('second', created_at) AS opened,
        date_trunc('second', closed_at) AS closed
    FROM support_tickets
),
days AS (
    SELECT
        *,
        unnest(
            generate_series(opened::DATE, greatest(opened, closed) + INTERVAL 4 DAY, INTERVAL 1 DAY)
        ) AS day
    FROM tickets
),
office AS (
    SELECT
        ticket_id, closed,
        greatest(opened, day + INTERVAL 8 HOUR) AS starts,
        day + INTERVAL 18 HOUR AS ends
    FROM days
    WHERE isodow(day) <= 5 AND starts < ends
),
clocked AS (
    SELECT *, sum(epoch(ends - starts)) OVER (PARTITION BY ticket_id ORDER BY starts) AS by_end
    FROM office
)
SELECT
    ticket_id,
    arg_min(ends - to_seconds(by_end - 3600), starts) FILTER (by_end >= 3600) AS due_at,
    sum(greatest(epoch(least(ends, closed) - starts), 0)) FILTER (closed IS NOT NULL) / 60
        AS business_minutes,
    coalesce(business_minutes <= 60, false)::INT AS sla_met
FROM clocked
GROUP BY ticket_id

WITH tickets AS (
    SELECT DISTINCT
        ticket_id, agent_id,
        date_trunc('second', created_at) AS opened,
        date_trunc('second', closed_at) AS closed
    FROM support_tickets
    WHERE agent_id IS NOT NULL AND closed > opened
),
days AS (
    SELECT *, unnest(range(opened::DATE, closed, INTERVAL 1 DAY)) AS day FROM tickets
),
pieces AS (
    SELECT
        ticket_id, agent_id, day,
        greatest(opened, day) AS starts, least(closed, day + INTERVAL 1 DAY) AS ends
    FROM days
),
measured AS (
    SELECT
        *,
        max(ends) OVER (
            PARTITION BY agent_id, day ORDER BY starts, ticket_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until,
        (
            SELECT count(*)
            FROM pieces o
            WHERE o.agent_id = p.agent_id AND o.day = p.day
                AND o.starts <= p.starts AND o.ends > p.starts
        ) AS in_hand
    FROM pieces p
)
SELECT
    agent_id, day::DATE AS day, count(*) AS tickets,
    sum(greatest(epoch(ends - greatest(starts, covered_until)), 0))::BIGINT AS busy_seconds,
    max(in_hand) AS peak_open
FROM measured
GROUP BY ALL

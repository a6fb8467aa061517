WITH tickets AS (SELECT DISTINCT * FROM support_tickets),
judged AS (
    SELECT
        agent_id,
        EXISTS (
            SELECT 1
            FROM tickets o
            WHERE o.member_id = t.member_id AND o.ticket_id != t.ticket_id
                AND o.created_at > t.closed_at AND o.created_at <= t.closed_at + INTERVAL 168 HOUR
        ) AS repeated
    FROM tickets t
    WHERE member_id IS NOT NULL
        AND closed_at + INTERVAL 168 HOUR <= (SELECT max(created_at) FROM tickets)
)
SELECT
    agent_id, count(*) AS judged_tickets, count(*) FILTER (repeated) AS repeated_tickets,
    100 * avg((NOT repeated)::INT) AS fcr_pct
FROM judged
GROUP BY ALL

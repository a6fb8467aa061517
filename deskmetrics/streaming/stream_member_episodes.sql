WITH tickets AS (SELECT DISTINCT * FROM support_tickets),
marked AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY member_id ORDER BY created_at)
            + INTERVAL 24 HOUR AS after_gap
    FROM tickets
    WHERE member_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_gap) OVER (PARTITION BY member_id ORDER BY created_at) AS episode
    FROM marked
)
SELECT
    member_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS tickets, count(*) FILTER (closed_at IS NULL) AS unresolved
FROM numbered
GROUP BY member_id, episode
HAVING count(*) >= 2

WITH tickets AS (
    SELECT *, coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY agent_id ORDER BY created_at, ticket_id) AS overall,
        row_number() OVER (PARTITION BY agent_id, met ORDER BY created_at, ticket_id) AS in_kind,
        count(*) OVER (PARTITION BY agent_id) AS total
    FROM tickets
    WHERE agent_id IS NOT NULL
)
SELECT
    agent_id, arg_min(ticket_id, overall) AS first_ticket_id,
    min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS tickets, bool_or(overall = total) AS ongoing
FROM numbered
WHERE met = 0
GROUP BY agent_id, overall - in_kind
HAVING count(*) >= 5

WITH RECURSIVE tickets AS (SELECT DISTINCT * FROM support_tickets),
parents AS (
    SELECT ticket_id, parent_ticket_id AS parent
    FROM ticket_links
    WHERE ticket_id != parent_ticket_id
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY linked_at DESC, parent) = 1
),
descendants AS (
    SELECT ticket_id, parent AS origin_ticket_id, 1 AS hops
    FROM parents
    WHERE parent NOT IN (SELECT ticket_id FROM parents)
    UNION ALL
    SELECT p.ticket_id, origin_ticket_id, hops + 1
    FROM descendants d
    JOIN parents p ON p.parent = d.ticket_id
)
SELECT p.ticket_id, origin_ticket_id, hops, agent_id AS origin_agent_id, hops IS NULL AS in_cycle
FROM parents p
LEFT JOIN descendants d ON d.ticket_id = p.ticket_id
LEFT JOIN tickets t ON t.ticket_id = origin_ticket_id

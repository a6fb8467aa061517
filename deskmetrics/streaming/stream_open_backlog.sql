WITH latest AS (
    SELECT *
    FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT DISTINCT * FROM support_tickets ANTI JOIN latest USING (ticket_id)
    UNION ALL
    SELECT ticket_id, created_at, closed_at, channel, agent_id, member_id, priority, status
    FROM latest
    WHERE op != 'delete'
)
SELECT
    team, priority, count(*) AS open_tickets, count(*) FILTER (agent_id IS NULL) AS unassigned,
    min(created_at) AS oldest_created_at
FROM merged
LEFT JOIN agents USING (agent_id)
WHERE closed_at IS NULL
GROUP BY ALL

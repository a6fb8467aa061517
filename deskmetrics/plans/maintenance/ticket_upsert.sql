WITH latest AS (
    SELECT *
    FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    ticket_id, created_at, closed_at, channel, agent_id, member_id, priority, status,
    update_id AS last_update_id
FROM latest
WHERE op != 'delete'
UNION ALL BY NAME
SELECT DISTINCT * FROM support_tickets ANTI JOIN latest USING (ticket_id)

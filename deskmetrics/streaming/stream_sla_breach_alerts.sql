WITH dated AS (
    SELECT
        *,
        first(created_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, update_id)
            + INTERVAL 60 MINUTE AS due_at
    FROM ticket_updates
),
at_deadline AS (
    SELECT *
    FROM dated
    WHERE changed_at <= due_at
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT ticket_id, due_at, agent_id, priority, status
FROM at_deadline
WHERE closed_at IS NULL AND op != 'delete' AND due_at < (SELECT max(changed_at) FROM ticket_updates)

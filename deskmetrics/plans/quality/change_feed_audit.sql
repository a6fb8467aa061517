WITH states AS (
    SELECT DISTINCT
        *, row(created_at, closed_at, channel, agent_id, member_id, priority, status) AS image
    FROM (FROM ticket_updates UNION ALL BY NAME SELECT *, 'snapshot' AS op FROM support_tickets)
),
steps AS (
    SELECT
        *,
        lag(op) OVER history AS last_op,
        lag(image) OVER history AS last_image,
        lag(created_at) OVER history AS last_created_at
    FROM states
    WINDOW history AS (PARTITION BY ticket_id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT
    update_id, ticket_id, op,
    concat_ws(
        ',',
        CASE WHEN op != 'insert' AND last_op IS NULL THEN 'missing_insert' END,
        CASE WHEN op = 'insert' AND last_op != 'delete' THEN 'repeated_insert' END,
        CASE WHEN op != 'insert' AND last_op = 'delete' THEN 'after_delete' END,
        CASE WHEN op = 'update' AND image IS NOT DISTINCT FROM last_image THEN 'no_change' END,
        CASE WHEN created_at != last_created_at THEN 'opening_moved' END,
        CASE WHEN received_at < changed_at THEN 'received_early' END
    ) AS problems
FROM steps
WHERE update_id IS NOT NULL AND problems != ''

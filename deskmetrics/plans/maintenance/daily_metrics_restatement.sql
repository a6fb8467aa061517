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
),
both_sides AS (
    SELECT *, date_diff('second', created_at, closed_at) <= 3600 AS met
    FROM (
        SELECT DISTINCT *, false AS is_new FROM support_tickets
        UNION ALL
        SELECT *, true FROM merged
    )
)
SELECT
    created_at::DATE AS date,
    count(*) FILTER (NOT is_new) AS old_tickets,
    count(*) FILTER (is_new) AS new_tickets,
    count(closed_at) FILTER (NOT is_new) AS old_closed,
    count(closed_at) FILTER (is_new) AS new_closed,
    count(*) FILTER (met AND NOT is_new) AS old_sla_met,
    count(*) FILTER (met AND is_new) AS new_sla_met
FROM both_sides
GROUP BY date
HAVING old_tickets != new_tickets OR old_closed != new_closed OR old_sla_met != new_sla_met

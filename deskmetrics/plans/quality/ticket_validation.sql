WITH tickets AS (SELECT *, count(*) AS copies FROM support_tickets GROUP BY ALL),
checked AS (
    SELECT
        ticket_id, copies,
        copies > 1 AS repeated,
        closed_at < created_at AS closed_before_created,
        (status IS NOT DISTINCT FROM 'Closed') = (closed_at IS NULL) AS status_mismatch,
        (agent_id IN (SELECT agent_id FROM agents)) IS NOT TRUE AS unknown_agent,
        (member_id IN (SELECT member_id FROM members)) IS NOT TRUE AS unknown_member,
        (channel IN ('Phone', 'Email', 'Chat')) IS NOT TRUE AS bad_channel,
        (priority IN ('Low', 'Medium', 'High')) IS NOT TRUE AS bad_priority
    FROM tickets
)
SELECT ticket_id, rule, copies
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (ticket_id, copies)) INTO NAME rule VALUE broken)
WHERE broken

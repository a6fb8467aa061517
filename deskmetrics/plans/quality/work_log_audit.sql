SELECT
    work_id, ticket_id, agent_id,
    concat_ws(
        ',',
        if(created_at IS NULL, 'unknown_ticket', NULL),
        if(agents.agent_id IS NULL, 'unknown_agent', NULL),
        if(ended_at IS NULL, 'never_stopped', NULL),
        if(ended_at <= started_at, 'no_length', NULL),
        if(ended_at > started_at + INTERVAL 8 HOUR, 'left_running', NULL),
        if(started_at < created_at, 'before_opening', NULL),
        if(started_at > closed_at, 'after_closing', NULL)
    ) AS problems
FROM (SELECT DISTINCT * FROM ticket_work_log)
LEFT JOIN (SELECT DISTINCT ticket_id, created_at, closed_at FROM support_tickets) USING (ticket_id)
LEFT JOIN agents USING (agent_id)
WHERE problems != ''

WITH latest AS (
    SELECT *
    FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1
),
steps AS (
    SELECT
        ticket_id,
        agent_id != lag(agent_id IGNORE NULLS) OVER history AS handed_on,
        closed_at IS NULL AND lag(closed_at) OVER history IS NOT NULL AS reopens
    FROM (SELECT DISTINCT * FROM ticket_updates WHERE op != 'delete')
    WINDOW history AS (PARTITION BY ticket_id ORDER BY changed_at, update_id)
),
courses AS (
    SELECT ticket_id, count(*) FILTER (handed_on) AS handoffs, bool_or(reopens) AS reopened
    FROM steps
    GROUP BY ticket_id
)
SELECT
    handoffs, count(*) AS tickets,
    avg(date_diff('second', created_at, closed_at)) / 60 AS avg_resolution,
    100 * avg((date_diff('second', created_at, closed_at) <= 3600)::INT) AS sla_pct,
    100 * avg(reopened::INT) AS reopened_pct
FROM latest
JOIN courses USING (ticket_id)
WHERE op != 'delete' AND closed_at IS NOT NULL
GROUP BY handoffs

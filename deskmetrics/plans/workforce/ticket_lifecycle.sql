WITH steps AS (
    SELECT
        *,
        lower(trim(status, ' ')) AS state,
        lag(agent_id IGNORE NULLS) OVER history AS last_agent,
        lag(closed_at) OVER history AS last_closed_at,
        epoch_us(lead(changed_at) OVER history) - epoch_us(changed_at) AS micros
    FROM (SELECT DISTINCT * FROM ticket_updates WHERE op != 'delete')
    WINDOW history AS (PARTITION BY ticket_id ORDER BY changed_at, update_id)
)
SELECT
    ticket_id, count(*) AS updates,
    count(*) FILTER (agent_id != last_agent) AS handoffs,
    count(*) FILTER (closed_at IS NULL AND last_closed_at IS NOT NULL) AS reopenings,
    coalesce(sum(micros) FILTER (state = 'open'), 0) / 1e6 AS open_seconds,
    coalesce(sum(micros) FILTER (state = 'pending'), 0) / 1e6 AS pending_seconds
FROM steps
GROUP BY ALL

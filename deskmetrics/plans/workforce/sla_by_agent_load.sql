WITH tickets AS (
    SELECT *, coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
loaded AS (
    SELECT t.ticket_id, t.met, count(o.ticket_id) AS load
    FROM tickets t
    LEFT JOIN tickets o
        ON o.agent_id = t.agent_id
        AND o.created_at < t.created_at
        AND coalesce(o.closed_at, 'infinity') > t.created_at
    WHERE t.agent_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    CASE WHEN load = 0 THEN 0 ELSE 2 ** floor(log2(load)) END::BIGINT AS load_band,
    count(*) AS tickets, avg(load) AS avg_load, 100 * avg(met) AS sla_pct
FROM loaded
GROUP BY ALL

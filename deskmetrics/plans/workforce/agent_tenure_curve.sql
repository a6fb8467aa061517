WITH tickets AS (
    SELECT
        *,
        date_diff('second', created_at, closed_at) AS seconds,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
hires AS (
    SELECT
        agent_id,
        CASE WHEN regexp_full_match(trim(hire_date, ' '), '\d{4}-\d\d-\d\d')
            THEN try_cast(trim(hire_date, ' ') AS DATE) END AS hired
    FROM agents
)
SELECT
    ((created_at::DATE - hired) // 30)::INT AS tenure_period,
    count(DISTINCT agent_id) AS agent_count, count(*) AS tickets,
    avg(seconds) / 60 AS avg_resolution, 100 * avg(met) AS sla_pct
FROM tickets
JOIN hires USING (agent_id)
WHERE hired <= created_at::DATE
GROUP BY ALL

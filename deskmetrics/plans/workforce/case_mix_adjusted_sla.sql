WITH tickets AS (
    SELECT
        *,
        date_trunc('month', created_at)::DATE AS month,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
expected AS (
    SELECT
        agent_id, met,
        avg(met) OVER (
            PARTITION BY channel, priority, month ORDER BY agent_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ) AS expectation
    FROM tickets
    WHERE agent_id IS NOT NULL
)
SELECT
    agent_id, count(*) AS tickets, sum(met)::BIGINT AS sla_met_count,
    sum(expectation) AS expected_met,
    sum(met) / nullif(sum(expectation), 0) AS performance_ratio
FROM expected
WHERE expectation IS NOT NULL
GROUP BY ALL

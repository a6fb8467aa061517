WITH spans AS (
    SELECT agent_id, kind, date_trunc('second', a) AS began, date_trunc('second', b) AS ended
    FROM (
        SELECT agent_id, unnest(['shift', 'either']), starts_at, ends_at FROM agent_shifts
        UNION ALL
        SELECT agent_id, unnest(['work', 'either']), started_at, ended_at FROM ticket_work_log
    ) AS logged (agent_id, kind, a, b)
    WHERE agent_id IS NOT NULL AND ended > began
),
weekly AS (
    SELECT
        *,
        unnest(range(date_trunc('week', began)::TIMESTAMP, ended, INTERVAL 7 DAY)) AS monday,
        max(ended) OVER (
            PARTITION BY agent_id, kind ORDER BY began
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
    FROM spans
),
fresh AS (
    SELECT
        agent_id, kind, monday::DATE AS week_start,
        greatest(0, date_diff(
            'second', greatest(began, reached, monday), least(ended, monday + INTERVAL 7 DAY)
        )) AS seconds
    FROM weekly
),
totals AS (
    SELECT
        agent_id, week_start,
        sum(if(kind = 'shift', seconds, 0))::BIGINT AS scheduled,
        sum(if(kind = 'work', seconds, 0))::BIGINT AS worked,
        sum(if(kind = 'either', seconds, 0))::BIGINT AS either
    FROM fresh
    GROUP BY ALL
)
SELECT
    agent_id, week_start, scheduled AS scheduled_seconds,
    scheduled + worked - either AS on_shift_seconds, either - scheduled AS off_shift_seconds,
    100 * on_shift_seconds / nullif(scheduled, 0) AS utilization_pct
FROM totals

WITH entries AS (
    SELECT
        ticket_id, w.agent_id, date_diff('second', created_at, closed_at) AS life,
        greatest(date_diff('second', created_at, started_at), 0) AS began,
        least(date_diff('second', created_at, ended_at), life) AS ended
    FROM (SELECT DISTINCT * FROM ticket_work_log WHERE ended_at IS NOT NULL) AS w
    JOIN (SELECT DISTINCT * FROM support_tickets WHERE closed_at IS NOT NULL) USING (ticket_id)
    WHERE ended > began
),
reaching AS (
    SELECT
        *,
        max(ended) OVER (
            PARTITION BY ticket_id ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
    FROM entries
),
totals AS (
    SELECT
        ticket_id, life, count(*) AS touches, count(DISTINCT agent_id) AS agent_count,
        min(began) AS queue_seconds,
        sum(greatest(ended - greatest(began, reached), 0))::BIGINT AS work_seconds,
        life - queue_seconds - work_seconds AS idle_seconds
    FROM reaching
    GROUP BY ticket_id, life
)
SELECT
    * EXCLUDE (life),
    CASE
        WHEN life <= 3600 THEN NULL
        WHEN queue_seconds >= greatest(work_seconds, idle_seconds) THEN 'queue'
        WHEN work_seconds >= idle_seconds THEN 'work'
        ELSE 'idle'
    END AS miss_cause
FROM totals

WITH roster AS (
    SELECT
        *, true AS on_roster,
        CASE WHEN regexp_full_match(trim(hire_date, ' '), '\d{4}-\d\d-\d\d')
            THEN try_cast(trim(hire_date, ' ') AS DATE) END AS hired
    FROM agents
),
logged AS (
    SELECT agent_id, team AS logged_team, location AS logged_location, true AS in_log
    FROM agent_moves
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY effective_at DESC, move_id DESC) = 1
),
worked AS (
    SELECT agent_id, min(created_at) AS first_ticket_at
    FROM support_tickets
    WHERE agent_id IS NOT NULL
    GROUP BY agent_id
)
SELECT
    agent_id,
    concat_ws(
        ',',
        CASE WHEN on_roster IS NULL THEN 'not_on_roster' END,
        CASE WHEN in_log IS NULL THEN 'not_in_log' END,
        CASE WHEN on_roster AND in_log AND team IS DISTINCT FROM logged_team
            THEN 'team_differs' END,
        CASE WHEN on_roster AND in_log AND location IS DISTINCT FROM logged_location
            THEN 'location_differs' END,
        CASE WHEN first_ticket_at < hired THEN 'worked_before_hire' END
    ) AS problems,
    team, logged_team, location, logged_location, hire_date, first_ticket_at
FROM roster
FULL JOIN logged USING (agent_id)
FULL JOIN worked USING (agent_id)
WHERE problems != ''

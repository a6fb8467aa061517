WITH teams AS (
    SELECT trim(team, ' ') AS usual_team
    FROM agents
    WHERE usual_team != ''
    GROUP BY usual_team
    QUALIFY row_number() OVER (
        PARTITION BY lower(usual_team) ORDER BY count(*) DESC, usual_team
    ) = 1
),
locations AS (
    SELECT trim(location, ' ') AS usual_location
    FROM agents
    WHERE usual_location != ''
    GROUP BY usual_location
    QUALIFY row_number() OVER (
        PARTITION BY lower(usual_location) ORDER BY count(*) DESC, usual_location
    ) = 1
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(trim(hire_date, ' '), '\d{4}-\d\d-\d\d')
            THEN try_cast(trim(hire_date, ' ') AS DATE) END AS hired
    FROM agents
)
SELECT
    agent_id, name, usual_team AS team, usual_location AS location, hired AS hire_date,
    concat_ws(
        ',',
        CASE WHEN t.team IS DISTINCT FROM usual_team THEN 'team' END,
        CASE WHEN t.location IS DISTINCT FROM usual_location THEN 'location' END,
        CASE WHEN t.hire_date IS NOT NULL AND hired IS NULL THEN 'hire_date' END
    ) AS corrected
FROM typed t
LEFT JOIN teams ON lower(usual_team) = lower(trim(t.team, ' '))
LEFT JOIN locations ON lower(usual_location) = lower(trim(t.location, ' '))

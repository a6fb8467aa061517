WITH entries AS (
    SELECT *
    FROM agent_moves
    QUALIFY move_id = max(move_id) OVER (PARTITION BY agent_id, effective_at)
),
changes AS (
    SELECT *
    FROM entries
    WINDOW history AS (PARTITION BY agent_id ORDER BY effective_at)
    QUALIFY row_number() OVER history = 1
        OR team IS DISTINCT FROM lag(team) OVER history
        OR location IS DISTINCT FROM lag(location) OVER history
)
SELECT
    agent_id, (row_number() OVER history)::INT AS version, team, location,
    effective_at AS valid_from, lead(effective_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY agent_id ORDER BY effective_at)

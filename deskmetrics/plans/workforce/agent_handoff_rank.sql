WITH RECURSIVE handoffs AS (
    SELECT
        lag(agent_id) OVER (PARTITION BY ticket_id ORDER BY changed_at, update_id) AS giver,
        agent_id AS taker
    FROM (SELECT DISTINCT * FROM ticket_updates WHERE op != 'delete' AND agent_id IS NOT NULL)
    QUALIFY giver != taker
),
nodes AS (
    SELECT
        agent_id, sum(gave)::BIGINT AS handed_out, sum(1 - gave)::BIGINT AS handed_in,
        count(*) OVER () AS n
    FROM (SELECT unnest([giver, taker]) AS agent_id, unnest([1, 0]) AS gave FROM handoffs)
    GROUP BY agent_id
),
ranks AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        agent_id, handed_out, handed_in, n, iteration + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(score * (handed_out = 0)::INT) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT taker, sum(score / handed_out) AS received
        FROM handoffs
        JOIN ranks ON agent_id = giver
        GROUP BY taker
    ) ON taker = agent_id
    WHERE iteration < 20
)
SELECT agent_id, handed_out, handed_in, score FROM ranks WHERE iteration = 20

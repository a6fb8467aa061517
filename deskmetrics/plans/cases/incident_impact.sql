WITH RECURSIVE tickets AS (
    SELECT *, coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
edges AS (
    SELECT ticket_id AS a, parent_ticket_id AS b FROM ticket_links
    UNION
    SELECT parent_ticket_id, ticket_id FROM ticket_links
),
reach AS (
    SELECT a AS ticket_id, a AS origin FROM edges
    UNION
    SELECT b, origin FROM reach JOIN edges ON a = ticket_id WHERE origin < b
),
incidents AS (
    SELECT ticket_id, min(origin) AS case_id
    FROM reach
    GROUP BY ticket_id
    QUALIFY count(*) OVER (PARTITION BY case_id) >= 10
),
answers AS (
    SELECT ticket_id, member_id, count(csat_rating) AS ratings, sum(csat_rating) AS points
    FROM survey_responses
    WHERE csat_rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT
    case_id, count(*) AS tickets, count(DISTINCT member_id) AS members,
    min(created_at) AS first_opened_at, max(created_at) AS last_opened_at,
    count(*) FILTER (closed_at IS NULL) AS still_open,
    100 * avg(met) AS sla_pct,
    sum(points) / sum(ratings) AS avg_csat
FROM incidents
JOIN tickets USING (ticket_id)
LEFT JOIN answers USING (ticket_id, member_id)
GROUP BY case_id

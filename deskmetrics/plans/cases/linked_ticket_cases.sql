WITH RECURSIVE tickets AS (SELECT DISTINCT * FROM support_tickets),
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
labels AS (
    SELECT ticket_id, min(origin) AS case_id FROM reach GROUP BY ticket_id
)
SELECT
    ticket_id, case_id,
    count(*) OVER (PARTITION BY case_id) AS case_size,
    min(created_at) OVER (PARTITION BY case_id) AS case_opened_at
FROM labels
LEFT JOIN tickets USING (ticket_id)

WITH cells AS (
    SELECT 'support_tickets' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM support_tickets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'agents' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM agents)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'members' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM members)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'survey_responses' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM survey_responses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    max(length(cell)::INT)
        FILTER (column_name NOT IN ('created_at', 'closed_at', 'age', 'csat_rating')) AS max_length
FROM frequencies
GROUP BY table_name, column_name

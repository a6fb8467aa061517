WITH commented AS (
    SELECT
        csat_rating, (csat_rating <= 2)::INT AS is_low,
        list_distinct([lower(run) FOR run IN regexp_extract_all(comments, '\p{L}+')]) AS terms
    FROM survey_responses
    WHERE csat_rating BETWEEN 1 AND 5 AND regexp_matches(comments, '\p{L}')
)
SELECT
    term, count(*) AS surveys, avg(csat_rating) AS avg_csat, 100 * avg(is_low) AS low_pct,
    avg(is_low) / (SELECT nullif(avg(is_low), 0) FROM commented) AS low_lift
FROM (SELECT csat_rating, is_low, unnest(terms) AS term FROM commented)
GROUP BY term
HAVING count(*) >= 5

WITH tickets AS (
    SELECT *, date_trunc('month', created_at)::DATE AS month
    FROM (SELECT DISTINCT * FROM support_tickets)
),
joins AS (
    SELECT
        member_id,
        CASE WHEN regexp_full_match(trim(join_date, ' '), '\d{4}-\d\d-\d\d')
            THEN try_cast(trim(join_date, ' ') AS DATE) END AS joined
    FROM members
),
cohorts AS (
    SELECT
        member_id, date_trunc('month', joined)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM joins
)
SELECT
    cohort_month, date_diff('month', cohort_month, month)::INT AS months_since_join, cohort_size,
    count(DISTINCT member_id) AS active_members, count(*) AS tickets,
    100 * active_members / cohort_size AS active_pct
FROM tickets
JOIN cohorts USING (member_id)
WHERE month >= cohort_month
GROUP BY cohort_month, months_since_join, cohort_size

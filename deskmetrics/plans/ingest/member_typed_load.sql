WITH cleaned AS (
    SELECT
        *,
        CASE WHEN age BETWEEN 18 AND 120 THEN age END AS new_age,
        CASE translate(trim(gender, ' '), 'ABEFILMNORY', 'abefilmnory')
            WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'non-binary' THEN 'Non-binary'
        END AS new_gender,
        CASE WHEN regexp_full_match(state, ' *[A-Za-z]{2} *') THEN upper(trim(state)) END
            AS new_state,
        CASE WHEN regexp_full_match(trim(join_date, ' '), '\d{4}-\d\d-\d\d')
            THEN try_cast(trim(join_date, ' ') AS DATE) END AS new_date
    FROM members
)
SELECT
    member_id, new_age AS age, new_gender AS gender, new_state AS state, new_date AS join_date,
    concat_ws(
        ',',
        CASE WHEN c.age IS NOT NULL AND new_age IS NULL THEN 'age' END,
        CASE WHEN c.gender IS NOT NULL AND new_gender IS NULL THEN 'gender' END,
        CASE WHEN c.state IS NOT NULL AND new_state IS NULL THEN 'state' END,
        CASE WHEN c.join_date IS NOT NULL AND new_date IS NULL THEN 'join_date' END
    ) AS rejected
FROM cleaned c

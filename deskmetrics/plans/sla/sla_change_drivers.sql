WITH tickets AS (
    SELECT
        *,
        date_trunc('month', created_at)::DATE AS month,
        coalesce(date_diff('second', created_at, closed_at) <= 3600, false)::INT AS met
    FROM (SELECT DISTINCT * FROM support_tickets)
),
monthly AS (
    SELECT
        month, channel, 100 * avg(met) AS pct,
        count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM tickets
    GROUP BY month, channel
),
earlier AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM monthly
),
paired AS (
    SELECT
        coalesce(m.month, e.month) AS month, coalesce(m.channel, e.channel) AS channel,
        coalesce(m.share, 0) AS share, coalesce(e.share, 0) AS prior_share,
        coalesce(m.pct, e.pct) AS sla_pct, coalesce(e.pct, m.pct) AS prior_sla_pct
    FROM monthly m
    FULL JOIN earlier e ON e.month = m.month AND e.channel IS NOT DISTINCT FROM m.channel
)
SELECT
    *,
    (share - prior_share) * prior_sla_pct AS mix_effect,
    share * (sla_pct - prior_sla_pct) AS rate_effect
FROM paired
WHERE month IN (SELECT month FROM monthly INTERSECT SELECT month FROM earlier)

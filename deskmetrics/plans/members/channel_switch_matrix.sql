WITH tickets AS (SELECT DISTINCT * FROM support_tickets),
contacts AS (
    SELECT
        lag(channel) OVER history AS from_channel, channel AS to_channel,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER history) AS micros
    FROM tickets
    WHERE member_id IS NOT NULL
    WINDOW history AS (PARTITION BY member_id ORDER BY created_at, ticket_id)
)
SELECT
    from_channel, to_channel, count(*) AS pairs,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share_pct,
    avg(micros) / 3.6e9 AS avg_gap_hours
FROM contacts
WHERE micros <= 604800000000
GROUP BY from_channel, to_channel

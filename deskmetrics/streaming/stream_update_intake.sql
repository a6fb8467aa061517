WITH lagged AS (
    SELECT *, epoch_us(received_at) - epoch_us(changed_at) AS micros FROM ticket_updates
)
SELECT
    date_trunc('hour', received_at) AS received_hour,
    count(DISTINCT update_id) AS updates,
    count(*) - count(DISTINCT update_id) AS redeliveries,
    count(DISTINCT update_id) FILTER (micros > 3600000000) AS late_updates,
    max(micros) / 1e6 AS max_lag_seconds
FROM lagged
GROUP BY ALL

SELECT CAST(date_trunc('month', billed_at) AS DATE) AS month,
    CAST(count(DISTINCT bill_id) AS BIGINT) AS bills, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(DISTINCT CASE WHEN epoch_us(synced_at) - epoch_us(billed_at) > CAST(86400000000 AS BIGINT) THEN bill_id END) AS BIGINT) AS late_bills,
    max(epoch_us(synced_at) - epoch_us(billed_at)) / 3600000000.0 AS max_lag_hours
FROM current_bills WHERE billed_at IS NOT NULL GROUP BY ALL
